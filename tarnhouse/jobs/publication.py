"""Write-audit-publish: readers only see batches that match their manifest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.catalog import Table, staging
from tarnhouse.functions.days import BUSINESS_DAY, with_business_day
from tarnhouse.functions.names import named
from tarnhouse.operators.checks import expect_rows
from tarnhouse.operators.manifests import check_batch_counts
from tarnhouse.operators.reads import count_rows
from tarnhouse.plans.bags import missing_copies
from tarnhouse.plans.joins import lookup_join, semi_join, anti_join
from tarnhouse.plans.scratch import ScratchSpace
from tarnhouse.plans.writing import rebalance_small_output
from tarnhouse.schemas import as_struct

# Sentinel release number for staged rows that are held rather than published.
_UNRELEASED = 0


@dataclass(frozen=True)
class AuditedTable:
    """A table that publishes only complete batches, each at most once.

    Batches that pass in the same run share the next `release_no`. The table is partitioned by that
    column, plus `business_day` if the rows have a `dt`. Every input row is either published or held.
    """

    published: Table

    @property
    def held(self) -> Table:
        """The table of unpublished rows, each with its batch's `expected` and `actual` row counts."""
        return self.published.sibling("held")

    def offer(self, df: DataFrame, manifests_df: DataFrame) -> None:
        """Stage `df`, audit each batch, publish those that pass and hold the rest.

        Held rows are re-audited on every call, so a batch is published once its remaining rows or
        manifest arrive. Manifests persist across calls. Additional rows for an already published
        batch are held. Resubmitting the same rows is idempotent.
        """
        schema_ddl = as_struct(df.schema).toDDL()
        template_df = _with_derived_columns(
            df.withColumn("release_no", F.lit(_UNRELEASED))
        )
        partition_by = [
            name for name in ("release_no", BUSINESS_DAY) if name in template_df.columns
        ]
        staging.prepare_for_append(self.published, template_df.schema, partition_by)
        staging.prepare_for_append(
            self.held, f"{schema_ddl}, expected BIGINT, actual BIGINT"
        )
        releases = {int(partition[0]) for partition in self.published.partitions()}
        release_no = max(releases, default=_UNRELEASED) + 1

        with ScratchSpace(self.published.spark) as scratch:
            df = self._with_held(df)
            released_df = None
            if releases:
                released_df = scratch.keep(
                    semi_join(self._ledger(releases), df.select("batch_id"))
                )
                df = self._unpublished(df, released_df, scratch)
            audit_df = scratch.keep(
                _audit(df, self._all_claims(manifests_df), released_df)
            )

            flagged_df = lookup_join(
                df, audit_df.select("batch_id", "passed"), ["batch_id"]
            )
            release_expr = F.when(F.col("passed"), release_no).otherwise(_UNRELEASED)
            output_df = _with_derived_columns(
                flagged_df.withColumn("release_no", release_expr).drop("passed")
            )
            audited_count = audit_df.agg(F.sum("offered")).first()[0] or 0
            check = expect_rows(audited_count, f"the rows staged for {self.published}")
            staging_table = staging.stage(
                self.published, output_df, partition_by, check
            )

            held_partitions = {
                part
                for part in staging_table.partitions()
                if int(part[0]) == _UNRELEASED
            }
            failed_batches_df = audit_df.filter("NOT passed").select(
                "batch_id", "expected", "actual"
            )
            held_df = (
                staging_table.read()
                .filter(F.col("release_no") == _UNRELEASED)
                .drop(*partition_by)
            )
            held_df = lookup_join(
                held_df, failed_batches_df, ["batch_id"], null_matches=True
            )
            held_df = scratch.keep(rebalance_small_output(held_df))
            staging_table.drop_partitions(held_partitions)
            # Publish first: a failure between these writes leaves rows in both tables, never lost.
            staging.append_staged(self.published, staging_table)
            staging.replace_table(self.held, held_df)

    def _with_held(self, df: DataFrame) -> DataFrame:
        """Union `df` with the held rows it does not already contain."""
        held_df = self.held.read().select(*map(named, df.columns))
        if held_df.isEmpty():
            return df
        resubmitted_df = semi_join(df, held_df.select("batch_id"), null_matches=True)
        return df.unionByName(missing_copies(held_df, resubmitted_df))

    def _unpublished(
        self, df: DataFrame, released_df: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Exclude published rows, scanning only releases that contain a batch in `released_df`."""
        releases = [
            row.release_no
            for row in released_df.select("release_no").distinct().collect()
        ]
        if not releases:
            return df
        batch_ids_df = released_df.select("batch_id")
        published_df = self.published.read().filter(F.col("release_no").isin(releases))
        published_df = semi_join(published_df, batch_ids_df).select(
            *map(named, df.columns)
        )
        extra_df = scratch.keep(
            missing_copies(semi_join(df, batch_ids_df), published_df)
        )
        return anti_join(df, batch_ids_df).unionByName(extra_df)

    def _ledger(self, releases: set[int]) -> DataFrame:
        """Return one row per published batch. Each release is recorded by the next `offer` call."""
        schema = "batch_id BIGINT, released_rows BIGINT, release_no INT"
        release_log = staging.prepare_for_append(
            self.published.sibling("released"), schema, ["release_no"]
        )
        missing_releases = releases - {
            int(release_no) for (release_no,) in release_log.partitions()
        }
        if missing_releases:
            published_df = self.published.read().filter(
                F.col("release_no").isin(missing_releases)
            )
            counts_df = count_rows(
                published_df, ["batch_id", "release_no"], "released_rows"
            )
            staging.append_staged(
                release_log, staging.stage(release_log, counts_df, ["release_no"])
            )
        return release_log.read()

    def _all_claims(self, manifests_df: DataFrame) -> DataFrame:
        """Persist new manifest counts and return the first row count declared for each batch."""
        counts_table = self.published.sibling("claims").ensure(
            "batch_id BIGINT, declared_rows BIGINT"
        )
        incoming_df = manifests_df.groupBy("batch_id").agg(
            F.max("declared_rows").alias("declared_rows")
        )
        counts_table.append(
            incoming_df.dropna().join(counts_table.read(), "batch_id", "left_anti")
        )
        return counts_table.read()


def _with_derived_columns(df: DataFrame) -> DataFrame:
    return with_business_day(df) if "dt" in df.columns else df


def _audit(
    df: DataFrame, declared_counts_df: DataFrame, released_df: DataFrame | None
) -> DataFrame:
    """Return each batch's `offered` row count and audit result. `actual` includes published rows."""
    audit_df = check_batch_counts(df, declared_counts_df).filter("actual > 0")
    audit_df = audit_df.withColumn("offered", F.col("actual"))
    if released_df is None:
        return audit_df
    released_count = F.col("released_rows")
    return lookup_join(audit_df, released_df, ["batch_id"]).withColumns(
        {
            "actual": F.col("actual") + F.coalesce(released_count, F.lit(0)),
            "passed": F.col("passed") & released_count.isNull(),
        }
    )
