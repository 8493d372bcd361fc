"""Streaming table loads: append, append with deduplication, or merge CDC changes.

The state these streams need is as large as the table, so they use the table itself as their state.
Each returns the started query; see `start_stream` for `every`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.catalog import Table, exactly_once, staging
from tarnhouse.catalog.partitions import Partition, collect_partitions
from tarnhouse.functions.days import BUSINESS_DAY, with_business_day
from tarnhouse.functions.names import named
from tarnhouse.operators.changes import (
    CHANGE_ORDER,
    get_latest_valid_changes,
    is_delete,
    invalid_change_reason,
)
from tarnhouse.operators.updates import replace_keys
from tarnhouse.plans.bags import count_copies
from tarnhouse.plans.joins import broadcast_if_small, semi_join
from tarnhouse.plans.scratch import ScratchSpace
from tarnhouse.plans.writing import rebalance_small_output
from tarnhouse.streaming.runner import start_stream

# An upper estimate of a 64-bit key's size in a broadcast.
_KEY_BYTES = 32


def start_append(
    stream: DataFrame,
    table: Table,
    partition_by: Sequence[str] = ("dt",),
    every: str | None = None,
) -> StreamingQuery:
    """Append every row exactly once.

    Rows with invalid partition values are quarantined in `<table>_set_aside`.
    """
    staging.prepare_for_append(table, stream.schema, partition_by)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        exactly_once.append_or_quarantine(table, batch_df, batch_id)

    return start_stream(stream, table, write_batch, every)


def start_deduplication(
    stream: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append each distinct row once, however late its duplicates arrive. Comparison is null-safe.

    Duplicates share the same `dt`, so only the day partitions in a micro-batch are scanned.
    """
    staging.prepare_for_append(table, with_business_day(stream).schema, [BUSINESS_DAY])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        exactly_once.begin_load(table, batch_id)
        partitions, batch_row_count = _find_overlapping_partitions(batch_df, table)
        existing_df = table.read_partitions(partitions).select(
            *map(named, stream.columns)
        )
        table.append(
            with_business_day(
                filter_unseen_rows(batch_df, existing_df, batch_row_count)
            )
        )

    return start_stream(stream, table, write_batch, every)


def _find_overlapping_partitions(
    batch_df: DataFrame, table: Table
) -> tuple[set[Partition], int]:
    """Return the existing partitions that `batch_df` overlaps and its row count (0 if no overlap).

    Each action rereads the whole micro-batch, so both are computed in a single scan.
    """
    existing_partitions = table.partitions()
    if not existing_partitions:
        return set(), 0
    observation = Observation()
    observed_df = batch_df.select("dt").observe(observation, F.count("*").alias("rows"))
    overlap = (
        collect_partitions(with_business_day(observed_df), [BUSINESS_DAY])
        & existing_partitions
    )
    return overlap, observation.get["rows"] if overlap else 0


def filter_unseen_rows(
    batch_df: DataFrame, existing_df: DataFrame, batch_row_count: int | None = None
) -> DataFrame:
    """Return the distinct rows of `batch_df` that aren't in `existing_df`.

    The batch's row hashes filter `existing_df` during the scan, so a late row doesn't shuffle its
    whole day partition. `batch_row_count` only determines whether the hashes are broadcast; if it
    is omitted, the batch is counted.
    """
    if batch_row_count is None:
        batch_row_count = batch_df.count()
    row_hash = F.xxhash64(*map(named, batch_df.columns))
    hashes = batch_df.select(row_hash.alias("_hash"))
    hashes = broadcast_if_small(hashes, batch_row_count * _KEY_BYTES)
    candidate_duplicates = existing_df.join(
        hashes, row_hash == F.col("_hash"), "left_semi"
    )
    return (
        count_copies(candidate_duplicates, batch_df)
        .filter("old_copies = 0")
        .drop("old_copies", "new_copies")
    )


def start_merge(
    changes: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Merge changes into one current row per record, with its latest `change_id` and `changed_at`.

    A record's latest delete is kept as a tombstone in `<table>_deleted`, so a late-arriving older
    change can't restore it. Invalid changes go to `<table>_unusable` with their `reason`. Each
    micro-batch rewrites the day partitions it touches, so prefer large batches for large tables.
    """
    version_columns = ["id", *CHANGE_ORDER]
    changes_with_reason = changes.withColumn("reason", invalid_change_reason())
    staging.prepare_for_append(
        table, with_business_day(changes.drop("op")).schema, [BUSINESS_DAY]
    )
    tombstone_table = staging.prepare_for_append(
        table.sibling("deleted"), changes.select(version_columns).schema
    )
    quarantine_table = staging.prepare_for_append(
        table.sibling("unusable"), changes_with_reason.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_changes = rebalance_small_output(
            batch_df.filter(F.col("reason").isNotNull())
        )
        exactly_once.append_once(quarantine_table, invalid_changes, batch_id)
        with ScratchSpace(table.spark) as scratch:
            latest_changes = scratch.keep(
                get_latest_valid_changes(batch_df.drop("reason"))
            )
            ids = broadcast_if_small(
                latest_changes.select("id"), latest_changes.count() * _KEY_BYTES
            )
            # One scan finds both the version and the day partition of each record in the batch.
            live_versions = table.read().select(
                *version_columns, BUSINESS_DAY, F.lit(True).alias("_is_live")
            )
            all_versions = live_versions.unionByName(
                tombstone_table.read(), allowMissingColumns=True
            )
            matched_versions = scratch.keep(all_versions.join(ids, "id", "left_semi"))
            changes_to_apply = scratch.keep(
                _drop_stale_changes(latest_changes, matched_versions)
            )
            # Write tombstones first: if the job fails between writes, a retry reapplies the batch.
            deletes = changes_to_apply.filter(is_delete()).select(version_columns)
            if semi_join(
                matched_versions.filter("_is_live IS NULL"), deletes.select("id")
            ).isEmpty():
                tombstone_table.append(deletes)
            else:
                replace_keys(
                    tombstone_table, deletes.select("id"), deletes, found=deletes
                )
            upserts = with_business_day(
                changes_to_apply.filter(~is_delete()).drop("op")
            )
            live_matches = matched_versions.filter("_is_live").drop("_is_live")
            replace_keys(table, changes_to_apply.select("id"), upserts, live_matches)

    return start_stream(changes_with_reason, table, write_batch, every)


def _drop_stale_changes(changes: DataFrame, existing_versions: DataFrame) -> DataFrame:
    """Drop changes whose record has a strictly newer version in `existing_versions`."""
    versions = existing_versions.select(
        F.col("id").alias("_id"), F.struct(*CHANGE_ORDER).alias("_version")
    )
    is_stale = (F.col("id") == F.col("_id")) & (
        F.struct(*CHANGE_ORDER) < F.col("_version")
    )
    return changes.join(versions, is_stale, "left_anti")
