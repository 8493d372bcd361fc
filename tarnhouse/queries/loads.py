"""Verified table loads: full rebuilds, incremental loads and write-audit-publish."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.catalog import staging
from tarnhouse.errors import CheckFailed
from tarnhouse.functions.days import timestamp_ntz_literal
from tarnhouse.jobs import table_loads
from tarnhouse.jobs.incremental import IncrementalLoad
from tarnhouse.jobs.publication import AuditedTable
from tarnhouse.jobs.validation import validate_and_load
from tarnhouse.operators.reads import count_rows, compare_row_counts, partition_counts
from tarnhouse.plans.ordering import sort_rows
from tarnhouse.queries.workspace import (
    DAY_TABLE_SQL,
    EVOLVED_TABLE_SQL,
    FEBRUARY,
    BATCH_CUTOFFS,
    VALID_DAY_SQL,
    landed_before,
    load_plain_table,
    new_namespace,
)
from tarnhouse.sources.datasets import read_dataset


def table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a table from `plain_rows`, verify its row count and read it back by name."""
    source_df = read_dataset(spark, data_dir, "plain_rows")
    return table_loads.round_trip(new_namespace(spark), source_df).read()


TABLE_ROUND_TRIP_SQL = "SELECT id, label FROM plain_rows"


def partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a date-partitioned table from the feed, verify it, and count rows per partition."""
    source_df = read_dataset(spark, data_dir, "dated_rows").select("id", "dt", "label")
    return partition_counts(
        table_loads.partitioned_load(new_namespace(spark), source_df), "c"
    )


PARTITIONED_LOAD_SQL = f"SELECT dt, count(*) AS c FROM {DAY_TABLE_SQL} GROUP BY dt"


def schema_evolution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `plain_rows`, add `note`, append `noted_rows`, verify, and return rows sorted by id."""
    old_df, new_df = (
        read_dataset(spark, data_dir, name) for name in ("plain_rows", "noted_rows")
    )
    return sort_rows(
        table_loads.schema_evolution(new_namespace(spark), old_df, new_df).read(),
        ["id"],
    )


SCHEMA_EVOLUTION_LOAD_SQL = f"SELECT * FROM {EVOLVED_TABLE_SQL} ORDER BY id NULLS FIRST"


def load_and_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `plain_rows` and report row counts from the writer and an independent reader."""
    source_df = read_dataset(spark, data_dir, "plain_rows")
    return table_loads.load_and_verify(
        new_namespace(spark), source_df, source_df.count()
    )


LOAD_AND_VERIFY_SQL = """
SELECT unnest(['writer', 'reader']) AS checked_by,
       count(*) AS expected, count(*) AS actual, true AS passed
FROM plain_rows
"""


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in four runs; the second is interrupted before checkpointing, then retried."""
    feed_df = read_dataset(spark, data_dir, "dated_rows")
    loader = IncrementalLoad(new_namespace(spark).table("feed"))
    loader.run(feed_df, BATCH_CUTOFFS[0])
    loader.write(feed_df, loader.begin(feed_df, BATCH_CUTOFFS[1]))
    loader.run(feed_df, BATCH_CUTOFFS[1])
    loader.run(feed_df)
    loader.run(feed_df)
    return loader.table.read()


INCREMENTAL_LOAD_SQL = """
SELECT id, dt, label,
       CASE WHEN landed_at < '2026-01-22' THEN 1
            WHEN landed_at < '2026-02-12' THEN 2 ELSE 3 END AS run_no
FROM dated_rows WHERE dt IS DISTINCT FROM ''
"""


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows into a partitioned table, quarantine the rest, and return their union."""
    feed_df = read_dataset(spark, data_dir, "dated_rows")
    return validate_and_load(new_namespace(spark).table("feed"), feed_df)


VALIDATE_AND_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN id IS NULL THEN 'missing_id'
               WHEN {VALID_DAY_SQL} IS NULL THEN 'bad_dt'
               WHEN {VALID_DAY_SQL} > landed_at::DATE THEN 'future_dt' END AS reject_reason
FROM dated_rows
"""


def write_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batches that match their manifest; count published and held rows per day."""
    table = AuditedTable(new_namespace(spark).table("feed"))
    table.offer(
        read_dataset(spark, data_dir, "dated_rows"),
        read_dataset(spark, data_dir, "deliveries"),
    )
    return compare_row_counts(
        ["dt"], published_rows=table.published.read(), held_rows=table.held.read()
    )


WRITE_AUDIT_PUBLISH_SQL = """
WITH passing AS (
    SELECT batch_id, count(*) FROM dated_rows GROUP BY batch_id
    INTERSECT SELECT batch_id, declared_rows FROM deliveries
)
SELECT dt, count(passing.batch_id) AS published_rows,
       count(*) - count(passing.batch_id) AS held_rows
FROM dated_rows LEFT JOIN passing USING (batch_id) GROUP BY dt
"""


def release_held_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish in two runs, the first missing some manifests; count rows per batch and release."""
    feed_df, manifests_df = (
        read_dataset(spark, data_dir, name) for name in ("dated_rows", "deliveries")
    )
    table = AuditedTable(new_namespace(spark).table("feed"))
    in_january = landed_before(FEBRUARY)
    table.offer(
        feed_df.filter(in_january),
        manifests_df.filter(F.col("sent_at") < timestamp_ntz_literal(BATCH_CUTOFFS[0])),
    )
    table.offer(feed_df.filter(~in_january), manifests_df)
    combined_df = table.published.read().unionByName(
        table.held.read(), allowMissingColumns=True
    )
    return count_rows(combined_df, ["batch_id", "release_no"])


RELEASE_HELD_BATCHES_SQL = """
WITH first_release AS (
    SELECT batch_id, count(*) AS row_count FROM dated_rows WHERE landed_at < '2026-02-01'
    GROUP BY batch_id
    INTERSECT SELECT batch_id, declared_rows FROM deliveries WHERE sent_at < '2026-01-22'
), second_audit AS (
    SELECT batch_id, count(*) AS row_count FROM dated_rows feed
    ANTI JOIN first_release ON first_release.batch_id = feed.batch_id AND landed_at < '2026-02-01'
    GROUP BY batch_id
), passing AS (
    FROM second_audit ANTI JOIN first_release USING (batch_id)
    INTERSECT SELECT batch_id, declared_rows FROM deliveries
)
SELECT batch_id, 1 AS release_no, row_count FROM first_release
UNION ALL SELECT batch_id, if(EXISTS (FROM first_release), 2, 1), row_count FROM passing
UNION ALL SELECT batch_id, NULL, row_count FROM (FROM second_audit EXCEPT FROM passing)
"""


class _SimulatedCrash(BaseException):
    """Simulates a killed process by aborting a load without triggering cleanup."""


def _simulate_crash(_: DataFrame) -> None:
    raise _SimulatedCrash


def rollback_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reader-side stats after a crashed rebuild, a rejected append and a valid append."""
    namespace = new_namespace(spark)
    table = load_plain_table(namespace, data_dir)
    incoming_df = read_dataset(spark, data_dir, "noted_rows").select("id", "label")
    expected_total = table.read().count() + incoming_df.count()
    reader = namespace.reader()
    stats_table = reader.table("findings").create(
        "attempt INT, committed BOOLEAN, row_count BIGINT, distinct_ids BIGINT"
    )

    def record_stats(attempt: int, committed: bool) -> None:
        df = reader.table(table.name).read()
        stats_table.append(
            df.agg(
                F.lit(attempt).alias("attempt"),
                F.lit(committed).alias("committed"),
                F.count("*").alias("row_count"),
                F.count_distinct("id").alias("distinct_ids"),
            )
        )

    attempts = (
        partial(staging.replace_table, table, incoming_df, check=_simulate_crash),
        partial(table_loads.append_expecting, table, incoming_df, expected_total + 1),
        partial(table_loads.append_expecting, table, incoming_df, expected_total),
    )
    for attempt, run_load in enumerate(attempts, start=1):
        try:
            run_load()
        except (_SimulatedCrash, CheckFailed):
            record_stats(attempt, committed=False)
        else:
            record_stats(attempt, committed=True)
    return namespace.table(stats_table.name).read()


ROLLBACK_FAILED_LOAD_SQL = f"""
SELECT unnest([1, 2]) AS attempt, false AS committed,
       count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM plain_rows
UNION ALL SELECT 3, true, count(*), count(DISTINCT id) FROM {EVOLVED_TABLE_SQL}
"""
