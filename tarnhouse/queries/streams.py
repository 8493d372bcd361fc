"""Streaming queries that receive their input in three batches and restart after each.

The change log and the manifests are delivered newest first, so most of their records arrive late.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.plans.scratch import new_scratch_folder
from tarnhouse.queries.workspace import (
    DAY_TABLE_SQL,
    LATEST_VALID_CHANGES_SQL,
    split_into_three_batches,
    new_namespace,
)
from tarnhouse.sources.datasets import SCHEMAS, read_dataset
from tarnhouse.sources.inbox import Inbox
from tarnhouse.streaming import loads, monitors

_RECORD = ["id", "dt", "label"]


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a partitioned table as it arrives, exactly once across restarts."""
    table = new_namespace(spark).table("feed")
    for feed_stream in _simulate_arrivals(spark, data_dir, "dated_rows", "landed_at"):
        loads.start_append(feed_stream.select(_RECORD), table).awaitTermination()
    return table.read()


STREAM_APPEND_SQL = f"SELECT * FROM {DAY_TABLE_SQL}"


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed deduplicated on (id, dt, label), regardless of how late duplicates arrive."""
    table = new_namespace(spark).table("feed")
    for feed_stream in _simulate_arrivals(spark, data_dir, "dated_rows", "landed_at"):
        loads.start_deduplication(feed_stream.select(_RECORD), table).awaitTermination()
    return table.read().select(_RECORD)


STREAM_DEDUP_SQL = "SELECT DISTINCT id, dt, label FROM dated_rows"


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a CDC stream into a current-state table, handling late and duplicate changes."""
    table = new_namespace(spark).table("records")
    for change_stream in _simulate_arrivals(
        spark, data_dir, "row_changes", "changed_at", newest_first=True
    ):
        loads.start_merge(change_stream, table).awaitTermination()
    return table.read().select(*_RECORD, "change_id")


STREAM_MERGE_CHANGES_SQL = f"""
SELECT id, dt, label, change_id FROM {LATEST_VALID_CHANGES_SQL} WHERE op <> 'delete'
"""


def stream_hourly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain change counts per hour and operation from the CDC stream."""
    table = new_namespace(spark).table("hourly")
    for change_stream in _simulate_arrivals(
        spark, data_dir, "row_changes", "changed_at", newest_first=True
    ):
        monitors.start_hourly_changes(change_stream, table).awaitTermination()
    return table.read().select("hour_start", "op", "change_count")


STREAM_HOURLY_CHANGES_SQL = """
SELECT date_trunc('hour', changed_at) AS hour_start, op, count(DISTINCT change_id) AS change_count
FROM row_changes GROUP BY hour_start, op
"""


def stream_batch_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each batch's completion status from rows and manifests arriving in either order."""
    table = new_namespace(spark).table("batches")
    feed_streams = _simulate_arrivals(spark, data_dir, "dated_rows", "landed_at")
    manifest_streams = _simulate_arrivals(
        spark, data_dir, "deliveries", "sent_at", newest_first=True
    )
    for feed_stream, manifest_stream in zip(
        feed_streams, manifest_streams, strict=True
    ):
        monitors.start_batch_completion(
            feed_stream, manifest_stream, table
        ).awaitTermination()
    return table.read().select(
        "batch_id", "declared_rows", "landed_rows", "last_landed_at", "status"
    )


STREAM_BATCH_COMPLETION_SQL = """
WITH landed AS (
    SELECT batch_id, count(*) AS n, max(landed_at) AS last_landed_at
    FROM dated_rows WHERE batch_id IS NOT NULL GROUP BY batch_id
)
SELECT batch_id, declared_rows, coalesce(n, 0) AS landed_rows, last_landed_at,
       CASE WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN landed_rows < declared_rows THEN 'short'
            WHEN landed_rows = declared_rows THEN 'complete' ELSE 'over' END AS status
FROM landed FULL JOIN (SELECT DISTINCT batch_id, declared_rows FROM deliveries) USING (batch_id)
"""


def _simulate_arrivals(
    spark: SparkSession, data_dir: str, name: str, time: str, newest_first: bool = False
) -> Iterator[DataFrame]:
    """Write a dataset to an inbox in batches, yielding its streaming DataFrame after each."""
    inbox = Inbox(spark, new_scratch_folder(spark), SCHEMAS[name])
    batches = split_into_three_batches(read_dataset(spark, data_dir, name), time)
    for batch_df in reversed(batches) if newest_first else batches:
        inbox.deliver(batch_df)
        yield inbox.stream()
