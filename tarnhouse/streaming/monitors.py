"""Streaming aggregations that keep a small report table up to date.

Spark's state store holds the running totals, and each micro-batch upserts the rows that changed.
Both functions return the started query; see `start_stream` for `every`. The state is spread over
`state_partitions`, by default the session's shuffle partitions. That number is fixed at the first
start, and each partition adds overhead to every micro-batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.catalog import Table, staging
from tarnhouse.functions.days import hour_start
from tarnhouse.operators.updates import upsert
from tarnhouse.plans.scratch import ScratchSpace
from tarnhouse.session import get_shuffle_partitions, with_settings
from tarnhouse.streaming.runner import start_stream

# The state never expires, so keep it on disk in RocksDB rather than on the heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# `batch_id` increases over time, so a micro-batch touches few blocks of consecutive ids. Block
# numbers wrap around, which bounds the partition count for any range of ids.
_BLOCK_BITS = 17
_BLOCKS = 256


def start_hourly_changes(
    changes: DataFrame,
    table: Table,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count distinct changes per event-time `hour_start` and `op`. Late data updates past hours."""
    counts = (
        changes.select(
            "change_id", hour_start(F.col("changed_at")).alias("hour_start"), "op"
        )
        .dropDuplicates(["change_id"])
        .groupBy("hour_start", "op")
        .agg(F.count("*").alias("change_count"))
        .withColumn("year", F.year("hour_start"))
    )
    return _start_upsert_stream(
        counts, table, ["hour_start", "op"], "year", every, state_partitions
    )


def start_batch_completion(
    feed: DataFrame,
    manifests: DataFrame,
    table: Table,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Track each feed batch's `status`: 'undeclared', 'short', 'complete' or 'over'.

    Both streams feed one aggregation, so either may arrive first. The state is one row per batch,
    whereas a stream-stream join would have to retain every row.
    """
    events = feed.select("batch_id", F.lit(1).alias("landed"), "landed_at").unionByName(
        manifests.select("batch_id", "declared_rows"), allowMissingColumns=True
    )
    declared_rows = F.col("declared_rows")
    landed_rows = F.col("landed_rows")
    status = (
        F.when(declared_rows.isNull(), "undeclared")
        .when(landed_rows < declared_rows, "short")
        .when(landed_rows == declared_rows, "complete")
        .otherwise("over")
    )
    block = F.pmod(F.shiftright("batch_id", _BLOCK_BITS), F.lit(_BLOCKS))
    batches = (
        events.filter(F.col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            F.max(declared_rows).alias("declared_rows"),
            F.count("landed").alias("landed_rows"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumns({"status": status, "batch_block": block})
    )
    return _start_upsert_stream(
        batches, table, ["batch_id"], "batch_block", every, state_partitions
    )


def _start_upsert_stream(
    aggregates: DataFrame,
    table: Table,
    key: Sequence[str],
    partition_column: str,
    every: str | None,
    state_partitions: int | None,
) -> StreamingQuery:
    staging.prepare_for_append(table, aggregates.schema, [partition_column])

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # Evaluating a micro-batch updates the state store, so materialize it exactly once.
        with ScratchSpace(table.spark) as scratch:
            upsert(table, scratch.keep(batch_df), key)

    n_partitions = str(
        state_partitions or get_shuffle_partitions(aggregates.sparkSession)
    )
    settings = {**_STATE_ON_DISK, "spark.sql.shuffle.partitions": n_partitions}
    stream = with_settings(aggregates, settings)
    return start_stream(stream, table, write_batch, every, output_mode="update")
