"""Distributed versions of ordered operations that Spark would otherwise run in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.names import named
from tarnhouse.functions.predicates import is_one_of
from tarnhouse.plans.scratch import checkpoint, materialize
from tarnhouse.schemas import create_dataframe
from tarnhouse.session import get_shuffle_partitions

SLICE_COLUMN = "slice"

# Number of rows sampled per task to detect hot keys. Misclassifying a key affects performance,
# never correctness.
_SAMPLES_PER_TASK = 1000

# The low bits of `monotonically_increasing_id` hold the row's index within its partition.
_POSITION_MASK = 2**33 - 1


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort all rows ascending, nulls first. Unlike `orderBy`, this spreads ties across tasks."""
    return _repartition_by_range(df, order_by).sortWithinPartitions(
        *map(named, order_by)
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Sort with `sort_rows` and prepend a global, 1-based row number column.

    `row_number` over a whole table runs in one task. Here each task numbers its own range
    partition, offset by the row count of the preceding partitions.
    """
    sorted_df = sort_rows(df, order_by)
    local_index = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    indexed = checkpoint(
        sorted_df.withColumns({"_range": F.spark_partition_id(), "_place": local_index})
    )

    # Safe to collect: one row per shuffle partition, regardless of table size.
    row_counts = dict(sorted(indexed.groupBy("_range").count().collect()))
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=1))
    offsets_df = create_dataframe(df.sparkSession, offsets, "_range INT, _first BIGINT")
    return indexed.join(F.broadcast(offsets_df), "_range").select(
        (F.col("_first") + F.col("_place")).alias(output_col), *map(named, df.columns)
    )


def slice_hot_keys(df: DataFrame, key_col: str, order_by: Sequence[str]) -> DataFrame:
    """Add a `slice` column so that a window over (key, slice) spreads hot keys across tasks.

    Rows with a hot key are split into consecutive `order_by` ranges, numbered in ascending order;
    all other rows get a null slice. The caller must carry counts or adjacent rows across slice
    boundaries. That step is cheap, as there are at most two (key, slice) pairs with a non-null
    slice per shuffle partition.
    """
    null_slice = F.lit(None).cast("int")
    hot_keys = find_hot_keys(df, key_col)
    if not hot_keys:
        return df.withColumn(SLICE_COLUMN, null_slice)
    is_hot = is_one_of(named(key_col), hot_keys)
    repartitioned = _repartition_by_range(df.filter(is_hot), [key_col, *order_by])
    # Range bounds are resampled on each evaluation, so materialize to keep the slices stable.
    sliced = materialize(repartitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))
    return df.filter(~is_hot).withColumn(SLICE_COLUMN, null_slice).unionByName(sliced)


def find_hot_keys(df: DataFrame, key_col: str) -> list:
    """Return the keys, including None, estimated to exceed an average shuffle partition's rows."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    row_count = df.count()
    if row_count == 0:
        return []
    sample_size = min(row_count, num_partitions * _SAMPLES_PER_TASK)
    key_counts = (
        df.select(named(key_col).alias("key"))
        .sample(sample_size / row_count, 0)
        .groupBy("key")
        .count()
    )
    hot_keys = key_counts.filter(F.col("count") > sample_size / num_partitions).orderBy(
        F.desc("count")
    )
    return [row.key for row in hot_keys.take(num_partitions)]


def _repartition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Break ties by input partition id, so large runs of equal rows are distributed too. Unlike a
    # random salt, this is deterministic across task retries.
    salted = df.withColumn("_origin", F.spark_partition_id())
    return salted.repartitionByRange(*map(named, order_by), "_origin").drop("_origin")
