"""Deterministic random sampling for spot checks: tens or hundreds of rows per group of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.hashing import row_hash
from tarnhouse.functions.names import named
from tarnhouse.plans.joins import lookup_join
from tarnhouse.plans.scratch import materialize
from tarnhouse.session import get_shuffle_partitions

# With N hash buckets per sampled row, only about 1/N of the input is shuffled.
_BUCKETS_PER_DRAW = 16


def sample_groups(
    df: DataFrame, group_by: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per group without replacement, keeping smaller groups in full.

    Every row, including each duplicate, is equally likely. The sample depends only on the seed and
    the data, not on row order or file layout. Conceptually, each group is sorted by row hash and
    `sample_size` indices are drawn from it. Row counts per hash bucket identify the few buckets
    that contain those indices, and only those buckets are shuffled and sorted.
    """
    if sample_size < 1:
        raise ValueError(f"size must be at least 1, but is {sample_size}")
    group_cols = [named(name) for name in group_by]
    all_cols = [named(name) for name in df.columns]
    min_buckets = max(
        sample_size * _BUCKETS_PER_DRAW, get_shuffle_partitions(df.sparkSession)
    )
    hashed = df.withColumn("_hash", row_hash(df.schema.fields)).withColumn(
        "_bucket", F.shiftright("_hash", 64 - min_buckets.bit_length())
    )

    group_window = Window.partitionBy(*group_cols)
    count = F.col("_count")
    bucket_counts = hashed.groupBy(*group_cols, "_bucket").agg(
        F.count("*").alias("_count")
    )
    bucket_counts = bucket_counts.withColumns(
        {
            "_start": F.sum(count).over(group_window.orderBy("_bucket")) - count,
            "_total": F.sum(count).over(group_window),
        }
    )
    # Sample the indices only in the group's first bucket, then propagate them to the others.
    sample_expr = _sample_distinct_indices(
        F.col("_total"), sample_size, F.xxhash64(F.lit(seed), *group_cols)
    )
    indices = F.first(F.when(F.col("_start") == 0, sample_expr), ignorenulls=True).over(
        group_window
    )
    sampled_buckets = bucket_counts.withColumn("_places", indices).select(
        *group_cols, "_bucket", _local_indices()
    )
    # Materialize so that Spark knows the actual size and can broadcast the result if it is small.
    sampled_buckets = materialize(sampled_buckets.filter(F.size("_places") > 0))

    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy(
        "_hash", *all_cols
    )
    return (
        lookup_join(
            hashed, sampled_buckets, [*group_by, "_bucket"], "inner", null_matches=True
        )
        .groupBy(*all_cols, "_bucket", "_hash", "_places")
        .agg(F.count("*").alias("_count"))
        .withColumn("_start", F.sum(count).over(bucket_window) - count)
        .select(*all_cols, _local_indices())
        .withColumn("_places", F.explode("_places"))
        .drop("_places")
    )


def _sample_distinct_indices(total: Column, sample_size: int, seed: Column) -> Column:
    """Sample up to `sample_size` distinct indices below `total` using Floyd's algorithm."""

    def add_index(indices: Column, upper_bound: Column) -> Column:
        index = F.pmod(F.xxhash64(seed, upper_bound), upper_bound + 1)
        is_duplicate = F.array_contains(indices, index)
        return F.array_append(
            indices, F.when(is_duplicate, upper_bound).otherwise(index)
        )

    upper_bounds = F.sequence(F.greatest(total - sample_size, F.lit(0)), total - 1)
    return F.aggregate(upper_bounds, F.array().cast("array<bigint>"), add_index)


def _local_indices() -> Column:
    """Return the sampled indices in [`_start`, `_start` + `_count`), relative to `_start`."""
    shifted = F.transform("_places", lambda index: index - F.col("_start"))
    return F.filter(shifted, lambda index: index.between(0, F.col("_count") - 1)).alias(
        "_places"
    )
