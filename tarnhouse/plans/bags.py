"""Compare tables without a key as multisets of rows, using null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.names import named

# Maximum number of copies of one row that a task generates per batch.
_COPIES_PER_STEP = 100_000


def count_copies(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row from either side, with its `old_copies` and `new_copies` counts.

    Aggregating over the union avoids a join and combines duplicates map-side, before the shuffle.
    """
    is_old = F.col("_is_old")
    combined = old_df.withColumn("_is_old", F.lit(True)).unionByName(
        new_df.withColumn("_is_old", F.lit(False))
    )
    return combined.groupBy(*map(named, old_df.columns)).agg(
        F.count_if(is_old).alias("old_copies"), F.count_if(~is_old).alias("new_copies")
    )


def missing_copies(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return the rows of `expected_df` missing from `actual_df`, preserving duplicates.

    Equivalent to `exceptAll`, but avoids building all copies of a row in one task's memory.
    """
    missing_count = F.col("new_copies") - F.col("old_copies")
    batch_offsets = F.sequence(
        F.lit(0).cast("bigint"), missing_count - 1, F.lit(_COPIES_PER_STEP)
    )
    batches = (
        count_copies(actual_df, expected_df)
        .filter(missing_count > 0)
        .withColumn("_done", F.explode(batch_offsets))
        .hint("rebalance")
    )
    batch_size = F.least(missing_count - F.col("_done"), F.lit(_COPIES_PER_STEP)).cast(
        "int"
    )
    replicated = batches.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), batch_size))
    )
    return replicated.select(*map(named, expected_df.columns))
