"""Select the most frequent entries from a table of counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `n`. Tied rows are all kept or all dropped.

    The cutoff comes from a histogram of `n`, so the table itself is never sorted or collected.
    """
    cumulative_rows = 0
    for n, row_count in (
        counts.groupBy("n").count().orderBy(F.desc("n")).take(limit + 1)
    ):
        cumulative_rows += row_count
        if cumulative_rows > limit:
            return counts.filter(F.col("n") > n)
    return counts
