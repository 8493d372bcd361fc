"""Incrementally maintained summary of the feed by day and label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.catalog import Table
from tarnhouse.catalog.partitions import in_partitions, collect_partitions
from tarnhouse.functions.days import parse_day

DAY_FOLDER = "day_folder"


def build_summary(summary_table: Table, feed_df: DataFrame) -> None:
    """Rebuild the summary from the full feed."""
    summary_table.rebuild(
        _summarize(feed_df, refreshed=False), partition_by=[DAY_FOLDER]
    )


def refresh_summary(
    summary_table: Table, feed_df: DataFrame, arrived: DataFrame
) -> None:
    """Recompute the days that appear in `arrived` and mark them as `refreshed`.

    `feed_df` must contain all rows, including `arrived`: distinct counts are not additive, so each
    day is recomputed in full. The day filter is pushed down, which prunes a partitioned feed.
    """
    day_filter = in_partitions(["dt"], collect_partitions(arrived, ["dt"]))
    summary_table.overwrite_partitions(
        _summarize(feed_df.filter(day_filter), refreshed=True)
    )


def _summarize(feed_df: DataFrame, refreshed: bool) -> DataFrame:
    # Give every dt its own partition, even if the value is not a valid directory name.
    dt = F.col("dt")
    partition_value = F.when(parse_day(dt).isNotNull(), dt).otherwise(
        F.concat(F.lit("other-"), F.md5(dt))
    )
    return feed_df.groupBy("dt", "label").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.lit(refreshed).alias("refreshed"),
        partition_value.alias(DAY_FOLDER),
    )
