"""Reconcile the feed against the manifests that senders submit with their batches.

A manifest has `batch_id`, `sender`, `sent_at`, `declared_rows` and `declared_days`. It may be
submitted more than once, but always as an exact duplicate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.days import days_late, parse_day
from tarnhouse.operators.checks import check_declared_counts, check_group_counts
from tarnhouse.plans.joins import lookup_join


def deduplicate_manifests(manifests: DataFrame, *columns: str) -> DataFrame:
    """Return `batch_id` and `columns` for each manifest, with duplicates removed."""
    return manifests.select("batch_id", *columns).distinct()


def check_batch_counts(feed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Check that each batch has its declared row count. Undeclared batches fail."""
    declared = deduplicate_manifests(manifests, "declared_rows")
    expected = declared.withColumnRenamed("declared_rows", "expected")
    return check_declared_counts(feed, ["batch_id"], expected)


def check_day_counts(feed: DataFrame, manifests: DataFrame) -> DataFrame:
    """Check that the row count for each `dt` matches the total declared across all manifests."""
    declared = deduplicate_manifests(manifests, "declared_days").select(
        F.inline("declared_days")
    )
    expected = declared.filter(F.col("row_count").isNotNull())
    return check_group_counts(
        feed, ["dt"], expected.withColumnRenamed("row_count", "expected")
    )


def lateness_by_sender(
    feed: DataFrame, manifests: DataFrame, percentile: int = 95
) -> DataFrame:
    """Report, per sender, how many rows arrive after their business date and their lag in days.

    The percentile indicates how long to wait before treating a daily partition as complete. It is
    exact and computed from a lag histogram, which avoids shuffling a sender's rows to one task.
    """
    lag = days_late(F.col("landed_at"), parse_day(F.col("dt"))).alias("lag")
    batch_counts = feed.groupBy("batch_id", lag).count()
    histogram = (
        lookup_join(
            batch_counts, deduplicate_manifests(manifests, "sender"), ["batch_id"]
        )
        .groupBy("sender", "lag")
        .agg(F.sum("count").alias("rows"))
    )

    lag, row_count = F.col("lag"), F.col("rows")
    dated_count = F.sum(F.when(lag.isNotNull(), row_count))
    window = Window.partitionBy("sender")
    reaches_percentile = (
        dated_count.over(window.orderBy("lag")) * 100
        >= dated_count.over(window) * percentile
    )
    return (
        histogram.withColumn("covers", reaches_percentile)
        .groupBy("sender")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(lag.isNull(), row_count).otherwise(0)).alias("undated_rows"),
            F.sum(F.when(lag > 0, row_count).otherwise(0)).alias("late_rows"),
            F.min(F.when(F.col("covers"), lag)).alias(f"p{percentile}_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
