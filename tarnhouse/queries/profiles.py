"""Data profiling, approximate aggregates, forecasting and anomaly detection for the feed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators import (
    anomalies,
    forecasting,
    manifests,
    profiling,
    sampling,
    sketches,
)
from tarnhouse.queries.workspace import VALID_DAY_SQL, new_namespace
from tarnhouse.sources.datasets import read_dataset


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile two datasets' record columns: null and distinct counts, range and max length."""
    feed_df, noted_df = (
        read_dataset(spark, data_dir, name) for name in ("dated_rows", "noted_rows")
    )
    tables = {"dated_rows": feed_df.select("id", "dt", "label"), "noted_rows": noted_df}
    return profiling.profile_columns(tables)


COLUMN_PROFILE_SQL = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           min({column})::VARCHAR AS min_value, max({column})::VARCHAR AS max_value,
           max(length({column}::VARCHAR)) FILTER ('{column}' <> 'id') AS max_length
    FROM {table}
    """
    for table, columns in (
        ("dated_rows", "id dt label"),
        ("noted_rows", "id label note"),
    )
    for column in columns.split()
)


def partition_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content checksum per day that another engine can reproduce."""
    feed_df = read_dataset(spark, data_dir, "dated_rows")
    return profiling.compute_fingerprints(feed_df, ["dt"], ["id", "label"])


PARTITION_FINGERPRINTS_SQL = """
WITH hashed AS (
    SELECT dt, sha256(coalesce(id::VARCHAR, 'N') || '|' || coalesce('V' || label, 'N')) AS digest
    FROM dated_rows
)
SELECT dt, count(*) AS row_count,
       (sum(('0x' || digest[:15])::BIGINT) % (1::HUGEINT << 60))::BIGINT AS fingerprint
FROM hashed GROUP BY dt
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sender's late-arriving row count and lag relative to the business date."""
    return manifests.lateness_by_sender(
        read_dataset(spark, data_dir, "dated_rows"),
        read_dataset(spark, data_dir, "deliveries"),
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH lags AS (
    SELECT sender, (landed_at::DATE - {VALID_DAY_SQL})::INT AS lag
    FROM dated_rows LEFT JOIN (SELECT DISTINCT batch_id, sender FROM deliveries) USING (batch_id)
)
SELECT sender, count(*) AS row_count, count(*) - count(lag) AS undated_rows,
       count(*) FILTER (lag > 0) AS late_rows,
       list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag_days,
       max(lag) AS max_lag_days
FROM lags GROUP BY sender
"""


def sample_partitions(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the feed, stratified by day, for spot checks."""
    return sampling.sample_groups(
        read_dataset(spark, data_dir, "dated_rows"), ["dt"], size, seed
    )


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use only those to estimate daily and trailing 7-day distinct ids."""
    sketches_df = sketches.build_daily_sketches(
        read_dataset(spark, data_dir, "dated_rows")
    )
    stored_df = new_namespace(spark).table("id_sketches").rebuild(sketches_df).read()
    return sketches.estimate_distinct_trailing(stored_df, days=7).select(
        F.col("day").cast("string").alias("dt"),
        "row_count",
        F.col("on_day").alias("ids_day"),
        F.col("in_period").alias("ids_7d"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per day, measured from the start of the day."""
    return sketches.delay_quantiles(read_dataset(spark, data_dir, "dated_rows"))


def approx_frequent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels in at least 0.5% of feed rows, with 0.1% tolerance, to detect skew early."""
    feed_df = read_dataset(spark, data_dir, "dated_rows")
    return sketches.frequent_values(feed_df, "label", share=0.005, tolerance=0.001)


def expected_count_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 1, 1),
    last: date = date(2026, 2, 25),
) -> DataFrame:
    """Store per-label row count forecasts for the week after `last` and compare with actuals."""
    feed_df, labels_df = (
        read_dataset(spark, data_dir, name) for name in ("dated_rows", "label_tree")
    )
    forecast_df = forecasting.forecast_counts(
        feed_df, labels_df, first, last, days_ahead=7
    )
    stored_df = (
        new_namespace(spark).table("expected_counts").rebuild(forecast_df).read()
    )
    return forecasting.check_against_forecast(feed_df, stored_df).select(
        "label", F.col("day").cast("string").alias("dt"), "actual_rows", "expected_rows"
    )


def unusual_batches(
    spark: SparkSession, data_dir: str, new_since: datetime = datetime(2026, 2, 19)
) -> DataFrame:
    """Rank batches since `new_since` by deviation from their sender's historical baseline."""
    feed_df, manifests_df = (
        read_dataset(spark, data_dir, name) for name in ("dated_rows", "deliveries")
    )
    return anomalies.rank_unusual_batches(feed_df, manifests_df, new_since)


def unusual_partner_batches(
    spark: SparkSession, data_dir: str, new_since: datetime = datetime(2026, 2, 19)
) -> DataFrame:
    """Rank new batches against each partner's baseline; partner manifests have no row counts."""
    feed_df = read_dataset(spark, data_dir, "partner_rows")
    deliveries_df = read_dataset(spark, data_dir, "partner_deliveries")
    manifests_df = deliveries_df.withColumn("declared_rows", F.lit(None).cast("bigint"))
    return anomalies.rank_unusual_batches(feed_df, manifests_df, new_since)
