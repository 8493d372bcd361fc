"""Approximate aggregates from mergeable sketches, for when exact results need a full shuffle."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.days import parse_day, seconds_late
from tarnhouse.functions.names import named

# 2^14 buckets: at most 16 KB per sketch, with a standard error of 0.8%.
_LOG_BUCKETS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# A frequent-items sketch with m counters overestimates a count by at most 3.5 / m of all rows.
_ERROR_TIMES_COUNTERS = 3.5

# Number of per-task frequent-items sketches combined in each group before the final merge.
_MERGE_FAN_IN = 512


def build_daily_sketches(feed: DataFrame, column: str = "id") -> DataFrame:
    """Return the `row_count` and a HyperLogLog `sketch` of `column` for each valid `day`.

    Sketches from multiple loads can be stored together; the functions below merge them.
    """
    sketches_by_dt = feed.groupBy("dt").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(named(column), _LOG_BUCKETS).alias("sketch"),
    )
    daily_sketches = sketches_by_dt.select(
        parse_day(F.col("dt")).alias("day"), "row_count", "sketch"
    )
    return daily_sketches.filter(F.col("day").isNotNull())


def estimate_distinct_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the distinct count `estimate` for the inclusive date range."""
    sketches_in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return sketches_in_range.agg(_estimate_distinct(F.col("sketch")).alias("estimate"))


def estimate_distinct_trailing(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate daily and trailing-window distinct counts for each day that has rows.

    `on_day` covers the day itself, and `in_period` covers the `days` days ending on it.
    """
    is_same_day = F.col("ahead") == 0
    return (
        sketches.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("day", F.col("ahead")).alias("day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("row_count"))).alias("row_count"),
            _estimate_distinct(F.when(is_same_day, F.col("sketch"))).alias("on_day"),
            _estimate_distinct(F.col("sketch")).alias("in_period"),
        )
        .filter(F.col("row_count").isNotNull())
    )


def delay_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate arrival delay percentiles per valid `dt`, in seconds since the start of that day."""
    day = parse_day(F.col("dt"))
    delay = seconds_late(F.col("landed_at"), F.col("dt").try_cast("date"))
    quantiles = F.percentile_approx(
        delay, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    grouped_by_day = feed.filter(day.isNotNull()).groupBy("dt")
    return grouped_by_day.agg(
        F.count("*").alias("row_count"),
        *[
            quantiles[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ],
    )


def frequent_values(
    rows: DataFrame, column: str, share: float, tolerance: float
) -> DataFrame:
    """Return the non-null values in at least `share` of the non-null rows, with `estimated_rows`.

    There are no false negatives. Counts are never underestimated, and are overestimated by less
    than `tolerance` times the row count, so values just under `share` may also be reported.
    """
    num_counters = math.ceil(2 * _ERROR_TIMES_COUNTERS / tolerance)
    # At most this many values can reach the threshold, even with the maximum overestimate.
    max_items = math.floor(1 / (share - tolerance))
    merge_group = F.floor(F.spark_partition_id() / _MERGE_FAN_IN).alias("merge_group")
    partial_sketches = (
        rows.filter(named(column).isNotNull())
        .select(named(column).alias("value"), merge_group)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
        )
    )
    # Combining zero sketches fails. Group by a constant so that empty input produces no group.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    return (
        merged.select(
            "rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})"))
        )
        .filter(
            F.col("count") >= F.col("rows") * F.lit(str(share)).cast("decimal(12, 12)")
        )
        .select(F.col("item").alias(column), F.col("count").alias("estimated_rows"))
    )


def _estimate_distinct(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
