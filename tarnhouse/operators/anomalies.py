"""Anomaly detection: rank new batches by their deviation from the sender's historical baseline.

Each batch feature is converted to an approximate z-score, so that size, nulls, labels and timing
can be compared and combined.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.days import days_late, timestamp_ntz_literal, parse_day
from tarnhouse.operators.manifests import deduplicate_manifests
from tarnhouse.plans.joins import lookup_join
from tarnhouse.plans.ordering import add_row_numbers
from tarnhouse.plans.scratch import ScratchSpace, materialize

# Features that count the rows in a batch that meet a condition.
_RATE_FEATURES = ("null_ids", "null_labels", "bad_days", "late_rows", "new_labels")

# Log-scaled batch-level features, each mapped to a minimum standard deviation so that a very
# consistent sender isn't flagged for minor variation.
_LEVEL_FEATURES = {"size": 0.2, "declared_gap": 0.1, "delay": 0.3, "duration": 0.3}

# Variance floor for a sender's time of day on the unit circle, equivalent to about one hour.
_MIN_TIME_OF_DAY_VARIANCE = (2 * math.pi / 24) ** 2

# Minimum number of batches required to estimate a per-sender baseline.
_MIN_BATCHES = 5

# Width of a normal distribution's interdecile range (middle 80%), in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563


def rank_unusual_batches(
    feed: DataFrame, manifests: DataFrame, new_since: datetime, min_history: int = 20
) -> DataFrame:
    """Rank the batches that arrived at or after `new_since` by descending anomaly score.

    Earlier batches form the baseline. If a sender has fewer than `min_history` of them, its new
    batches are included too; if there are still too few, the global baseline is used. `score`
    combines the per-feature deviation columns, and `main_trait` names the feature with the largest
    deviation. Rows with a null batch id are ignored.
    """
    batches = _compute_batch_features(feed, manifests, new_since, min_history)
    baseline_batches = batches.filter("sets_norm")
    aggregates = _baseline_aggregates()
    global_baseline = baseline_batches.agg(*aggregates).first().asDict()
    sender_baselines = baseline_batches.groupBy("sender").agg(
        F.count("*").alias("history"), *aggregates
    )
    sender_baselines = sender_baselines.filter(F.col("history") >= _MIN_BATCHES)
    new_batches = lookup_join(
        batches.filter("is_new"), sender_baselines, ["sender"], null_matches=True
    )
    new_batches = new_batches.withColumns(
        {
            name: F.coalesce(name, F.lit(value).cast("double"))
            for name, value in global_baseline.items()
        }
    )

    deviations = {
        **{feature: _level_deviation(feature) for feature in _LEVEL_FEATURES},
        **{feature: _rate_deviation(feature) for feature in _RATE_FEATURES},
        "time_of_day": _time_of_day_deviation(),
    }
    metadata_cols = ["batch_id", "sender", "arrived_at", "row_count"]
    scored_batches = new_batches.select(
        *metadata_cols,
        *[
            F.coalesce(value, F.lit(0.0)).alias(name)
            for name, value in deviations.items()
        ],
    )
    score = F.sqrt(sum(F.col(feature) ** 2 for feature in deviations))
    max_deviation = F.greatest(
        *[
            F.struct(F.col(name).alias("deviation"), F.lit(name).alias("trait"))
            for name in deviations
        ]
    )
    report = scored_batches.select(
        *metadata_cols,
        score.alias("score"),
        max_deviation["trait"].alias("main_trait"),
        *[F.col(feature).alias(f"{feature}_deviation") for feature in deviations],
        (-score).alias("_descending"),
    )
    return add_row_numbers(report, ["_descending", "batch_id"], "rank").drop(
        "_descending"
    )


def _compute_batch_features(
    feed: DataFrame, manifests: DataFrame, new_since: datetime, min_history: int
) -> DataFrame:
    """Return one feature row per batch, scanning the feed once to aggregate by batch and label."""
    day = parse_day(F.col("dt"))
    count_exprs = {
        "row_count": F.count("*"),
        "null_ids": F.count_if(F.col("id").isNull()),
        "null_labels": F.count_if(F.col("label").isNull()),
        "bad_days": F.count_if(day.isNull()),
        "late_rows": F.count_if(days_late(F.col("landed_at"), day) > 0),
    }
    with ScratchSpace(feed.sparkSession) as scratch:
        label_stats = scratch.keep(
            feed.filter(F.col("batch_id").isNotNull())
            .groupBy("batch_id", F.xxhash64("label").alias("label_hash"))
            .agg(
                *[expr.alias(name) for name, expr in count_exprs.items()],
                F.min("landed_at").alias("first"),
                F.max("landed_at").alias("last"),
            )
        )
        batch_stats = label_stats.groupBy("batch_id").agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        unique_manifests = deduplicate_manifests(
            manifests, "sender", "sent_at", "declared_rows"
        )
        arrived_at = F.coalesce("first", "sent_at")
        batches = scratch.keep(
            batch_stats.join(unique_manifests, "batch_id", "full")
            .fillna(0, list(count_exprs))
            .withColumns(
                {
                    "arrived_at": arrived_at,
                    "is_new": arrived_at >= timestamp_ntz_literal(new_since),
                }
            )
        )
        is_historical = ~F.col("is_new")
        history_counts = batches.groupBy("sender").agg(
            F.count_if(is_historical).alias("old_batches")
        )
        batches = lookup_join(
            batches, history_counts, ["sender"], null_matches=True
        ).withColumn("sets_norm", is_historical | (F.col("old_batches") < min_history))
        level_features = {
            "size": F.log1p("row_count"),
            "declared_gap": F.log1p("row_count") - F.log1p("declared_rows"),
            "delay": _log_minutes(F.col("first") - F.col("sent_at")),
            "duration": _log_minutes(F.col("last") - F.col("first")),
        }
        batch_features = batches.join(
            _count_new_label_rows(label_stats, batches), "batch_id", "left"
        )
        return materialize(
            batch_features.fillna({"new_labels": 0}).withColumns(level_features)
        )


def _count_new_label_rows(label_stats: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the rows per batch whose label is in none of the sender's other baseline batches."""
    batch_labels = lookup_join(
        label_stats, batches.select("batch_id", "sender", "sets_norm"), ["batch_id"]
    )
    in_baseline = F.col("sets_norm").cast("int")
    baseline_counts = batch_labels.groupBy("sender", "label_hash").agg(
        F.sum(in_baseline).alias("past_batches")
    )
    return (
        lookup_join(
            batch_labels, baseline_counts, ["sender", "label_hash"], null_matches=True
        )
        .filter(F.col("past_batches") <= in_baseline)
        .groupBy("batch_id")
        .agg(F.sum("row_count").alias("new_labels"))
    )


def _baseline_aggregates() -> list[Column]:
    """Build the baseline aggregates, using quantiles so past outliers don't inflate the spread."""
    aggregates = [
        F.avg(F.cos(_time_of_day_angle())).alias("usual_x"),
        F.avg(F.sin(_time_of_day_angle())).alias("usual_y"),
    ]
    for feature in _LEVEL_FEATURES:
        deciles = F.percentile_approx(feature, [0.1, 0.5, 0.9])
        aggregates.append(deciles[1].alias(f"usual_{feature}"))
        aggregates.append(
            ((deciles[2] - deciles[0]) / _INTERDECILE_RANGE_SIGMAS).alias(
                f"spread_{feature}"
            )
        )
    for feature in _RATE_FEATURES:
        # Additive smoothing (0.5 per outcome) keeps the rate strictly between 0 and 1.
        aggregates.append(
            ((F.sum(feature) + 0.5) / (F.sum("row_count") + 1)).alias(
                f"usual_{feature}"
            )
        )
    return aggregates


def _level_deviation(feature: str) -> Column:
    spread = F.greatest(F.col(f"spread_{feature}"), F.lit(_LEVEL_FEATURES[feature]))
    return F.abs(F.col(feature) - F.col(f"usual_{feature}")) / spread


def _rate_deviation(feature: str) -> Column:
    """Return the binomial deviance residual, which is well-behaved for one- or two-row batches."""
    n_rows = F.col("row_count")
    n_matches = F.col(feature)
    rate = F.col(f"usual_{feature}")

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    deviance = 2 * (
        deviance_term(n_matches, n_rows * rate)
        + deviance_term(n_rows - n_matches, n_rows * (1 - rate))
    )
    return F.sqrt(F.greatest(deviance, F.lit(0.0)))


def _time_of_day_deviation() -> Column:
    """Return the time-of-day deviation, using the unit circle to handle wraparound at midnight."""
    x, y = F.col("usual_x"), F.col("usual_y")
    squared_distance = (F.cos(_time_of_day_angle()) - x) ** 2 + (
        F.sin(_time_of_day_angle()) - y
    ) ** 2
    return F.sqrt(
        squared_distance / F.greatest(1 - x**2 - y**2, F.lit(_MIN_TIME_OF_DAY_VARIANCE))
    )


def _time_of_day_angle() -> Column:
    return (F.hour("arrived_at") + F.minute("arrived_at") / 60) * (2 * math.pi / 24)


def _log_minutes(interval: Column) -> Column:
    return F.asinh(interval.cast("bigint") / 60)
