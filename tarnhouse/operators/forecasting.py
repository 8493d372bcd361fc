"""Forecast daily row counts per label from historical loads.

Most labels have too few rows per day to estimate their own trend or weekly seasonality, so the
forecast is top-down: the feed's total is forecast first, then allocated by historical label share.
"""

import statistics
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.days import parse_day
from tarnhouse.plans.joins import lookup_join, semi_join
from tarnhouse.plans.scratch import materialize

_WEEKDAYS = range(7)

# A daily total that differs from its weekday's median by more than this factor is an outlier
# (an outage or a spike).
_OUTLIER_FACTOR = 1.5

# Mean and critical value (p = 0.001) of the chi-square statistic for a label's weekday counts,
# under the null hypothesis that the label has no weekly seasonality of its own.
_MEAN_CHI_SQUARE = len(_WEEKDAYS) - 1
_CRITICAL_CHI_SQUARE = 22.5


def days_between(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def daily_counts(feed: DataFrame, start: date, end: date) -> DataFrame:
    """Return (label, day, rows) for each label and valid date with data from `start` to `end`."""
    counts = (
        feed.filter(F.col("dt").between(str(start), str(end)))
        .groupBy("label", "dt")
        .count()
    )
    day = parse_day(F.col("dt"))
    return counts.filter(day.isNotNull()).select(
        "label", day.alias("day"), F.col("count").alias("rows")
    )


def forecast_counts(
    feed: DataFrame, labels: DataFrame, start: date, end: date, days_ahead: int
) -> DataFrame:
    """Forecast (label, day, expected_rows) for `labels` over the `days_ahead` days after `end`.

    The model is fitted only on data from `start` to `end`, excluding outlier days.
    """
    labels = labels.select("label")
    history = materialize(semi_join(daily_counts(feed, start, end), labels))
    # Safe to collect: one total per day of the training period, regardless of feed size.
    totals = dict.fromkeys(days_between(start, end), 0)
    totals.update(history.groupBy("day").sum("rows").collect())
    inlier_totals = remove_outlier_days(totals)

    forecast_days = days_between(
        end + timedelta(days=1), end + timedelta(days=days_ahead)
    )
    daily_forecasts = [
        F.struct(F.lit(day).alias("day"), F.lit(total).alias("total"))
        for day, total in forecast_totals(inlier_totals, forecast_days).items()
    ]
    grid = labels.select("label", F.inline(F.array(*daily_forecasts)))
    grid = grid.withColumn("weekday", F.weekday("day"))
    expected = F.coalesce(F.col("share") * F.col("total"), F.lit(0.0))
    return lookup_join(
        grid, _estimate_label_shares(history, inlier_totals), ["label", "weekday"]
    ).select("label", "day", expected.alias("expected_rows"))


def check_against_forecast(
    feed: DataFrame, forecast: DataFrame, sigmas: float = 4.0, drift: float = 0.1
) -> DataFrame:
    """Add `actual_rows` to each forecast row and check it is within `sigmas` standard deviations.

    The standard deviation combines Poisson noise with `drift`, the relative day-to-day variation.
    """
    start, end = forecast.agg(F.min("day"), F.max("day")).first()
    actual = daily_counts(feed, start or date.min, end or date.min)
    report = lookup_join(forecast, actual, ["label", "day"]).fillna({"rows": 0})
    expected = F.col("expected_rows")
    stddev = F.sqrt(1 + expected + (drift * expected) ** 2)
    passed = F.abs(F.col("rows") - expected) <= sigmas * stddev
    return report.withColumn("passed", passed).withColumnRenamed("rows", "actual_rows")


def remove_outlier_days(totals: Mapping[date, int]) -> dict[date, int]:
    """Return `totals` without outages and spikes, detected against each weekday's median."""
    medians = {
        weekday: statistics.median_low(counts)
        for weekday, counts in _group_by_weekday(totals).items()
    }
    return {
        day: count
        for day, count in totals.items()
        if count / _OUTLIER_FACTOR <= medians[day.weekday()] <= count * _OUTLIER_FACTOR
    }


def forecast_totals(totals: Mapping[date, int], days: list[date]) -> dict[date, float]:
    """Forecast the total for each of `days` as its weekday mean scaled by a shared linear trend."""
    weekday_ordinals = _group_by_weekday({day: day.toordinal() for day in totals})
    mean_ordinals = {
        weekday: statistics.fmean(ordinals)
        for weekday, ordinals in weekday_ordinals.items()
    }
    means = {
        weekday: statistics.fmean(counts)
        for weekday, counts in _group_by_weekday(totals).items()
    }

    def center_day(day: date) -> float:
        return day.toordinal() - mean_ordinals.get(day.weekday(), day.toordinal())

    # Fit a least-squares slope to each day's relative deviation from its weekday mean.
    fit_days = [day for day in totals if means[day.weekday()]]
    sum_xx = sum(center_day(day) ** 2 for day in fit_days)
    sum_xy = sum(
        center_day(day) * (totals[day] / means[day.weekday()] - 1) for day in fit_days
    )
    slope = sum_xy / sum_xx if sum_xx else 0.0
    overall_mean = statistics.fmean(totals.values())
    return {
        day: means.get(day.weekday(), overall_mean)
        * max(0.0, 1 + slope * center_day(day))
        for day in days
    }


def _group_by_weekday(values: Mapping[date, int]) -> dict[int, list[int]]:
    groups: dict[int, list[int]] = {}
    for day, value in values.items():
        groups.setdefault(day.weekday(), []).append(value)
    return groups


def _estimate_label_shares(
    history: DataFrame, inlier_totals: Mapping[date, int]
) -> DataFrame:
    """Return (label, weekday, share): each label's expected fraction of that weekday's rows.

    A label's own weekly seasonality is used only if it is statistically significant, and is then
    shrunk toward the label's overall share to account for noise.
    """
    totals_by_weekday = _group_by_weekday(inlier_totals)
    weekday_aggs = [
        F.struct(
            F.lit(weekday).alias("weekday"),
            F.sum(
                F.when(F.weekday("day") == weekday, F.col("rows")).otherwise(0)
            ).alias("own"),
            F.lit(float(sum(totals_by_weekday.get(weekday, ())))).alias("all"),
        )
        for weekday in _WEEKDAYS
    ]
    counts = (
        history.filter(F.col("day").isin(list(inlier_totals)))
        .groupBy("label")
        .agg(F.sum("rows").alias("rows"), F.array(*weekday_aggs).alias("weekdays"))
        .select("label", "rows", F.inline("weekdays"))
    )
    base_share = F.col("rows") / max(1, sum(inlier_totals.values()))
    expected = base_share * F.col("all")
    chi_square_term = F.try_divide((F.col("own") - expected) ** 2, expected)
    chi_square = F.sum(chi_square_term).over(Window.partitionBy("label"))
    weight = F.when(
        chi_square > _CRITICAL_CHI_SQUARE, 1 - _MEAN_CHI_SQUARE / chi_square
    ).otherwise(0.0)
    weekday_effect = F.coalesce(F.try_divide("own", "all") - base_share, F.lit(0.0))
    return counts.select(
        "label", "weekday", (base_share + weight * weekday_effect).alias("share")
    )
