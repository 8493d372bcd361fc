"""Tests for sketches, sampling and models against exact results and holdout data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tarnhouse.operators import anomalies, forecasting, profiling, sampling, sketches
from tarnhouse.queries import checks, profiles
from tarnhouse.sources.datasets import DATED_RECORD_SCHEMA, RECORD_SCHEMA, SCHEMAS
from tests.support import timestamp_at, row_counts, temporary_settings

FEED_SCHEMA = SCHEMAS["dated_rows"]
START_DATE = date(2026, 1, 1)


def date_at(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


@pytest.fixture(scope="module")
def feed_rows() -> list[tuple]:
    rng = random.Random(3)
    days = [str(date_at(offset)) for offset in (0, 0, 0, 1, 2, 6, 7, 20)] + [
        "",
        None,
        "2026-02-30",
    ]
    rows = [
        (
            rng.choice([None, 0, rng.randrange(30_000), rng.randrange(30_000)]),
            rng.choice(days),
            rng.choice([None, "", *[str(int(rng.paretovariate(0.15)))] * 4]),
            None,
            timestamp_at(rng.uniform(-30, 900)),
        )
        for _ in range(80_000)
    ]
    return [*rows, (None, str(date_at(40)), None, None, timestamp_at(40 * 24 - 1e-6))]


def group_by_valid_date(rows: list[tuple]) -> dict[date, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        if row[1] not in ("", None, "2026-02-30"):
            groups[date.fromisoformat(row[1])].append(row)
    return groups


def test_distinct_estimates_merge_sketches_across_loads(frame, feed_rows):
    load_sketches = [
        sketches.build_daily_sketches(frame(feed_rows[part::2], FEED_SCHEMA))
        for part in range(2)
    ]
    sketches_df = load_sketches[0].unionByName(load_sketches[1])
    groups = group_by_valid_date(feed_rows)

    def expected_distinct(end_date: date, days: int):
        ids = {
            row[0]
            for offset in range(days)
            for row in groups.get(end_date - timedelta(offset), [])
        }
        return pytest.approx(len(ids - {None}), rel=0.05, abs=2)

    assert sorted(sketches.estimate_distinct_trailing(sketches_df, 7).collect()) == [
        (d, len(groups[d]), expected_distinct(d, 1), expected_distinct(d, 7))
        for d in sorted(groups)
    ]
    assert sketches.estimate_distinct_between(
        sketches_df, date_at(1), date_at(20)
    ).first()[0] == expected_distinct(date_at(20), 20)
    assert (
        sketches.estimate_distinct_between(
            sketches_df, date_at(50), date_at(60)
        ).first()[0]
        == 0
    )
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000


def test_delay_quantiles_are_observed_values_within_rank_error(frame, feed_rows):
    groups = group_by_valid_date(feed_rows)
    result = sketches.delay_quantiles(
        frame(feed_rows, FEED_SCHEMA).repartition(16)
    ).collect()
    assert len(result) == len(groups)
    for dt, row_count, *estimates in result:
        day_start, rows = datetime.fromisoformat(dt), groups[date.fromisoformat(dt)]
        delays = sorted((row[4] - day_start) // timedelta(seconds=1) for row in rows)
        assert row_count == len(delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * row_count))
            assert (
                estimate
                in delays[min_rank - 1 : math.ceil((quantile + 0.005) * row_count)]
            )


def test_frequent_values_finds_all_heavy_hitters_within_tolerance(
    frame, feed_rows, monkeypatch
):
    monkeypatch.setattr(sketches, "_MERGE_FAN_IN", 4)
    exact_counts = Counter(row[2] for row in feed_rows if row[2] is not None)
    df = frame(feed_rows, FEED_SCHEMA).repartition(16)
    total = exact_counts.total()
    estimates = dict(sketches.frequent_values(df, "label", 0.005, 0.001).collect())
    assert len(exact_counts) > 13_000
    assert estimates.keys() >= {
        label for label, count in exact_counts.items() if count >= 0.005 * total
    }
    for label, estimate in estimates.items():
        assert exact_counts[label] >= 0.004 * total
        assert 0 <= estimate - exact_counts[label] <= 0.001 * total


def test_sample_depends_on_seed_but_not_on_partitioning_or_row_order(
    spark, frame, feed_rows
):
    def draw_sample(rows: list[tuple], num_partitions: int, seed: int) -> Counter:
        return row_counts(
            sampling.sample_groups(
                frame(rows, FEED_SCHEMA).repartition(num_partitions), ["dt"], 20, seed
            )
        )

    rows = feed_rows[-3000:]
    sample = draw_sample(rows, 1, 42)
    group_sizes = Counter(row[1] for row in rows)
    assert sample == draw_sample(rows[::-1], 7, 42) != draw_sample(rows, 1, 43)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert draw_sample(rows, 1, 42) == sample
    assert sample <= Counter(rows)
    assert Counter(row[1] for row in sample.elements()) == {
        d: min(20, n) for d, n in group_sizes.items()
    }


def test_sampling_is_uniform_across_duplicate_and_unique_rows(frame):
    labels = ["copy"] * 12 + ["pair"] * 2 + list("abcdef")
    df = frame(
        [(group, label) for group in range(3000) for label in labels], RECORD_SCHEMA
    )
    sample_counts = row_counts(
        sampling.sample_groups(df, ["id"], 5, seed=1).select("label")
    )
    for label, count in Counter(labels).items():
        assert sample_counts[(label,)] / (3000 * count) == pytest.approx(
            5 / len(labels), abs=0.025
        )


def test_approximate_queries_match_exact_results_within_tolerance(spark, data_dir):
    feed = [
        tuple(row)
        for row in spark.read.parquet(f"{data_dir}/dated_rows.parquet").collect()
    ]
    rows_by_date = defaultdict(list)
    for row in feed:
        rows_by_date[row[1]].append(row)

    distinct_estimates = profiles.approx_distinct_ids(spark, data_dir).collect()
    for row in distinct_estimates:
        exact_count = len({id for id, *_ in rows_by_date[row.dt]} - {None})
        assert (row.row_count, row.ids_day) == (
            len(rows_by_date[row.dt]),
            pytest.approx(exact_count, 0.05, 2),
        )
    quantiles = profiles.approx_delay_quantiles(spark, data_dir).collect()
    for dt, row_count, median, *_ in quantiles:
        delays = [
            (row[4] - datetime.fromisoformat(dt)) // timedelta(seconds=1)
            for row in rows_by_date[dt]
        ]
        assert sum(delay < median for delay in delays) <= 0.51 * row_count
        assert sum(delay <= median for delay in delays) >= 0.49 * row_count
    assert len(distinct_estimates) == len(quantiles) > 50

    label_counts = Counter(row[2] for row in feed if row[2] is not None)
    frequent_labels = dict(profiles.approx_frequent_labels(spark, data_dir).collect())
    assert frequent_labels.keys() >= {
        label for label, n in label_counts.items() if n >= 0.005 * label_counts.total()
    }
    assert all(
        abs(n - label_counts[label]) <= 0.001 * len(feed)
        for label, n in frequent_labels.items()
    )

    sample = row_counts(profiles.sample_partitions(spark, data_dir))
    assert sample <= Counter(feed)
    assert Counter(row[1] for row in sample.elements()) == {
        d: len(rows_by_date[d][:20]) for d in rows_by_date
    }


def test_new_batches_with_row_count_mismatches_rank_near_top(spark, data_dir):
    count_checks = {
        row.batch_id: row for row in checks.check_row_count(spark, data_dir).collect()
    }
    ranking = sorted(profiles.unusual_batches(spark, data_dir).collect())
    assert [row.score for row in ranking] == sorted(
        (row.score for row in ranking), reverse=True
    )
    for rank, row in enumerate(ranking, start=1):
        assert (row["rank"], row.row_count) == (rank, count_checks[row.batch_id].actual)
        assert row.arrived_at >= datetime(2026, 2, 19)
    mismatch_ranks = [
        row["rank"] for row in ranking if not count_checks[row.batch_id].passed
    ]
    assert max(mismatch_ranks) <= len(ranking) / 4


def test_empty_partner_batches_rank_near_top(spark, data_dir):
    larger_data_dir = str(Path(data_dir).with_name("sf0.01"))
    nonempty_batches = row_counts(
        spark.read.parquet(f"{larger_data_dir}/partner_rows.parquet")
        .select("batch_id")
        .distinct()
    )
    ranking = profiles.unusual_partner_batches(spark, larger_data_dir).collect()
    empty_batch_ranks = [
        row["rank"] for row in ranking if (row.batch_id,) not in nonempty_batches
    ]
    assert empty_batch_ranks
    assert max(empty_batch_ranks) <= len(ranking) / 8


def test_fingerprints_are_additive_across_loads(frame, feed_rows):
    def compute_fingerprint(rows: list[tuple]) -> int:
        return (
            profiling.compute_fingerprints(
                frame(rows, FEED_SCHEMA), [], ["id", "label"]
            )
            .first()
            .fingerprint
        )

    first = feed_rows[:500]
    second = feed_rows[400:900]
    assert (
        compute_fingerprint(first) + compute_fingerprint(second)
    ) % 2**60 == compute_fingerprint(first + second)


def test_forecast_beats_seasonal_naive_baseline_on_holdout_week(spark, data_dir):
    forecast = profiles.expected_count_forecast(spark, data_dir).collect()
    counts = row_counts(
        spark.read.parquet(f"{data_dir}/dated_rows.parquet").select("label", "dt")
    )
    model_sse = baseline_sse = 0
    for label, dt, actual, expected in forecast:
        assert actual == counts[label, dt]
        assert 0 <= expected < math.inf
        model_sse += (expected - actual) ** 2
        baseline_sse += (
            counts[label, str(date.fromisoformat(dt) - timedelta(7))] - actual
        ) ** 2
    assert (
        len(forecast)
        == 7 * spark.read.parquet(f"{data_dir}/label_tree.parquet").count()
    )
    assert model_sse < baseline_sse


def test_forecast_fits_trend_and_seasonality_but_ignores_outliers_and_future_data(
    frame,
):
    def baseline_counts(offset: int) -> dict[str, int]:
        is_weekend = date_at(offset).weekday() >= 5
        growth = 1 + offset / 100
        return {
            "daily": round(200 * growth),
            "weekend": round(80 * growth * is_weekend),
            "idle": 0,
        }

    def build_feed(days: int, multipliers: dict[int, int]):
        rows = [
            (1, str(date_at(offset)), label)
            for offset in range(days)
            for label, count in baseline_counts(offset).items()
            for _ in range(count * multipliers.get(offset, 1))
        ]
        return frame(rows, DATED_RECORD_SCHEMA)

    labels_df = frame([("daily",), ("weekend",), ("idle",)], "label STRING")
    outliers = {9: 0, 10: 0, 26: 8}
    forecast_df = forecasting.forecast_counts(
        build_feed(35, outliers), labels_df, START_DATE, date_at(34), 7
    )
    for label, day, predicted in forecast_df.collect():
        assert predicted == pytest.approx(
            baseline_counts((day - START_DATE).days)[label], rel=0.03, abs=1
        )

    extended_df = build_feed(42, outliers | {38: 5})
    refit_forecast_df = forecasting.forecast_counts(
        extended_df, labels_df, START_DATE, date_at(34), 7
    )
    assert row_counts(refit_forecast_df) == row_counts(forecast_df)
    failed_df = forecasting.check_against_forecast(extended_df, forecast_df).filter(
        "NOT passed"
    )
    expected_failures = [("daily", date_at(38)), ("weekend", date_at(38))]
    assert row_counts(failed_df.select("label", "day")) == Counter(expected_failures)


def test_injected_anomalies_rank_highest_with_expected_main_trait(frame):
    rng, feed, manifests = random.Random(11), [], []
    sender_baselines = {
        "night": (20, 0, "abc"),
        "noon": (300, 12, "xyz"),
        "newcomer": (60, 6, "abc"),
    }

    def add_batch(
        sender,
        day_offset,
        size_factor=1.0,
        hour_offset=0.0,
        null_rate=0.01,
        labels=None,
        delay=0.02,
        declared_factor=1,
    ):
        base_size, base_hour, base_labels = sender_baselines[sender]
        batch_id = len(manifests)
        row_count = round(base_size * size_factor * rng.uniform(0.8, 1.2))
        landed_hour = 24 * day_offset + base_hour + hour_offset + rng.uniform(-1, 1)
        for _ in range(row_count):
            id = None if rng.random() < null_rate else rng.randrange(1000)
            label = rng.choice(labels or base_labels)
            feed.append(
                (
                    id,
                    str(timestamp_at(landed_hour).date()),
                    label,
                    batch_id,
                    timestamp_at(landed_hour),
                )
            )
        manifests.append(
            (
                batch_id,
                sender,
                timestamp_at(landed_hour - delay),
                row_count * declared_factor,
                None,
            )
        )
        return batch_id

    for day_offset in range(60):
        add_batch("night", day_offset)
        add_batch("noon", day_offset)
    for day_offset in (30, 31, 50):
        add_batch("newcomer", day_offset)
    # The first three are anomalous for the "night" sender but would be normal for "noon".
    injected = {
        add_batch("night", 50, size_factor=15): "size",
        add_batch("night", 51, hour_offset=12): "time_of_day",
        add_batch("night", 52, labels="xyz"): "new_labels",
        add_batch("noon", 53, null_rate=0.3): "null_ids",
        add_batch("noon", 54, delay=5): "delay",
        add_batch("noon", 55, declared_factor=2): "declared_gap",
    }
    inputs = frame(feed, FEED_SCHEMA), frame(manifests * 2, SCHEMAS["deliveries"])
    ranking = anomalies.rank_unusual_batches(
        *inputs, new_since=timestamp_at(24 * 40 - 3)
    ).collect()
    assert [row["rank"] for row in ranking] == list(
        range(1, 2 * 20 + 1 + len(injected) + 1)
    )
    assert {
        row.batch_id: row.main_trait for row in ranking[: len(injected)]
    } == injected
