"""Tests for data quality checks and their failure reports."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarnhouse import CheckFailed
from tarnhouse.operators import checks
from tarnhouse.plans.scratch import materialize
from tarnhouse.queries.index import all_queries
from tarnhouse.sources.datasets import (
    DATED_RECORD_SCHEMA,
    NOTED_RECORD_SCHEMA,
    RECORD_SCHEMA,
)
from tests.support import row_counts, get_physical_plan

EVOLVED_ROWS = [(1, "before", None), (2, "before", None), (3, "after", "evolved")]


def all_checks_passed(report) -> bool:
    return all(row.passed for row in report.collect())


def test_group_count_check_fails_for_missing_extra_and_mismatched_groups(frame):
    df = frame(
        [(1, dt, "x") for dt in (None, "", "wrong", "extra")], DATED_RECORD_SCHEMA
    )
    expected_counts = [(None, 1), ("", 1), ("wrong", 1), ("wrong", 1), ("missing", 0)]
    report = checks.check_group_counts(
        df, ["dt"], frame(expected_counts, "dt STRING, expected BIGINT")
    )
    assert set(row_counts(report)) == {
        (None, 1, 1, "ok", True),
        ("", 1, 1, "ok", True),
        ("wrong", 2, 1, "wrong", False),
        ("missing", 0, None, "missing", False),
        ("extra", None, 1, "extra", False),
    }


def test_null_check_passes_on_empty_selection_and_reports_violations(frame):
    filters = {"old": F.col("id") < 3, "all": F.lit(True), "none": F.col("id").isin([])}
    report = checks.check_null(
        frame(EVOLVED_ROWS, NOTED_RECORD_SCHEMA), "note", filters
    )
    assert set(row_counts(report)) == {
        ("old", 2, 0, None, None, True),
        ("all", 3, 1, None, "evolved", False),
        ("none", 0, 0, None, None, True),
    }


@pytest.mark.parametrize(
    ("expected", "where", "passed"),
    [
        ("evolved", "id = 3", True),
        (None, "id < 3", True),
        ("", "id < 3", False),
        ("evolved", "id > 1", False),
        ("evolved", "id = 4", False),
    ],
)
def test_value_check_requires_a_match_and_no_mismatches(frame, expected, where, passed):
    report = checks.check_value(
        frame(EVOLVED_ROWS, NOTED_RECORD_SCHEMA), "note", expected, F.expr(where)
    )
    assert all_checks_passed(report) == passed


def test_value_checks_report_mismatched_values(frame):
    df = frame([(1, "a"), (1, "b"), (2, "a"), (2, None), (3, "c")], RECORD_SCHEMA)
    expected_df = frame(
        [(1, "a"), (1, "b"), (2, "a"), (3, "c"), (4, "d")], RECORD_SCHEMA
    )
    report = checks.check_values(df, "id", "label", expected_df).select(
        "id", "expected", "actual"
    )
    expected_report = [
        (1, "a", "b"),
        (1, "b", "a"),
        (2, "a", None),
        (3, "c", "c"),
        (4, "d", None),
    ]
    assert row_counts(report) == Counter(expected_report)


@pytest.mark.parametrize(
    ("other", "same"),
    [
        ([(2, None, None), (1, "a", None), (1, "a", None)], True),
        ([(1, "a", None), (2, None, None), (2, None, None)], False),
        ([(1, None, "a"), (1, "a", None), (2, None, None)], False),
        ([(1, "a", ""), (1, "a", None), (2, None, None)], False),
        ([], False),
    ],
)
def test_checksums_ignore_row_order_but_not_duplicates_or_null_position(
    frame, other, same
):
    df = frame([(1, "a", None), (1, "a", None), (2, None, None)], NOTED_RECORD_SCHEMA)
    assert (
        all_checks_passed(checks.check_same_rows(df, frame(other, NOTED_RECORD_SCHEMA)))
        == same
    )


def create_table_with_duplicates(spark, keys: int):
    """Materialize a table where each id in `range(keys)` appears once in each of batches 0 and 1."""
    columns = ["id DIV 2 AS id", "'d' AS dt", "'a' AS label", "id % 2 AS batch_id"]
    return materialize(spark.range(2 * keys).selectExpr(*columns))


def test_unique_key_check_uses_one_shuffle_and_no_join_for_many_duplicates(spark):
    report = checks.check_unique_key(
        create_table_with_duplicates(spark, 150_000), ["id", "dt"], "label"
    )
    assert get_physical_plan(report).count("Exchange") == 1
    assert "Join" not in get_physical_plan(report)


def test_unique_key_check_shuffles_only_duplicates_when_they_are_rare(spark):
    df = create_table_with_duplicates(spark, 150_000).filter("batch_id = 0 OR id = 7")
    report = checks.check_unique_key(df, ["id", "dt"], "label")
    assert "BroadcastHashJoin" in get_physical_plan(report)
    assert "REPARTITION" not in get_physical_plan(report)
    assert report.collect() == [(7, "d", 2, 2, False, False)]


@pytest.mark.parametrize("keys", [0, 150_000])
def test_unique_key_check_reports_null_empty_and_hot_keys_consistently(
    spark, frame, keys
):
    edge_cases = [(None, None, None, None)] * 2 + [
        (-1, None, "a", 1),
        (-1, None, None, 1),
    ]
    edge_cases += [
        (-1, "", "", 1),
        (-1, "", " ", 2),
        (-1, "", "", None),
        (-2, "", "once", 1),
    ]
    hot_key_df = spark.range(100_000).selectExpr("-3L", "'d'", "'a'", "id % 3")
    df = create_table_with_duplicates(spark, keys).union(
        frame(edge_cases, f"{DATED_RECORD_SCHEMA}, batch_id BIGINT")
    )
    df = df.union(hot_key_df)
    report = checks.check_unique_key(df, ["id", "dt"], "label").drop("passed")
    expected = [(None, None, 2, 0, False), (-1, None, 2, 1, True), (-1, "", 3, 2, True)]
    expected += [
        (-3, "d", 100_000, 3, False),
        *((id, "d", 2, 2, False) for id in range(keys)),
    ]
    assert row_counts(report) == Counter(expected)
    assert (
        df.filter(~checks._preaggregation_condition(df, ["id", "dt"]))
        .filter("id = -3")
        .isEmpty()
    )
    assert checks.check_unique_key(df.limit(0), ["id", "dt"], "label").isEmpty()


def test_require_passed_truncates_message_and_treats_null_as_failure(spark):
    report = spark.range(1000).withColumn("passed", F.lit(None).cast("boolean"))
    with pytest.raises(
        CheckFailed, match=r"^check of ids failed: (id=\d+; ){5}and more$"
    ):
        checks.require_passed(report, "ids")


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name.startswith("check_")]
)
def test_check_queries_raise_in_strict_mode(spark, data_dir, name):
    with pytest.raises(CheckFailed):
        all_queries()[name](spark, data_dir, strict=True)
