"""Data quality checks that run as Spark queries.

Each check returns a report: a DataFrame with a boolean `passed` column that can be stored or
inspected regardless of its size. Use `require_passed` to fail the job if a check did not pass.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.errors import CheckFailed
from tarnhouse.functions.hashing import hash_sum, row_hash
from tarnhouse.functions.names import named
from tarnhouse.functions.predicates import is_one_of
from tarnhouse.operators.reads import count_rows, compare_row_counts
from tarnhouse.plans.joins import lookup_join, anti_join
from tarnhouse.plans.scratch import materialize
from tarnhouse.session import get_shuffle_partitions

_MAX_REPORTED_FAILURES = 5

# This many keys fit well within Spark's default broadcast threshold.
_LOW_CARDINALITY_THRESHOLD = 100_000
# Hash buckets per shuffle task; enough to make a bucket containing a hot key detectable.
_BUCKETS_PER_TASK = 8


def require_passed(report: DataFrame, subject: str) -> None:
    """Raise CheckFailed with the first few failures unless every row of `report` passed."""
    failed = report.filter(~F.col("passed").eqNullSafe(True)).drop("passed")
    examples = failed.take(_MAX_REPORTED_FAILURES + 1)
    if not examples:
        return
    lines = [
        ", ".join(f"{k}={v!r}" for k, v in row.asDict().items()) for row in examples
    ]
    if len(lines) > _MAX_REPORTED_FAILURES:
        lines[-1] = "and more"
    raise CheckFailed(f"check of {subject} failed: " + "; ".join(lines))


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """Check that `df` has exactly `expected` rows. Returns one row: (expected, actual, passed)."""
    return count_rows(df, name="actual").select(
        F.lit(expected).cast("bigint").alias("expected"),
        "actual",
        (F.col("actual") == expected).alias("passed"),
    )


def expect_rows(expected: int, subject: str) -> Callable[[DataFrame], None]:
    """Return a validator that raises CheckFailed unless its input has exactly `expected` rows."""
    return lambda df: require_passed(check_row_count(df, expected), subject)


def check_group_counts(
    df: DataFrame, by: Sequence[str], expected: DataFrame
) -> DataFrame:
    """Compare the actual and expected row counts of each group, such as a partition.

    `expected` has the columns `by` and `expected`; multiple entries for a group are summed. Null
    forms its own group. `status` is 'missing' for a group with no rows, 'extra' for one with no
    expected count, and otherwise 'wrong' or 'ok'. Only 'ok' passes.
    """
    counts = _join_expected_and_actual_counts(df, by, expected)
    status = (
        F.when(F.col("actual").isNull(), "missing")
        .when(F.col("expected").isNull(), "extra")
        .when(F.col("actual") != F.col("expected"), "wrong")
        .otherwise("ok")
    )
    return counts.withColumn("status", status).withColumn(
        "passed", F.col("status") == "ok"
    )


def check_declared_counts(
    df: DataFrame, by: Sequence[str], expected: DataFrame
) -> DataFrame:
    """Like `check_group_counts`, for groups such as batches that may be declared empty.

    A group with no rows has `actual` 0 and passes if 0 was expected.
    """
    counts = _join_expected_and_actual_counts(df, by, expected).fillna({"actual": 0})
    return counts.withColumn("passed", F.col("actual").eqNullSafe(F.col("expected")))


def check_same_rows(
    df: DataFrame, expected: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Check that two tables have the same rows, including duplicates, overall or per `by` group.

    Compares counts and 64-bit checksums, so each side is scanned once and only aggregates are
    shuffled.
    """
    projection = [*map(named, by), row_hash(df.schema.fields).alias("_hash")]
    combined = df.select(*projection, F.lit(True).alias("_is_actual")).unionByName(
        expected.select(*projection, F.lit(False).alias("_is_actual"))
    )
    is_actual = F.col("_is_actual")
    summary = combined.groupBy(*map(named, by)).agg(
        F.count_if(~is_actual).alias("expected"),
        F.count_if(is_actual).alias("actual"),
        hash_sum(F.when(~is_actual, F.col("_hash"))).alias("expected_checksum"),
        hash_sum(F.when(is_actual, F.col("_hash"))).alias("actual_checksum"),
    )
    checksums_match = F.col("actual_checksum").eqNullSafe(F.col("expected_checksum"))
    return summary.withColumn(
        "passed", (F.col("actual") == F.col("expected")) & checksums_match
    )


def check_null(
    df: DataFrame, column: str, selections: Mapping[str, Column]
) -> DataFrame:
    """Check that `column` is null in every row of each named selection, in a single scan.

    An empty selection passes. `actual` holds an example of a non-null value, if any.
    """
    value = named(column)
    results = [
        F.struct(
            F.lit(name).alias("selection"),
            F.count_if(condition).alias("matched"),
            F.count_if(condition & value.isNotNull()).alias("violations"),
            F.lit(None).cast(df.schema[column].dataType).alias("expected"),
            F.max(F.when(condition, value)).alias("actual"),
        )
        for name, condition in selections.items()
    ]
    report = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return report.withColumn("passed", F.col("violations") == 0)


def check_value(
    df: DataFrame, column: str, expected: object, where: Column
) -> DataFrame:
    """Check that `column` equals `expected` in every row matching `where`.

    Returns a single-row report. The check fails if no rows match.
    """
    expected_value = F.lit(expected).cast(df.schema[column].dataType)
    is_mismatch = ~named(column).eqNullSafe(expected_value)
    report = df.filter(where).agg(
        expected_value.alias("expected"),
        F.max(F.when(is_mismatch, named(column))).alias("actual"),
        F.count("*").alias("matched"),
        F.count_if(is_mismatch).alias("mismatched"),
    )
    return _evaluate_value_checks(report)


def check_values(
    df: DataFrame, key: str, column: str, expectations: DataFrame
) -> DataFrame:
    """Like `check_value`, for each distinct (`key`, `column`) pair in `expectations`.

    Null keys are ignored, and value comparison is null-safe. Rows are aggregated by key and value
    before the join, which avoids a join explosion on keys with many rows and many expectations.
    """
    counts = compare_row_counts([key, column], _equal=df, _expectations=expectations)
    pairs = materialize(counts.filter(named(key).isNotNull()))
    expected = pairs.filter(F.col("_expectations") > 0)
    # Wrap the value in a struct so that min and max don't skip nulls.
    wrapped = F.struct(named(column).alias("value"))
    actual = pairs.filter(F.col("_equal") > 0)
    key_stats = actual.groupBy(named(key)).agg(
        F.sum("_equal").alias("matched"),
        F.min(wrapped).alias("_low"),
        F.max(wrapped).alias("_high"),
    )
    report = lookup_join(
        expected.withColumnRenamed(column, "expected"), key_stats, [key]
    )
    report = report.fillna({"matched": 0})
    high = F.col("_high.value")
    low = F.col("_low.value")
    return _evaluate_value_checks(
        report.select(
            named(key),
            "expected",
            F.when(high.eqNullSafe(F.col("expected")), low)
            .otherwise(high)
            .alias("actual"),
            "matched",
            (F.col("matched") - F.col("_equal")).alias("mismatched"),
        )
    )


def check_unique_key(
    df: DataFrame, key: Sequence[str], value_col: str, batch_col: str = "batch_id"
) -> DataFrame:
    """Return one failed row per duplicate key. Null is treated as a regular key value.

    `conflicting` is true if the duplicates differ in `value_col`. `batch_count` distinguishes
    redeliveries from duplicates within a single batch.

    When duplicates are rare, keys are pre-aggregated and only the duplicate keys are joined back.
    When they are common, that join would shuffle every row anyway, so rows are grouped in a single
    shuffle instead. Hot keys are always pre-aggregated to avoid skew.
    """
    preaggregate = _preaggregation_condition(df, key)
    key_counts = count_rows(df.filter(preaggregate), key, "_copies")
    dup_keys = materialize(key_counts.filter(F.col("_copies") > 1).drop("_copies"))
    join_dups = lookup_join(
        df.filter(preaggregate), dup_keys, key, "left_semi", null_matches=True
    )

    copies = F.count("*").over(Window.partitionBy(*map(named, key)))
    window_dups = (
        df.filter(~preaggregate)
        .withColumn("_copies", copies)
        .filter(F.col("_copies") > 1)
    )
    # Aggregate before the union, while these rows are still partitioned by key, to avoid a shuffle.
    return _find_duplicate_keys(join_dups, key, value_col, batch_col).unionByName(
        _find_duplicate_keys(window_dups, key, value_col, batch_col)
    )


def check_referential_integrity(
    df: DataFrame,
    column: str,
    reference_df: DataFrame,
    batch_col: str = "batch_id",
    time_col: str = "landed_at",
) -> DataFrame:
    """Return one failed row per non-null value of `column` that is missing from `reference_df`.

    Each row reports the value's row count, batch count and earliest `time_col`.
    """
    batch_stats = (
        df.filter(named(column).isNotNull())
        .groupBy(named(column), named(batch_col))
        .agg(F.count("*").alias("_rows"), F.min(named(time_col)).alias("_first"))
    )
    orphans = anti_join(batch_stats, reference_df.select(named(column)))
    report = orphans.groupBy(named(column)).agg(
        F.sum("_rows").alias("row_count"),
        F.count(named(batch_col)).alias("batch_count"),
        F.min("_first").alias(f"first_{time_col}"),
    )
    return report.withColumn("passed", F.lit(False))


def _preaggregation_condition(df: DataFrame, key: Sequence[str]) -> Column:
    """Return a predicate matching all rows if duplicate keys are rare, otherwise skewed buckets.

    The predicate only chooses between two exact plans. A single scan measures every hash bucket
    and counts rows per key in the first bucket to estimate the total number of duplicate keys.
    """
    num_tasks = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*map(named, key))
    num_buckets = num_tasks * _BUCKETS_PER_TASK
    bucket = F.pmod(key_hash, num_buckets)
    hashed = df.select(bucket.alias("slot"), F.when(bucket == 0, key_hash).alias("key"))
    is_duplicate = F.col("key").isNotNull() & (F.col("row_count") > 1)
    bucket_stats = (
        count_rows(hashed, ["slot", "key"])
        .groupBy("slot")
        .agg(
            F.sum("row_count").alias("rows"), F.count_if(is_duplicate).alias("repeated")
        )
        .collect()
    )
    if (
        sum(stats.repeated for stats in bucket_stats) * num_buckets
        <= _LOW_CARDINALITY_THRESHOLD
    ):
        return F.lit(True)
    rows_per_task = sum(stats.rows for stats in bucket_stats) / num_tasks
    return is_one_of(
        bucket, [stats.slot for stats in bucket_stats if stats.rows > rows_per_task / 2]
    )


def _find_duplicate_keys(
    df: DataFrame, key: Sequence[str], value_col: str, batch_col: str
) -> DataFrame:
    copies = F.count("*")
    non_null_count = F.count(named(value_col))
    values_differ = ~F.min(named(value_col)).eqNullSafe(F.max(named(value_col)))
    key_stats = df.groupBy(*map(named, key)).agg(
        copies.alias("copies"),
        F.count_distinct(named(batch_col)).alias("batch_count"),
        (values_differ | ((non_null_count > 0) & (non_null_count < copies))).alias(
            "conflicting"
        ),
    )
    return key_stats.withColumn("passed", F.lit(False))


def _join_expected_and_actual_counts(
    df: DataFrame, by: Sequence[str], expected: DataFrame
) -> DataFrame:
    """Combine both counts with a null-safe full outer join, implemented as one aggregation."""
    group_cols = [named(name) for name in by]
    combined = df.select(*group_cols, F.lit(1).alias("actual")).unionByName(
        expected.select(*group_cols, "expected"), allowMissingColumns=True
    )
    return combined.groupBy(*group_cols).agg(
        F.sum("expected").alias("expected"), F.sum("actual").alias("actual")
    )


def _evaluate_value_checks(report: DataFrame) -> DataFrame:
    passed = (F.col("matched") > 0) & (F.col("mismatched") == 0)
    actual = F.when(passed, F.col("expected")).otherwise(F.col("actual"))
    return report.withColumns({"actual": actual, "passed": passed})
