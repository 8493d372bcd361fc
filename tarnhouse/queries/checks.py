"""Data quality checks. Each returns a report; with `strict`, any failure raises CheckFailed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators import checks, manifests, profiling
from tarnhouse.operators.reads import compare_row_counts
from tarnhouse.plans.joins import lookup_join
from tarnhouse.queries.workspace import (
    EVOLVED_TABLE_SQL,
    load_evolved_table,
    new_namespace,
)
from tarnhouse.sources.datasets import read_dataset


def check_row_count(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each batch's row count matches its manifest."""
    report = manifests.check_batch_counts(
        read_dataset(spark, data_dir, "dated_rows"),
        read_dataset(spark, data_dir, "deliveries"),
    )
    return _enforce_if_strict(report, "the row counts of batches", strict)


CHECK_ROW_COUNT_SQL = """
SELECT batch_id, declared_rows AS expected, coalesce(landed, 0) AS actual,
       expected IS NOT DISTINCT FROM actual AS passed
FROM (SELECT batch_id, count(*) AS landed FROM dated_rows GROUP BY batch_id)
FULL JOIN (SELECT DISTINCT batch_id, declared_rows FROM deliveries) USING (batch_id)
"""


def check_partition_counts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check daily row counts against the manifests; missing and extra days also fail."""
    report = manifests.check_day_counts(
        read_dataset(spark, data_dir, "dated_rows"),
        read_dataset(spark, data_dir, "deliveries"),
    )
    return _enforce_if_strict(report, "the row counts of days", strict)


CHECK_PARTITION_COUNTS_SQL = """
WITH claims AS (
    SELECT unnest(declared_days, recursive := true) FROM (SELECT DISTINCT * FROM deliveries)
), declared AS (
    SELECT dt, sum(row_count)::BIGINT AS expected FROM claims
    WHERE row_count IS NOT NULL GROUP BY dt
), landed AS (
    SELECT dt, count(*) AS actual FROM dated_rows GROUP BY dt
)
SELECT coalesce(declared.dt, landed.dt) AS dt, expected, actual,
       CASE WHEN actual IS NULL THEN 'missing' WHEN expected IS NULL THEN 'extra'
            WHEN actual <> expected THEN 'wrong' ELSE 'ok' END AS status,
       status = 'ok' AS passed
FROM declared FULL JOIN landed ON declared.dt IS NOT DISTINCT FROM landed.dt
"""


def check_null_backfill(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that `note` is null for records that predate the column, using three id filters."""
    evolved_df = load_evolved_table(new_namespace(spark), data_dir).read()
    source_counts_df = compare_row_counts(
        ["id"],
        in_old=read_dataset(spark, data_dir, "plain_rows"),
        in_new=read_dataset(spark, data_dir, "noted_rows"),
    )
    is_old = F.col("in_old") > 0
    filters = {
        "old_ids": is_old,
        "only_old_ids": is_old & (F.col("in_new") == 0),
        "no_ids": F.col("id").isin([]),
    }
    report = checks.check_null(
        lookup_join(evolved_df, source_counts_df, ["id"]), "note", filters
    )
    return _enforce_if_strict(report, "the notes of old records", strict).drop(
        "expected", "actual"
    )


CHECK_NULL_BACKFILL_SQL = f"""
WITH old AS (
    SELECT * FROM {EVOLVED_TABLE_SQL} SEMI JOIN plain_rows USING (id)
), counts(selection, matched, violations) AS (
    SELECT 'old_ids', count(*), count(note) FROM old
    UNION ALL SELECT 'only_old_ids', count(*), count(note) FROM old ANTI JOIN noted_rows USING (id)
    UNION ALL SELECT 'no_ids', 0, 0
)
SELECT *, violations = 0 AS passed FROM counts
"""


def check_value(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Check that each id in `plain_rows` appears in the feed, always with the expected label."""
    feed_df, expected_df = (
        read_dataset(spark, data_dir, n) for n in ("dated_rows", "plain_rows")
    )
    report = _enforce_if_strict(
        checks.check_values(feed_df, "id", "label", expected_df), "labels", strict
    )
    return report.withColumnRenamed("expected", "expected_label").drop("actual")


CHECK_VALUE_SQL = """
SELECT wanted.id, wanted.label AS expected_label, count(feed.id) AS matched,
       count(feed.id) FILTER (feed.label IS DISTINCT FROM wanted.label) AS mismatched,
       matched > 0 AND mismatched = 0 AS passed
FROM (SELECT DISTINCT id, label FROM plain_rows WHERE id IS NOT NULL) wanted
LEFT JOIN dated_rows feed ON feed.id = wanted.id
GROUP BY wanted.id, wanted.label
"""


def check_unique_key(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report duplicate (id, dt) keys in the feed, flagging those with conflicting labels."""
    feed_df = read_dataset(spark, data_dir, "dated_rows").filter(
        F.col("id").isNotNull()
    )
    report = checks.check_unique_key(feed_df, ["id", "dt"], "label")
    return _enforce_if_strict(report, "the unique key (id, dt)", strict).drop("passed")


CHECK_UNIQUE_KEY_SQL = """
SELECT id, dt, count(*) AS copies, count(DISTINCT batch_id) AS batch_count,
       count(DISTINCT [label]) > 1 AS conflicting
FROM dated_rows WHERE id IS NOT NULL GROUP BY id, dt HAVING copies > 1
"""


def check_label_references(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report feed labels missing from the reference table, with their row and batch counts."""
    feed_df, reference_df = (
        read_dataset(spark, data_dir, name) for name in ("dated_rows", "label_tree")
    )
    report = checks.check_referential_integrity(feed_df, "label", reference_df)
    return _enforce_if_strict(report, "labels against the register", strict).drop(
        "passed"
    )


CHECK_LABEL_REFERENCES_SQL = """
SELECT label, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count,
       min(landed_at) AS first_landed_at
FROM dated_rows ANTI JOIN label_tree USING (label) WHERE label IS NOT NULL GROUP BY label
"""


def check_daily_volume(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Flag missing days and days with row counts far from the previous seven days' median."""
    report = profiling.check_daily_volume(read_dataset(spark, data_dir, "dated_rows"))
    return _enforce_if_strict(report, "daily volume", strict).drop("passed")


CHECK_DAILY_VOLUME_SQL = """
WITH calendar AS (
    SELECT unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY))
           ::DATE::VARCHAR AS dt
    FROM dated_rows
), daily AS (
    SELECT dt, count(landed_at) AS row_count FROM calendar LEFT JOIN dated_rows USING (dt)
    GROUP BY dt
), compared AS (
    SELECT *, if(count(*) OVER week = 7, median(row_count) OVER week, NULL)::BIGINT AS baseline
    FROM daily WINDOW week AS (ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN 2 * row_count < baseline THEN 'low'
               WHEN row_count > 2 * baseline THEN 'high' ELSE 'ok' END AS status
FROM compared
"""


def _enforce_if_strict(report: DataFrame, check_name: str, strict: bool) -> DataFrame:
    if strict:
        checks.require_passed(report, check_name)
    return report
