"""Table maintenance: compaction, clustering, repairs, retention, migrations and summaries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.catalog.partitions import in_partitions
from tarnhouse.functions.days import parse_day
from tarnhouse.jobs.daily_summary import DAY_FOLDER, build_summary, refresh_summary
from tarnhouse.operators import clustering, repairs, upkeep
from tarnhouse.operators.reads import count_rows, partition_counts
from tarnhouse.plans.joins import lookup_join
from tarnhouse.plans.ordering import add_row_numbers
from tarnhouse.plans.scratch import materialize
from tarnhouse.queries.workspace import (
    DAY_TABLE_SQL,
    VALID_DAY_SQL,
    select_day_records,
    split_into_three_batches,
    landed_before,
    load_day_table,
    new_namespace,
)
from tarnhouse.sources.datasets import SCHEMAS, read_dataset


def compact_partitions(
    spark: SparkSession, data_dir: str, target_bytes: int = upkeep.DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact three appended batches; report daily row counts and file counts before and after."""
    first_batch, *later_batches = split_into_three_batches(
        read_dataset(spark, data_dir, "dated_rows")
    )
    table = load_day_table(new_namespace(spark), first_batch)
    for batch in later_batches:
        table.append(select_day_records(batch))

    def count_files_per_day(count_col: str) -> DataFrame:
        files_df = upkeep.list_data_files(table).select(
            F.col("partition")[0].alias("dt")
        )
        return count_rows(files_df, ["dt"], count_col)

    before_df = materialize(count_files_per_day("files_before"))
    upkeep.compact(table, target_bytes)
    after_df = count_files_per_day("files_after")

    by_day = table.read().groupBy("dt")
    report_df = by_day.agg(
        F.count("*").alias("c"), F.count_distinct("id").alias("distinct_ids")
    )
    for file_counts_df in (before_df, after_df):
        report_df = lookup_join(report_df, file_counts_df, ["dt"], null_matches=True)
    return report_df


def cluster_table(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("id", "landed_at")
) -> DataFrame:
    """Cluster the feed by `columns` for faster lookups and return each row with its file number."""
    table = new_namespace(spark).table("feed").create(SCHEMAS["dated_rows"])
    table.append(read_dataset(spark, data_dir, "dated_rows"))
    clustering.cluster(table, columns, least_files=81)
    files_df = upkeep.list_data_files(table).select(
        F.substring_index("path", "/", -1).alias("file")
    )
    df = table.read().withColumn("file", F.col("_metadata.file_name"))
    numbered_df = lookup_join(
        df, add_row_numbers(files_df, ["file"], "file_no"), ["file"]
    )
    return numbered_df.drop("file").withColumn("file_no", F.col("file_no").cast("int"))


def repair_feed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize dates and labels in the loaded feed, moving rows to the correct partitions."""
    table = load_day_table(
        new_namespace(spark), read_dataset(spark, data_dir, "dated_rows")
    )
    repairs.repair_values(table, read_dataset(spark, data_dir, "label_tree"))
    return table.read()


REPAIR_FEED_VALUES_SQL = f"""
WITH spellings AS (
    SELECT nfc_normalize(lower(trim(label, ' '))) AS key, max(label) AS spelling
    FROM label_tree GROUP BY key HAVING count(*) = 1
), shaped AS (
    SELECT *, regexp_replace(trim(dt, ' '), '[0-9]', '9', 'g') AS shape,
           regexp_replace(dt, '[^0-9]', '', 'g') AS digits,
           concat_ws('-', digits[1:4], digits[5:6], digits[7:8]) AS day
    FROM {DAY_TABLE_SQL}
)
SELECT id, if(shape IN ('9999-99-99', '9999/99/99', '99999999')
              AND TRY_CAST(day AS DATE) IS NOT NULL, day, dt) AS dt,
       coalesce(spelling, label) AS label
FROM shaped LEFT JOIN spellings ON key = nfc_normalize(lower(trim(label, ' ')))
"""


def expire_partitions(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2026, 3, 5),
    keep_days: int = 30,
) -> DataFrame:
    """Drop partitions past the retention period and report daily row counts before and after."""
    table = load_day_table(
        new_namespace(spark), read_dataset(spark, data_dir, "dated_rows")
    )
    before_df = materialize(partition_counts(table, "rows_before"))
    expired_partitions = upkeep.drop_expired_partitions(table, today, keep_days)
    after_df = partition_counts(table, "rows_after")
    counts_df = lookup_join(before_df, after_df, ["dt"], null_matches=True).fillna(
        {"rows_after": 0}
    )
    is_dropped = in_partitions(["dt"], expired_partitions).alias("dropped")
    return counts_df.select("dt", is_dropped, "rows_before", "rows_after")


EXPIRE_PARTITIONS_SQL = f"""
SELECT dt, coalesce({VALID_DAY_SQL} < DATE '2026-03-05' - 30, false) AS dropped,
       count(*) AS rows_before, if(dropped, 0, count(*)) AS rows_after
FROM {DAY_TABLE_SQL} GROUP BY dt
"""


def migrate_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the feed table in place to a DATE column, new column names and monthly partitions."""
    table = new_namespace(spark).table("feed").create(SCHEMAS["dated_rows"])
    table.append(read_dataset(spark, data_dir, "dated_rows"))
    raw_date = F.col("dt")
    parsed_date = parse_day(F.col("dt"))
    columns = {
        "id": F.col("id"),
        "business_day": parsed_date,
        "category": F.col("label"),
        "unparsed_dt": F.when(parsed_date.isNull(), raw_date),
        "business_month": F.when(
            parsed_date.isNotNull(), F.substring_index(raw_date, "-", 2)
        ),
    }
    upkeep.migrate(table, columns, partition_by=["business_month"])
    return table.read()


MIGRATE_TABLE_LAYOUT_SQL = f"""
SELECT id, {VALID_DAY_SQL} AS business_day, label AS category,
       if(business_day IS NULL, dt, NULL) AS unparsed_dt,
       strftime(business_day, '%Y-%m') AS business_month
FROM dated_rows
"""


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2026, 2, 26)
) -> DataFrame:
    """Build the daily summary, then recompute only the days affected by newly arrived rows."""
    feed_df = read_dataset(spark, data_dir, "dated_rows")
    summary_table = new_namespace(spark).table("daily")
    build_summary(summary_table, feed_df.filter(landed_before(built_at)))
    refresh_summary(
        summary_table, feed_df, arrived=feed_df.filter(~landed_before(built_at))
    )
    return summary_table.read().drop(DAY_FOLDER)


REFRESH_DAILY_SUMMARY_SQL = """
SELECT dt, label, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       max(max(landed_at)) OVER (PARTITION BY dt) >= '2026-02-26' AS refreshed
FROM dated_rows GROUP BY dt, label
"""
