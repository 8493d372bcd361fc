"""Table writes: appends, overwrites, rebuilds, replication and exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.jobs import table_loads
from tarnhouse.jobs.replication import copy_table, export_table
from tarnhouse.operators.reads import partition_counts
from tarnhouse.plans.joins import lookup_join
from tarnhouse.plans.scratch import new_scratch_folder, materialize
from tarnhouse.queries.workspace import (
    DAY_TABLE_SQL,
    EVOLVED_TABLE_SQL,
    FEBRUARY,
    MARCH,
    select_day_records,
    landed_before,
    load_day_table,
    load_evolved_table,
    load_plain_table,
    new_namespace,
)
from tarnhouse.sources.datasets import (
    DATED_RECORD_SCHEMA,
    NOTED_RECORD_SCHEMA,
    RECORD_SCHEMA,
    read_dataset,
)


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch with a different column order; report partition counts before and after."""
    feed_df = read_dataset(spark, data_dir, "dated_rows")
    table = load_day_table(
        new_namespace(spark), feed_df.filter(landed_before(FEBRUARY))
    )
    before_df = materialize(partition_counts(table, "rows_before"))
    table.append(
        select_day_records(feed_df.filter(~landed_before(FEBRUARY))).select(
            "label", "id", "dt"
        )
    )
    by_day = table.read().groupBy("dt")
    after_df = by_day.agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("label").alias("distinct_labels"),
    )
    counts_df = lookup_join(after_df, before_df, ["dt"], null_matches=True).fillna(
        {"rows_before": 0}
    )
    return counts_df.select("dt", "rows_before", "rows_after", "distinct_labels")


APPEND_PARTITIONED_SQL = """
SELECT dt, count(*) FILTER (landed_at < '2026-02-01') AS rows_before,
       count(*) AS rows_after, count(DISTINCT label) AS distinct_labels
FROM dated_rows WHERE dt IS DISTINCT FROM '' GROUP BY dt
"""


def append_evolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column to a table, then append one source that has the column and one that lacks it."""
    table = new_namespace(spark).table("evolved").create(RECORD_SCHEMA)
    table.add_column("note", "STRING")
    table.append(
        read_dataset(spark, data_dir, "noted_rows").select("note", "label", "id")
    )
    table.append(read_dataset(spark, data_dir, "plain_rows"))
    return table.read()


APPEND_EVOLVED_SQL = f"SELECT * FROM {EVOLVED_TABLE_SQL}"


def rebuild_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a table at the same location. The previous table's files must not be read."""
    table = new_namespace(spark).table("demo")
    table.rebuild(read_dataset(spark, data_dir, "plain_rows"), RECORD_SCHEMA)
    return table.rebuild(
        read_dataset(spark, data_dir, "noted_rows"), NOTED_RECORD_SCHEMA
    ).read()


REBUILD_TABLE_SQL = "SELECT id, label, note FROM noted_rows"


def rebuild_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feed table from change log inserts, then append. Old rows must not reappear."""
    feed_df = read_dataset(spark, data_dir, "dated_rows")
    inserts_df = read_dataset(spark, data_dir, "row_changes").filter(
        F.col("op") == "insert"
    )
    table = new_namespace(spark).table("feed")
    table.rebuild(select_day_records(feed_df), DATED_RECORD_SCHEMA, ["dt"])
    table.rebuild(select_day_records(inserts_df), DATED_RECORD_SCHEMA, ["dt"])
    table.append(select_day_records(feed_df.filter(~landed_before(MARCH))))
    return table.read()


REBUILD_PARTITIONED_TABLE_SQL = """
SELECT * FROM (
    SELECT id, dt, label FROM row_changes WHERE op = 'insert'
    UNION ALL SELECT id, dt, label FROM dated_rows WHERE landed_at >= '2026-03-01'
) WHERE dt IS DISTINCT FROM ''
"""


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the daily partitions that appear in the change log's inserts."""
    table = load_day_table(
        new_namespace(spark), read_dataset(spark, data_dir, "dated_rows")
    )
    inserts_df = read_dataset(spark, data_dir, "row_changes").filter(
        F.col("op") == "insert"
    )
    replacement_df = (
        select_day_records(inserts_df, "change_id").distinct().drop("change_id")
    )
    table_loads.reload_partitions(table, replacement_df)
    return table.read()


OVERWRITE_PARTITIONS_SQL = f"""
WITH replacement AS (
    SELECT DISTINCT change_id, id, dt, label FROM row_changes
    WHERE op = 'insert' AND dt IS DISTINCT FROM ''
)
SELECT id, dt, label FROM replacement
UNION ALL
SELECT * FROM {DAY_TABLE_SQL} kept ANTI JOIN replacement ON kept.dt IS NOT DISTINCT FROM replacement.dt
"""


def warehouse_location_io(
    spark: SparkSession,
    data_dir: str,
    from_root: str | None = None,
    to_root: str | None = None,
) -> DataFrame:
    """Copy an unpartitioned and a partitioned table to another storage root and reconcile them."""
    source = new_namespace(spark, from_root)
    target = new_namespace(spark, to_root)
    load_plain_table(source, data_dir)
    load_day_table(source, read_dataset(spark, data_dir, "dated_rows"))
    unpartitioned_report_df, partitioned_report_df = (
        copy_table(table, target).withColumn("table_name", F.lit(table.name))
        for table in source.tables()
    )
    return unpartitioned_report_df.unionByName(
        partitioned_report_df, allowMissingColumns=True
    ).select("table_name", "dt", "source_rows", "target_rows", "differing_rows")


WAREHOUSE_LOCATION_IO_SQL = f"""
SELECT 'demo' AS table_name, NULL AS dt,
       count(*) AS source_rows, count(*) AS target_rows, 0::BIGINT AS differing_rows
FROM plain_rows
UNION ALL SELECT 'partitioned_demo', dt, count(*), count(*), 0 FROM {DAY_TABLE_SQL} GROUP BY dt
"""


def export_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the evolved table as CSV and JSON Lines, and return the rows read back from both."""
    exports = export_table(
        load_evolved_table(new_namespace(spark), data_dir), new_scratch_folder(spark)
    )
    tagged_dfs = [
        df.select(F.lit(fmt).alias("file_format"), "*") for fmt, df in exports.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


EXPORT_TO_FOLDER_SQL = (
    f"SELECT unnest(['csv', 'json']) AS file_format, * FROM {EVOLVED_TABLE_SQL}"
)
