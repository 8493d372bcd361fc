"""Namespace and table DDL, and queries on the resulting catalog metadata."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.catalog import Namespace
from tarnhouse.catalog.partitions import is_valid_partition_value
from tarnhouse.queries.workspace import (
    DAY_TABLE_SQL,
    EVOLVED_TABLE_SQL,
    FEBRUARY,
    MARCH,
    select_day_records,
    landed_before,
    load_day_table,
    load_plain_table,
    new_namespace,
)
from tarnhouse.sources.datasets import (
    DATED_RECORD_SCHEMA,
    NOTED_RECORD_SCHEMA,
    RECORD_SCHEMA,
    SCHEMAS,
    read_dataset,
)
from tarnhouse.storage import child_uri


def create_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load and drop tables in the namespace's location, then list the remaining tables."""
    namespace = new_namespace(spark)
    load_plain_table(namespace, data_dir)
    load_day_table(namespace, read_dataset(spark, data_dir, "dated_rows"))
    namespace.table("unloaded").create(RECORD_SCHEMA)
    scratch_table = namespace.table("scratch").create("id BIGINT")
    scratch_table.drop()
    scratch_table.drop()
    return namespace.inventory()


CREATE_SCHEMA_SQL = f"""
WITH counts(table_name, row_count) AS (
    SELECT 'demo', count(*) FROM plain_rows
    UNION ALL SELECT 'partitioned_demo', count(*) FROM {DAY_TABLE_SQL}
    UNION ALL SELECT 'unloaded', 0
), declared(table_name, column_name, ordinal) AS (
    VALUES ('demo', 'id', 1), ('demo', 'label', 2), ('unloaded', 'id', 1), ('unloaded', 'label', 2),
           ('partitioned_demo', 'id', 1), ('partitioned_demo', 'dt', 2),
           ('partitioned_demo', 'label', 3)
)
SELECT declared.*, if(column_name = 'id', 'bigint', 'string') AS data_type,
       column_name = 'dt' AS is_partition, table_name AS folder, row_count
FROM declared JOIN counts USING (table_name)
"""


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table at an explicit location, load `noted_rows`, and list it from the catalog."""
    namespace = new_namespace(spark)
    location = child_uri(namespace.location, "archive")
    table = namespace.table("notes").create(NOTED_RECORD_SCHEMA, location=location)
    table.append(read_dataset(spark, data_dir, "noted_rows"))
    return namespace.inventory()


CREATE_TABLE_SQL = """
SELECT 'notes' AS table_name, unnest(['id', 'label', 'note']) AS column_name,
       unnest([1, 2, 3]) AS ordinal, unnest(['bigint', 'string', 'string']) AS data_type,
       false AS is_partition, 'archive' AS folder, count(*) AS row_count
FROM noted_rows
"""


def create_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the change log by `op`, a middle column, and read it in declared column order."""
    table = new_namespace(spark).table("changes").create(SCHEMAS["row_changes"], ["op"])
    table.append(
        read_dataset(spark, data_dir, "row_changes").filter(
            is_valid_partition_value(F.col("op"))
        )
    )
    return table.read()


CREATE_PARTITIONED_TABLE_SQL = "SELECT * FROM row_changes WHERE op <> ''"


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate a loaded table; the old data and schema must not carry over."""
    table = load_plain_table(new_namespace(spark), data_dir)
    table.drop()
    table.create("id BIGINT, note STRING")
    table.append(read_dataset(spark, data_dir, "noted_rows").drop("label"))
    return table.read()


DROP_TABLE_SQL = "SELECT id, note FROM noted_rows"


def add_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `note` to a loaded table without rewriting it; the column is null for existing rows."""
    table = load_plain_table(new_namespace(spark), data_dir)
    table.add_column("note", "STRING")
    return table.read()


ADD_COLUMN_SQL = "SELECT id, label, NULL::VARCHAR AS note FROM plain_rows"


def add_column_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `batch_id` to the partitioned table after January, so partitions mix both schemas."""
    feed_df = read_dataset(spark, data_dir, "dated_rows")
    table = load_day_table(
        new_namespace(spark), feed_df.filter(landed_before(FEBRUARY))
    )
    table.add_column("batch_id", "BIGINT")
    table.append(
        select_day_records(feed_df.filter(~landed_before(FEBRUARY)), "batch_id")
    )
    return table.read()


ADD_COLUMN_PARTITIONED_SQL = """
SELECT id, dt, label, if(landed_at < '2026-02-01', NULL, batch_id) AS batch_id
FROM dated_rows WHERE dt IS DISTINCT FROM ''
"""


def shared_catalog_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table stats from a long-lived reader after a load, an added column and a rebuild."""
    namespace = new_namespace(spark)
    noted_df = read_dataset(spark, data_dir, "noted_rows")
    reader = namespace.reader()
    stats_table = reader.table("findings").create(
        "stage INT, column_names STRING, row_count BIGINT, distinct_ids BIGINT"
    )

    def record_stats(stage: int) -> None:
        df = reader.table("shared").read()
        stats_table.append(
            df.agg(
                F.lit(stage).alias("stage"),
                F.lit(",".join(df.columns)).alias("column_names"),
                F.count("*").alias("row_count"),
                F.count_distinct("id").alias("distinct_ids"),
            )
        )

    table = load_plain_table(namespace, data_dir, "shared")
    record_stats(1)
    table.add_column("note", "STRING")
    table.append(noted_df)
    record_stats(2)
    table.rebuild(noted_df.drop("note"), RECORD_SCHEMA)
    record_stats(3)
    return namespace.table(stats_table.name).read()


SHARED_CATALOG_READ_SQL = f"""
SELECT 1 AS stage, 'id,label' AS column_names,
       count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM plain_rows
UNION ALL SELECT 2, 'id,label,note', count(*), count(DISTINCT id) FROM {EVOLVED_TABLE_SQL}
UNION ALL SELECT 3, 'id,label', count(*), count(DISTINCT id) FROM noted_rows
"""


def recover_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a table's catalog entry, recover it from its files, append, and aggregate by day."""
    feed_df = read_dataset(spark, data_dir, "dated_rows")
    table = new_namespace(spark).table("feed")
    table.rebuild(
        select_day_records(feed_df.filter(landed_before(MARCH))),
        DATED_RECORD_SCHEMA,
        ["dt"],
    )
    table.drop()
    table.recover(DATED_RECORD_SCHEMA, ["dt"], table.folder)
    table.append(select_day_records(feed_df.filter(~landed_before(MARCH))))
    grouped_by_day = table.read().groupBy("dt")
    return grouped_by_day.agg(
        F.count("*").alias("c"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


RECOVER_CATALOG_SQL = f"""
SELECT dt, count(*) AS c, min(id) AS min_id, max(id) AS max_id FROM {DAY_TABLE_SQL} GROUP BY dt
"""


def reopen_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover tables from the warehouse root in a new session, resume loading, and list them."""
    feed_df, plain_df = (
        read_dataset(spark, data_dir, name) for name in ("dated_rows", "plain_rows")
    )
    namespace = new_namespace(spark)
    namespace.table("evolved").rebuild(plain_df, RECORD_SCHEMA).add_column(
        "note", "STRING"
    )
    initial_df = select_day_records(feed_df.filter(landed_before(MARCH)))
    namespace.table("daily").rebuild(
        initial_df, DATED_RECORD_SCHEMA, ["dt"]
    ).add_column("batch_id", "BIGINT")
    namespace.table("unloaded").create(
        RECORD_SCHEMA, location=namespace.table("unloaded").folder
    )
    namespace.table("gone").rebuild(plain_df, RECORD_SCHEMA).drop()
    namespace.close()

    reopened = Namespace(spark.newSession(), namespace.warehouse, namespace.name).open()
    reopened.table("evolved").append(read_dataset(spark, data_dir, "noted_rows"))
    reopened.table("daily").append(
        select_day_records(feed_df.filter(~landed_before(MARCH)), "batch_id")
    )
    return replace(reopened, spark=spark).inventory(filled=True).drop("folder")


REOPEN_WAREHOUSE_SQL = f"""
WITH counts(table_name, names, row_count, filled) AS (
    SELECT 'evolved', ['id', 'label', 'note'], count(*), [count(id), count(label), count(note)]
    FROM {EVOLVED_TABLE_SQL}
    UNION ALL
    SELECT 'daily', ['id', 'dt', 'label', 'batch_id'], count(*),
           [count(id), count(dt), count(label), count(batch_id) FILTER (landed_at >= '2026-03-01')]
    FROM dated_rows WHERE dt IS DISTINCT FROM ''
    UNION ALL SELECT 'unloaded', ['id', 'label'], 0, [0, 0]
), listed AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal,
           row_count, unnest(filled) AS filled_rows
    FROM counts
)
SELECT table_name, column_name, ordinal,
       if(column_name LIKE '%id', 'bigint', 'string') AS data_type,
       column_name = 'dt' AS is_partition, row_count, filled_rows
FROM listed
"""
