"""Warehouse-wide reports on storage usage and table lineage."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.operators import lineage, storage_audit
from tarnhouse.sources.datasets import read_dataset

_OWNED_OBJECTS = """(
    SELECT * FROM stored_objects
    LEFT JOIN catalog_tables ON starts_with(object_path, rtrim(folder, '/') || '/')
    QUALIFY row_number() OVER (
        PARTITION BY object_path ORDER BY length(rtrim(folder, '/')) DESC, table_id
    ) = 1
)"""

_USABLE_LINKS = """(
    SELECT DISTINCT table_id, source_table_id FROM table_links
    WHERE table_id <> source_table_id
      AND table_id IN (SELECT table_id FROM catalog_tables)
      AND source_table_id IN (SELECT table_id FROM catalog_tables)
)"""

_UPSTREAM = """(
    SELECT * FROM links
    UNION SELECT upstream.table_id, links.source_table_id
    FROM upstream JOIN links ON upstream.source_table_id = links.table_id
)"""


def orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan files left by dropped tables, rebuilds and aborted writes."""
    return storage_audit.find_orphan_objects(
        read_dataset(spark, data_dir, "stored_objects"),
        read_dataset(spark, data_dir, "catalog_tables"),
    )


ORPHAN_OBJECTS_SQL = f"""
SELECT object_path, size_bytes, table_id,
       CASE WHEN table_id IS NULL THEN 'no_table'
            WHEN contains(object_path, '/_temporary/') THEN 'aborted_write'
            WHEN modified_at < created_at THEN 'before_rebuild' END AS reason
FROM {_OWNED_OBJECTS} WHERE reason IS NOT NULL
"""


def storage_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file count, total bytes and small-file count per table to guide compaction."""
    return storage_audit.storage_by_table(
        read_dataset(spark, data_dir, "stored_objects"),
        read_dataset(spark, data_dir, "catalog_tables"),
    )


STORAGE_BY_TABLE_SQL = f"""
SELECT table_id, count(object_path) AS file_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes < 33554432) AS small_files, max(modified_at) AS last_modified_at
FROM catalog_tables
LEFT JOIN (FROM {_OWNED_OBJECTS} WHERE ends_with(object_path, '.parquet')) USING (table_id)
GROUP BY table_id
"""


def stale_downstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tables that need a rebuild because an upstream table was loaded more recently."""
    return lineage.flag_stale_tables(
        read_dataset(spark, data_dir, "catalog_tables"),
        read_dataset(spark, data_dir, "table_links"),
    )


STALE_DOWNSTREAM_TABLES_SQL = f"""
WITH RECURSIVE links AS {_USABLE_LINKS}, upstream AS {_UPSTREAM}
SELECT own.table_id, max(source.loaded_at) AS newest_upstream_at,
       newest_upstream_at IS NOT NULL
       AND (own.loaded_at IS NULL OR own.loaded_at < newest_upstream_at) AS is_stale
FROM catalog_tables own
LEFT JOIN upstream ON upstream.table_id = own.table_id
LEFT JOIN catalog_tables source ON source.table_id = upstream.source_table_id
GROUP BY own.table_id, own.loaded_at
"""


def rebuild_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all tables into rebuild waves in topological order, flagging any blocked by a cycle."""
    return lineage.compute_rebuild_waves(
        read_dataset(spark, data_dir, "catalog_tables"),
        read_dataset(spark, data_dir, "table_links"),
    )


REBUILD_WAVES_SQL = f"""
WITH RECURSIVE links AS {_USABLE_LINKS}, upstream AS {_UPSTREAM}, stuck AS (
    SELECT table_id FROM upstream
    WHERE source_table_id IN (SELECT table_id FROM upstream WHERE table_id = source_table_id)
), walks AS (
    SELECT table_id, 0 AS steps FROM catalog_tables ANTI JOIN stuck USING (table_id)
    UNION SELECT links.table_id, steps + 1
    FROM walks JOIN links ON links.source_table_id = walks.table_id
    WHERE links.table_id NOT IN (SELECT table_id FROM stuck)
), waves AS (
    SELECT table_id, max(steps) AS wave FROM walks GROUP BY table_id
)
SELECT table_id, count(source_table_id) AS source_count, wave, wave IS NULL AS blocked
FROM catalog_tables LEFT JOIN waves USING (table_id) LEFT JOIN links USING (table_id)
GROUP BY table_id, wave
"""
