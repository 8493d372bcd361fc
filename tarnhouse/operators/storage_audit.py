"""Reconcile the warehouse's object listing against a catalog export.

`objects` has `object_path`, `size_bytes` and `modified_at`. `tables` has `table_id`, `folder` and
`created_at`. An object belongs to the table whose folder is its deepest ancestor; if tables share
a folder, the lowest id is used. These reports are read-only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.plans.joins import lookup_join

DEFAULT_SMALL_BYTES = 32 * 2**20


def find_orphan_objects(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the objects that no table reads, with a `reason` column.

    The reason is 'no_table' for objects outside every table's folder, 'aborted_write' for those
    under `_temporary`, and 'before_rebuild' for those older than their table.
    """
    objects_with_dir = objects.withColumn("directory", _directory())
    owners = _join_owning_table(objects_with_dir.select("directory").distinct(), tables)
    reason = (
        F.when(F.col("table_id").isNull(), "no_table")
        .when(F.col("object_path").contains("/_temporary/"), "aborted_write")
        .when(F.col("modified_at") < F.col("created_at"), "before_rebuild")
    )
    return (
        lookup_join(objects_with_dir, owners, ["directory"])
        .select("object_path", "size_bytes", "table_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def storage_by_table(
    objects: DataFrame, tables: DataFrame, small_file_bytes: int = DEFAULT_SMALL_BYTES
) -> DataFrame:
    """Summarize each table's Parquet files: count, total size and count below `small_file_bytes`."""
    metric_cols = ["file_count", "total_bytes", "small_files"]
    directory_stats = (
        objects.filter(F.col("object_path").endswith(".parquet"))
        .groupBy(_directory().alias("directory"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(F.col("size_bytes") < small_file_bytes).alias("small_files"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    table_stats = (
        _join_owning_table(directory_stats, tables)
        .groupBy("table_id")
        .agg(
            *[F.sum(c).alias(c) for c in metric_cols],
            F.max("modified_at").alias("last_modified_at")
        )
    )
    return (
        tables.select("table_id")
        .join(table_stats, "table_id", "left")
        .fillna(0, metric_cols)
    )


def _directory() -> Column:
    """Return the object's path up to and including its last slash."""
    path = F.col("object_path")
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def _join_owning_table(directories: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the directories that belong to a table, with its `table_id` and `created_at`.

    Exploding each directory into its few ancestors makes the longest-prefix match an equi-join.
    """
    folders = tables.groupBy(F.rtrim("folder", F.lit("/")).alias("prefix")).agg(
        F.min("table_id").alias("table_id"),
        F.min_by("created_at", "table_id").alias("created_at"),
    )
    levels = F.sequence(F.lit(1), F.regexp_count("directory", F.lit("/")))
    prefixes = (
        directories.filter(F.col("directory") != "")
        .withColumn("level", F.explode(levels))
        .withColumn("prefix", F.expr("substring_index(directory, '/', level)"))
    )
    return (
        lookup_join(prefixes, folders, ["prefix"], "inner")
        .groupBy(*directories.columns)
        .agg(
            *[
                F.max_by(name, "level").alias(name)
                for name in ("table_id", "created_at")
            ]
        )
    )
