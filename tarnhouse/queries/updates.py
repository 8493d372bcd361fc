"""Row-level updates: merges, deletes, backfills, change history and table versioning."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.jobs.table_loads import load_latest
from tarnhouse.operators import changes, updates
from tarnhouse.operators.reads import partition_counts
from tarnhouse.operators.versions import VersionedTable
from tarnhouse.plans.joins import lookup_join
from tarnhouse.plans.scratch import ScratchSpace, materialize
from tarnhouse.plans.writing import rebalance_small_output
from tarnhouse.queries.workspace import (
    DAY_TABLE_SQL,
    LATEST_VALID_CHANGES_SQL,
    FEBRUARY,
    landed_before,
    load_day_table,
    load_plain_table,
    new_namespace,
)
from tarnhouse.sources.datasets import DATED_RECORD_SCHEMA, RECORD_SCHEMA, read_dataset


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest feed row for each id into a table. Rows with a null id are quarantined."""
    feed_df = read_dataset(spark, data_dir, "dated_rows")
    return load_latest(new_namespace(spark).table("current"), feed_df).read()


DEDUP_LATEST_SQL = """
SELECT id, dt, label, landed_at, count(*) OVER (PARTITION BY id) AS copies
FROM dated_rows WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY landed_at DESC, batch_id DESC NULLS LAST, dt DESC NULLS LAST, label DESC NULLS LAST
) = 1
"""


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the partitioned table and quarantine invalid changes."""
    table = load_day_table(
        new_namespace(spark), read_dataset(spark, data_dir, "dated_rows")
    )
    invalid_df = updates.merge_changes(
        table, read_dataset(spark, data_dir, "row_changes")
    )
    table.sibling("unusable").rebuild(rebalance_small_output(invalid_df))
    return table.read()


MERGE_CHANGES_SQL = f"""
WITH deciding AS (
    SELECT * FROM row_changes
    WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete') AND dt IS DISTINCT FROM ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM {DAY_TABLE_SQL} ANTI JOIN deciding USING (id)
UNION ALL SELECT id, dt, label FROM deciding WHERE op <> 'delete'
"""


def insert_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert feed ids that are missing from the table, using the earliest label for each id."""
    table = load_plain_table(new_namespace(spark), data_dir)
    feed_df = read_dataset(spark, data_dir, "dated_rows")
    source_df = changes.get_first_value_per_key(feed_df, "id", "label", "landed_at")
    updates.insert_missing(table, source_df, ["id"])

    existing_ids_df = (
        read_dataset(spark, data_dir, "plain_rows").select("id").distinct()
    )
    flags_df = existing_ids_df.withColumn("inserted", F.lit(False))
    return lookup_join(table.read(), flags_df, ["id"], null_matches=True).fillna(
        {"inserted": True}
    )


INSERT_MISSING_IDS_SQL = """
SELECT id, label, false AS inserted FROM plain_rows
UNION ALL
SELECT id, first(label ORDER BY landed_at, label NULLS LAST), true
FROM dated_rows ANTI JOIN plain_rows USING (id) WHERE id IS NOT NULL GROUP BY id
"""


def delete_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every id with a delete event in the change log and report row counts per day."""
    table = load_day_table(
        new_namespace(spark), read_dataset(spark, data_dir, "dated_rows")
    )
    before_df = materialize(partition_counts(table, "rows_before"))
    changes_df = read_dataset(spark, data_dir, "row_changes")
    updates.delete_keys(table, changes_df.filter(changes.is_delete()).select("id"))
    after_df = partition_counts(table, "rows_after")
    counts_df = lookup_join(before_df, after_df, ["dt"], null_matches=True).fillna(
        {"rows_after": 0}
    )
    rows_deleted = (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted")
    return counts_df.select("dt", "rows_before", rows_deleted, "rows_after")


DELETE_BY_IDS_SQL = f"""
SELECT dt, count(*) AS rows_before,
       count(*) FILTER (id IN (SELECT id FROM row_changes WHERE op = 'delete')) AS rows_deleted,
       rows_before - rows_deleted AS rows_after
FROM {DAY_TABLE_SQL} GROUP BY dt
"""


def backfill_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `note` and backfill it from `noted_rows`, quarantining ids with conflicting notes."""
    table = load_plain_table(new_namespace(spark), data_dir)
    table.add_column("note", "STRING")
    notes_df = read_dataset(spark, data_dir, "noted_rows")
    table.sibling("conflicts").rebuild(
        updates.fill_column(table, "note", notes_df, "id")
    )
    return table.read()


BACKFILL_ADDED_COLUMN_SQL = """
SELECT id, label, note FROM plain_rows LEFT JOIN (
    SELECT id, min(note) AS note FROM noted_rows GROUP BY id HAVING count(DISTINCT note) = 1
) USING (id)
"""


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history table with the validity period of each record version."""
    history_df = changes.build_validity_periods(
        read_dataset(spark, data_dir, "row_changes")
    )
    return new_namespace(spark).table("history").rebuild(history_df).read()


CHANGE_HISTORY_SQL = """
SELECT change_id, id, dt, label, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM row_changes)
WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
QUALIFY op <> 'delete'
"""


def read_earlier_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit a load, an append and a delete, then time travel to count each version by day."""
    feed_df, changes_df = (
        read_dataset(spark, data_dir, name) for name in ("dated_rows", "row_changes")
    )
    table = VersionedTable(new_namespace(spark).table("feed"), "id").ensure(
        DATED_RECORD_SCHEMA
    )
    is_initial_load = landed_before(FEBRUARY)
    columns = ["id", "dt", "label"]
    versions = [
        table.commit("first load", add=feed_df.filter(is_initial_load).select(columns)),
        table.commit(
            "later rows", add=feed_df.filter(~is_initial_load).select(columns)
        ),
        table.commit("erasures", delete=changes_df.filter(changes.is_delete())),
    ]
    reader = table.in_small_tasks()
    snapshots = [
        reader.read(version).withColumn("version_no", F.lit(version))
        for version in versions
    ]
    counts_df = (
        reduce(DataFrame.unionByName, snapshots)
        .groupBy("version_no", "dt")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
        )
    )
    return materialize(counts_df, spark)


READ_EARLIER_VERSION_SQL = """
SELECT version_no, dt, count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM (
    SELECT 1 AS version_no, * FROM dated_rows WHERE landed_at < '2026-02-01'
    UNION ALL SELECT 2, * FROM dated_rows
    UNION ALL SELECT 3, * FROM dated_rows
    ANTI JOIN (SELECT id FROM row_changes WHERE op = 'delete') USING (id)
) GROUP BY version_no, dt
"""


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit `plain_rows` before and after applying the change log, and diff the two versions."""
    table = VersionedTable(new_namespace(spark).table("records"), "id").ensure(
        RECORD_SCHEMA
    )
    old_version = table.commit(
        "export", add=read_dataset(spark, data_dir, "plain_rows")
    )
    changes_df = read_dataset(spark, data_dir, "row_changes")
    with ScratchSpace(spark) as scratch:
        latest_changes_df = scratch.keep(
            changes.get_latest_valid_changes(changes_df.drop("dt"))
        )
        upserts_df = latest_changes_df.filter(~changes.is_delete()).select(
            "id", "label"
        )
        new_version = table.commit(
            "corrections", delete=latest_changes_df, add=upserts_df
        )
    return table.diff(old_version, new_version)


VERSION_DIFF_SQL = f"""
WITH deciding AS {LATEST_VALID_CHANGES_SQL}, versions AS (
    SELECT id, label, true AS is_old FROM plain_rows
    UNION ALL SELECT id, label, false FROM plain_rows ANTI JOIN deciding USING (id)
    UNION ALL SELECT id, label, false FROM deciding WHERE op <> 'delete'
)
SELECT id, label, count(*) FILTER (is_old) AS old_copies, count(*) FILTER (NOT is_old) AS new_copies
FROM versions GROUP BY id, label HAVING old_copies <> new_copies
"""
