"""Scanning, filtering, counting and sorting tables by their catalog name."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.operators import reads
from tarnhouse.plans.ordering import add_row_numbers
from tarnhouse.queries.workspace import (
    DAY_TABLE_SQL,
    EVOLVED_TABLE_SQL,
    register_datasets,
    load_day_table,
    load_evolved_table,
    load_plain_table,
    new_namespace,
)
from tarnhouse.sources.datasets import read_dataset


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the feed's files as an external table and scan it through the catalog."""
    return register_datasets(new_namespace(spark), data_dir, "dated_rows")[
        "dated_rows"
    ].read()


SCAN_TABLE_SQL = "SELECT * FROM dated_rows"


def scan_evolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files written before and after a column was added, using the current table schema."""
    return load_evolved_table(new_namespace(spark), data_dir).read()


SCAN_EVOLVED_SQL = f"SELECT * FROM {EVOLVED_TABLE_SQL}"


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select, derive and alias columns of the evolved table; `label` is pruned from the scan."""
    evolved_df = load_evolved_table(new_namespace(spark), data_dir).read()
    return evolved_df.select(
        F.col("id").alias("record_id"), F.length("note").alias("note_length")
    )


PROJECT_ALIAS_SQL = (
    f"SELECT id AS record_id, length(note)::INT AS note_length FROM {EVOLVED_TABLE_SQL}"
)


def filter_partition(
    spark: SparkSession,
    data_dir: str,
    days: Collection[str] = ("2026-01-01", "2026-01-02"),
) -> DataFrame:
    """Read the given days from the partitioned table, pruning all other partitions."""
    table = load_day_table(
        new_namespace(spark), read_dataset(spark, data_dir, "dated_rows")
    )
    return table.read_partitions(days)


FILTER_PARTITION_SQL = (
    f"SELECT * FROM {DAY_TABLE_SQL} WHERE dt IN ('2026-01-01', '2026-01-02')"
)


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up notes in the evolved table for every id in the change log."""
    table = load_evolved_table(new_namespace(spark), data_dir)
    changes_df = read_dataset(spark, data_dir, "row_changes")
    return reads.lookup(table, "id", changes_df).select("id", "note")


FILTER_IN_SQL = (
    f"SELECT id, note FROM {EVOLVED_TABLE_SQL} WHERE id IN (SELECT id FROM row_changes)"
)


def filter_equal(spark: SparkSession, data_dir: str, wanted_id: int = 3) -> DataFrame:
    """Look up all rows with the given id in the evolved table."""
    return reads.lookup(
        load_evolved_table(new_namespace(spark), data_dir), "id", [wanted_id]
    )


FILTER_EQUAL_SQL = f"SELECT * FROM {EVOLVED_TABLE_SQL} WHERE id = 3"


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in a loaded table without reading any columns."""
    return reads.count_rows(load_plain_table(new_namespace(spark), data_dir).read())


COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM plain_rows"


def count_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each daily partition without reading any data columns."""
    table = load_day_table(
        new_namespace(spark), read_dataset(spark, data_dir, "dated_rows")
    )
    return reads.partition_counts(table)


COUNT_BY_PARTITION_SQL = (
    f"SELECT dt, count(*) AS row_count FROM {DAY_TABLE_SQL} GROUP BY dt"
)


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the evolved table globally, nulls first, and assign row numbers."""
    evolved_df = load_evolved_table(new_namespace(spark), data_dir).read()
    return add_row_numbers(evolved_df, ["id", "label", "note"])


ORDER_BY_SQL = f"""
SELECT row_number() OVER (ORDER BY id NULLS FIRST, label NULLS FIRST, note NULLS FIRST) AS row_no, *
FROM {EVOLVED_TABLE_SQL}
"""
