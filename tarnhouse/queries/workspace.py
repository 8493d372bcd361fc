"""Shared query setup: isolated namespaces and commonly used tables."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.catalog import Namespace, Table
from tarnhouse.catalog.partitions import is_valid_partition_value
from tarnhouse.functions.days import timestamp_ntz_literal
from tarnhouse.plans.scratch import new_scratch_folder
from tarnhouse.sources.datasets import (
    DATED_RECORD_SCHEMA,
    RECORD_SCHEMA,
    SCHEMAS,
    dataset_path,
    read_dataset,
)

# Cutoff timestamps that multi-step queries use to split their input into batches.
FEBRUARY = datetime(2026, 2, 1)
MARCH = datetime(2026, 3, 1)
BATCH_CUTOFFS = (datetime(2026, 1, 22), datetime(2026, 2, 12))

# Shared fragments of the queries' reference SQL.
DAY_TABLE_SQL = "(SELECT id, dt, label FROM dated_rows WHERE dt IS DISTINCT FROM '')"
EVOLVED_TABLE_SQL = """(
    SELECT id, label, NULL::VARCHAR AS note FROM plain_rows
    UNION ALL SELECT id, label, note FROM noted_rows
)"""
LATEST_VALID_CHANGES_SQL = """(
    SELECT * FROM row_changes WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)"""
VALID_DAY_SQL = "if(regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), TRY_CAST(dt AS DATE), NULL)"


def new_namespace(spark: SparkSession, warehouse: str | None = None) -> Namespace:
    """Create an empty namespace under `warehouse`, which defaults to a new scratch directory."""
    name = f"run_{uuid.uuid4().hex[:16]}"
    return Namespace(spark, warehouse or new_scratch_folder(spark), name).create()


def register_datasets(
    namespace: Namespace, data_dir: str, *names: str
) -> dict[str, Table]:
    """Register input datasets as external tables without copying their data."""
    return {
        name: namespace.table(name).attach(
            dataset_path(data_dir, name), SCHEMAS.get(name)
        )
        for name in names
    }


def landed_before(cutoff: datetime) -> Column:
    """Return a predicate matching rows that landed before `cutoff`."""
    return F.col("landed_at") < timestamp_ntz_literal(cutoff)


def split_into_three_batches(
    df: DataFrame, time_col: str = "landed_at"
) -> list[DataFrame]:
    """Split `df` into three consecutive batches by `time_col`, which must not contain nulls."""
    is_early = F.col(time_col) < timestamp_ntz_literal(BATCH_CUTOFFS[0])
    is_late = F.col(time_col) >= timestamp_ntz_literal(BATCH_CUTOFFS[1])
    return [df.filter(is_early), df.filter(~is_early & ~is_late), df.filter(is_late)]


def select_day_records(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select (id, dt, label) and `extra_columns` where `dt` is a valid partition value."""
    return df.filter(is_valid_partition_value(F.col("dt"))).select(
        "id", "dt", "label", *extra_columns
    )


def load_plain_table(namespace: Namespace, data_dir: str, name: str = "demo") -> Table:
    """Create an (id, label) table and load `plain_rows` into it."""
    table = namespace.table(name).create(RECORD_SCHEMA)
    table.append(read_dataset(namespace.spark, data_dir, "plain_rows"))
    return table


def load_day_table(namespace: Namespace, feed_df: DataFrame) -> Table:
    """Load `select_day_records(feed_df)` into a new (id, dt, label) table partitioned by `dt`."""
    table = namespace.table("partitioned_demo").create(DATED_RECORD_SCHEMA, ["dt"])
    table.append(select_day_records(feed_df))
    return table


def load_evolved_table(namespace: Namespace, data_dir: str) -> Table:
    """Create a table from `plain_rows`, add a `note` column, then append `noted_rows`."""
    table = load_plain_table(namespace, data_dir, "evolved")
    table.add_column("note", "STRING")
    table.append(read_dataset(namespace.spark, data_dir, "noted_rows"))
    return table
