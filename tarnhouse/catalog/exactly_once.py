"""Idempotent appends that can be retried after a failure without duplicating rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.catalog import staging
from tarnhouse.catalog.partitions import has_valid_partition
from tarnhouse.catalog.table import LOAD_NO_COLUMN, Table
from tarnhouse.functions.names import named
from tarnhouse.plans.bags import missing_copies
from tarnhouse.plans.writing import rebalance_small_output
from tarnhouse.schemas import conform_to_schema

# The highest load number started so far. This is only an optimization: without it, the table is
# scanned for rows from the load.
_LAST_STARTED_LOAD_PROPERTY = "tarnhouse.last_load_begun"


def begin_load(table: Table, load_no: int) -> bool:
    """Record the start of a load and return whether an earlier attempt may have written rows.

    If so, partitions are synced to make all of those rows visible: a job can fail after committing
    its files but before registering their new partitions in the catalog.
    """
    last_started_load = table.describe_for_write().properties.get(
        _LAST_STARTED_LOAD_PROPERTY
    )
    if last_started_load is not None and load_no > int(last_started_load):
        table.set_property(_LAST_STARTED_LOAD_PROPERTY, str(load_no))
        return False
    table.sync_partitions()
    if last_started_load is None:
        table.set_property(_LAST_STARTED_LOAD_PROPERTY, str(load_no))
    return not table.read().isEmpty()


def append_once(
    table: Table, df: DataFrame, load_no: int, load_column: str = LOAD_NO_COLUMN
) -> None:
    """Append `df` as load `load_no`, skipping rows already written by an earlier attempt.

    Load numbers must increase, and a retry must include every row of the earlier attempt. The first
    attempt is a plain append. A retry appends the multiset difference, so it is correct however
    much of the failed attempt was committed, and duplicates in the input are preserved.
    `load_column` is added to the table if missing, and is null for rows loaded by other means.
    """
    info = table.describe()
    if load_column not in info.columns + info.hidden_columns:
        table.add_column(load_column, "BIGINT")
    df = df.withColumn(load_column, F.lit(load_no))
    if begin_load(table, load_no):
        existing_df = table.read(bookkeeping=True).filter(named(load_column) == load_no)
        existing_count = existing_df.count()
        if existing_count == df.count():
            return
        if existing_count:
            df = missing_copies(conform_to_schema(df, existing_df.schema), existing_df)
    table.append(df)


def append_or_quarantine(
    table: Table,
    df: DataFrame,
    load_no: int,
    load_column: str = LOAD_NO_COLUMN,
    candidates_df: DataFrame | None = None,
) -> None:
    """Like `append_once`, but quarantine rows with invalid partition values in `<table>_set_aside`.

    `candidates_df` is a subset of `df` known to contain every invalid row. It avoids a full scan.
    """
    is_valid = has_valid_partition(df, table.describe().partition_by)
    quarantine_table = staging.prepare_for_append(
        table.sibling("set_aside"), table.read().schema
    )
    append_once(table, df.filter(is_valid), load_no, load_column)
    invalid_df = (df if candidates_df is None else candidates_df).filter(~is_valid)
    if not invalid_df.isEmpty():
        append_once(
            quarantine_table, rebalance_small_output(invalid_df), load_no, load_column
        )
