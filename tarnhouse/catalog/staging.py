"""Staged changes that either apply in full or leave the table in its last good state.

Parquet tables have no transactions, so a change takes three steps:

1. Stage: write the rows once, already partitioned, to a staging table and validate them there.
2. Commit: record the change in the table's stored definition. A failure before this point leaves
   the table untouched.
3. Publish: Spark deletes the replaced rows, and the staged files are moved in. Both can be retried.

`recover_staged_change` completes a committed change, even in a new process with an empty catalog.
Call it before reading the input for the next change, as all operators here do.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tarnhouse import storage
from tarnhouse.catalog.definitions import TableDefinition
from tarnhouse.catalog.partitions import Partition
from tarnhouse.catalog.table import STAGING_MARKER, Table
from tarnhouse.schemas import Schema, as_struct, conform_to_schema

# A validation callback that raises if the given rows must not be published.
Check = Callable[[DataFrame], object]

# Sentinel for clearing the whole table instead of specific partitions.
_EVERYTHING = "everything"


def stage(
    table: Table,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    check: Check | None = None,
    *,
    rebalance: bool = True,
) -> Table:
    """Write `rows` to a new staging table alongside `table`, and keep it only if `check` passes."""
    staged = table.sibling(STAGING_MARKER + uuid.uuid4().hex[:12]).create(
        rows.schema, partition_by
    )
    try:
        staged.append(rows, rebalance=rebalance)
        if check:
            check(staged.read())
    except Exception:
        staged.drop()
        raise
    return staged


def replace_table(
    table: Table,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    check: Check | None = None,
) -> None:
    """Replace an existing table's data, schema and partitioning, keeping its name.

    `rows` may be derived from the table. Readers see the old rows until the new ones are validated.
    """
    recover_staged_change(table)
    table.describe_for_write()
    _commit(table, stage(table, rows, partition_by, check), _EVERYTHING)


def replace_partitions(
    table: Table,
    partitions: Collection[Partition],
    rows: DataFrame,
    check: Check | None = None,
    *,
    rebalance: bool = True,
) -> None:
    """Overwrite `partitions` with `rows`, dropping any of them that end up empty.

    `rows` may be derived from the table. Pass `rebalance=False` if it has one task per file.
    """
    partition_by = table.describe_for_write().partition_by
    rows = conform_to_schema(rows, table.read(bookkeeping=True).schema)
    staged = stage(table, rows, partition_by, check, rebalance=rebalance)
    _commit(table, staged, list(partitions) if partition_by else _EVERYTHING)


def append_checked(table: Table, rows: DataFrame, check: Check) -> None:
    """Append `rows` only if `check` passes on the union of the existing and new rows."""
    recover_staged_change(table)
    partition_by = table.describe_for_write().partition_by
    existing_df = table.read()
    rows = conform_to_schema(rows, existing_df.schema)
    staged = stage(
        table, rows, partition_by, lambda new_df: check(existing_df.unionByName(new_df))
    )
    append_staged(table, staged)


def append_staged(table: Table, staged: Table) -> None:
    """Append all rows from a staging table with the same schema and partitioning as `table`."""
    _commit(table, staged, [])


def recover_staged_change(table: Table) -> None:
    """Publish any change committed by an interrupted job, and drop uncommitted staging tables.

    An uncommitted staging directory left by a terminated process is not in any catalog; it stays
    in storage and is never read.
    """
    definition = table.stored_definition()
    if definition and definition.change:
        _publish(table, definition)
    for orphaned_table in table.siblings(STAGING_MARKER):
        orphaned_table.drop()


def prepare_for_append(
    table: Table, schema: Schema, partition_by: Sequence[str] = ()
) -> Table:
    """Recover any interrupted change and ensure the table exists before appending."""
    recover_staged_change(table)
    return table.ensure(schema, partition_by)


def _commit(table: Table, staged: Table, clear: list[Partition] | str) -> None:
    old, new = table.definition(), staged.definition()
    schema = as_struct(new.columns)
    if clear != _EVERYTHING:
        old_schema = as_struct(old.columns)
        schema = type(old_schema)(
            [*old_schema, *(c for c in schema if c.name not in old_schema.names)]
        )
    change = {
        "staged": staged.name,
        "clear": clear,
        "fill": list(staged.partitions()) if new.partition_by else [],
        "columns": schema.toDDL(),
        "partition_by": new.partition_by,
    }
    committed = replace(old, change=change)
    table.store_definition(committed)
    _publish(table, committed)


def _publish(table: Table, old: TableDefinition) -> None:
    change = old.change
    target = replace(table, publishing=True)
    staged = replace(table, name=change["staged"])
    if change["clear"]:
        _clear(target, old, change["clear"])
        # From here on the table directory may contain staged files, so a retry must not clear it.
        table.store_definition(replace(old, change={**change, "clear": []}))
    new = replace(
        old, columns=change["columns"], partition_by=change["partition_by"], change=None
    )
    target.register(new)
    storage.move_data_files(table.spark, staged.folder, new.location or table.folder)
    target.add_partitions(change["fill"])
    target.refresh()
    table.store_definition(new)
    staged.drop()


def _clear(table: Table, definition: TableDefinition, clear: list[list] | str) -> None:
    table.register(definition)
    if clear != _EVERYTHING:
        table.drop_partitions(list(map(tuple, clear)))
        return
    if not table.describe().managed:
        table.truncate()
    table.unregister()
