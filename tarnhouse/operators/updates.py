"""Row-level changes to stored tables: delete, upsert, merge, insert if absent and backfill.

Only partitions that contain or receive an affected row are rewritten. Each rewrite is staged, so an
interrupted job loses no data. All of these operators are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.catalog import Table, staging
from tarnhouse.catalog.partitions import (
    Partition,
    has_valid_partition,
    collect_partitions,
)
from tarnhouse.functions.names import named, quoted
from tarnhouse.operators.changes import (
    get_latest_valid_changes,
    is_delete,
    invalid_change_reason,
    value_columns,
)
from tarnhouse.plans.joins import lookup_join, semi_join
from tarnhouse.plans.scratch import ScratchSpace
from tarnhouse.schemas import conform_to_schema


def delete_keys(table: Table, keys: DataFrame) -> set[Partition]:
    """Hard-delete every row whose key is in `keys`, and return the affected partitions.

    The key consists of all columns of `keys`, which may be of any size. Null keys never match.
    """
    with ScratchSpace(table.spark) as scratch:
        return replace_keys(table, scratch.keep(keys.distinct()))


def replace_keys(
    table: Table,
    keys: DataFrame,
    new_rows: DataFrame | None = None,
    found: DataFrame | None = None,
) -> set[Partition]:
    """Delete the rows matching `keys` from every partition and insert `new_rows`.

    `keys` must be deduplicated. Both inputs are read twice, so they should be cheap to evaluate. If
    the caller already has the matching stored rows, including their partition columns, passing
    them as `found` avoids another table scan. Returns the affected partitions.
    """
    staging.recover_staged_change(table)
    existing = table.read()
    candidates = (
        existing if found is None else conform_to_schema(found, existing.schema)
    )
    affected_rows = lookup_join(candidates, keys, keys.columns, "left_semi")
    if new_rows is not None:
        affected_rows = affected_rows.unionByName(
            conform_to_schema(new_rows, existing.schema)
        )
    affected_partitions = collect_partitions(
        affected_rows, table.describe().partition_by
    )
    _rewrite_partitions(table, affected_partitions, keys, new_rows, null_matches=False)
    return affected_partitions


def upsert(table: Table, source: DataFrame, key_cols: Sequence[str]) -> None:
    """Upsert `source`, which must have one row per key, using null-safe key matching.

    The key must determine the partition, so that no other partition needs to be scanned.
    """
    staging.recover_staged_change(table)
    affected_partitions = collect_partitions(source, table.describe().partition_by)
    _rewrite_partitions(
        table,
        affected_partitions,
        source.select(*map(named, key_cols)),
        source,
        null_matches=True,
    )


def merge_changes(table: Table, changes: DataFrame) -> DataFrame:
    """Merge a change log into `table`, and return the rejected changes with their `reason`.

    The latest valid change for each id removes all its existing rows. Unless it is a delete, it
    then inserts one row with the new values into whichever partition those values specify.
    """
    staging.recover_staged_change(table)
    is_partition_valid = has_valid_partition(changes, table.describe().partition_by)
    reason = F.coalesce(
        invalid_change_reason(), F.when(~is_partition_valid, "bad_partition")
    )
    with ScratchSpace(table.spark) as scratch:
        latest_changes = scratch.keep(
            get_latest_valid_changes(changes.filter(is_partition_valid))
        )
        upserts = latest_changes.filter(~is_delete()).select(
            "id", *map(named, value_columns(changes))
        )
        replace_keys(table, latest_changes.select("id"), upserts)
    return changes.withColumn("reason", reason).filter(reason.isNotNull())


def insert_missing(table: Table, source: DataFrame, key_cols: Sequence[str]) -> None:
    """Append the `source` rows whose key is not in the table, without rewriting existing rows.

    `source` must have one row per key. Rows with a null in any key column are never inserted.
    """
    staging.recover_staged_change(table)
    # An interrupted append may have left rows in partitions not yet registered in the catalog.
    table.sync_partitions()
    existing_keys = table.read().select(*map(named, key_cols)).distinct()
    valid_rows = source.dropna(subset=[quoted(name) for name in key_cols])
    table.append(valid_rows.join(existing_keys, list(key_cols), "left_anti"))


def fill_column(
    table: Table, column: str, source: DataFrame, key_col: str
) -> DataFrame:
    """Backfill nulls in `column` where `source` has one distinct non-null value for the row's key.

    Returns the table's keys that have conflicting values in `source`, with the min and max value.
    """
    staging.recover_staged_change(table)
    value = named(column)
    value_ranges = source.filter(value.isNotNull()).groupBy(named(key_col))
    value_ranges = value_ranges.agg(
        F.min(value).alias("least"), F.max(value).alias("greatest")
    )
    has_single_value = F.col("least") == F.col("greatest")
    with ScratchSpace(table.spark) as scratch:
        fill_values = scratch.keep(
            value_ranges.filter(has_single_value).select(
                named(key_col), F.col("least").alias("_fill")
            )
        )
        rows_to_fill = lookup_join(
            table.read().filter(value.isNull()), fill_values, [key_col], "left_semi"
        )
        affected_partitions = collect_partitions(
            rows_to_fill, table.describe().partition_by
        )
        if affected_partitions:
            joined = lookup_join(
                table.read_partitions(affected_partitions, bookkeeping=True),
                fill_values,
                [key_col],
            )
            backfilled = joined.withColumn(column, F.coalesce(value, "_fill")).drop(
                "_fill"
            )
            staging.replace_partitions(table, affected_partitions, backfilled)
    return semi_join(
        value_ranges.filter(~has_single_value), table.read().select(named(key_col))
    )


def _rewrite_partitions(
    table: Table,
    partitions: set[Partition],
    keys: DataFrame,
    new_rows: DataFrame | None,
    null_matches: bool,
) -> None:
    if not partitions:
        return
    existing = table.read_partitions(partitions, bookkeeping=True)
    updated = lookup_join(
        existing, keys, keys.columns, "left_anti", null_matches=null_matches
    )
    if new_rows is not None:
        updated = updated.unionByName(conform_to_schema(new_rows, existing.schema))
    staging.replace_partitions(table, partitions, updated)
