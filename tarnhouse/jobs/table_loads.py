"""Basic table loads: full rebuild, schema evolution, append and partition overwrite.

The first four functions read the table back by name and validate what they wrote. They can be run
against a new deployment as smoke tests for storage and catalog integration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.catalog import Namespace, Table, staging
from tarnhouse.catalog.partitions import has_valid_partition, collect_partitions
from tarnhouse.functions.names import named
from tarnhouse.operators import checks
from tarnhouse.operators.changes import get_latest_per_key
from tarnhouse.operators.reads import count_rows
from tarnhouse.plans.scratch import ScratchSpace
from tarnhouse.plans.writing import rebalance_small_output
from tarnhouse.schemas import Schema, as_struct, conform_to_schema
from tarnhouse.sources.datasets import (
    DATED_RECORD_SCHEMA,
    NOTED_RECORD_SCHEMA,
    RECORD_SCHEMA,
)

_COUNT_REPORT_SCHEMA = (
    "checked_by STRING, expected BIGINT, actual BIGINT, passed BOOLEAN"
)


def round_trip(
    namespace: Namespace,
    rows: DataFrame,
    expected_rows: int | None = None,
    name: str = "demo",
    schema: Schema = RECORD_SCHEMA,
) -> Table:
    """Rebuild an unpartitioned table and verify its row count, by default against that of `rows`."""
    table = namespace.create().table(name).rebuild(rows, schema)
    expected_count = rows.count() if expected_rows is None else expected_rows
    checks.require_passed(
        checks.check_row_count(table.read(), expected_count),
        f"the row count of {table}",
    )
    return table


def partitioned_load(
    namespace: Namespace,
    rows: DataFrame,
    name: str = "partitioned_demo",
    schema: Schema = DATED_RECORD_SCHEMA,
    partition_by: Sequence[str] = ("dt",),
) -> Table:
    """Rebuild a partitioned table in a single write and verify each partition's row count.

    Missing or extra partitions also fail, so this verifies the total too. Rows with invalid
    partition values, such as the empty string, are quarantined in `<name>_set_aside`.
    """
    is_valid_partition = has_valid_partition(rows, partition_by)
    table = (
        namespace.create()
        .table(name)
        .rebuild(rows.filter(is_valid_partition), schema, partition_by)
    )
    table.sibling("set_aside").rebuild(
        rebalance_small_output(rows.filter(~is_valid_partition)), schema
    )
    expected_counts_df = count_rows(
        rows.filter(is_valid_partition), partition_by, "expected"
    )
    report_df = checks.check_group_counts(
        table.read(), partition_by, expected_counts_df
    )
    checks.require_passed(report_df, f"the partition counts of {table}")
    return table


def schema_evolution(
    namespace: Namespace,
    old_rows: DataFrame,
    new_rows: DataFrame,
    name: str = "schema_evolution",
    old_schema: Schema = RECORD_SCHEMA,
    new_schema: Schema = NOTED_RECORD_SCHEMA,
) -> Table:
    """Rebuild a table with the old schema, add the new columns in the catalog and append new rows.

    Fails unless the table then contains exactly the union of both inputs, with nulls in the added
    columns for old rows.
    """
    old_struct = as_struct(old_schema)
    new_struct = as_struct(new_schema)
    table = namespace.create().table(name).rebuild(old_rows, old_struct)
    added_fields = StructType(
        [field for field in new_struct if field.name not in old_struct.names]
    )
    table.add_columns(added_fields)
    table.append(new_rows)

    actual_df = table.read()
    expected_df = conform_to_schema(old_rows, actual_df.schema).unionByName(
        conform_to_schema(new_rows, actual_df.schema)
    )
    # Group by these flags to distinguish unexpectedly populated old rows from incorrect new rows.
    non_null_flags = {
        f"has_{name}": named(name).isNotNull() for name in added_fields.names
    }
    actual_df = actual_df.withColumns(non_null_flags)
    expected_df = expected_df.withColumns(non_null_flags)
    report_df = checks.check_same_rows(actual_df, expected_df, by=list(non_null_flags))
    checks.require_passed(report_df, f"the old and new rows of {table}")
    return table


def load_and_verify(
    namespace: Namespace,
    rows: DataFrame,
    expected_rows: int,
    name: str = "demo",
    schema: Schema = RECORD_SCHEMA,
) -> DataFrame:
    """Rebuild a table and verify its row count from the writer, then from an independent reader.

    The reader uses a separate session and resolves the table through the catalog, as any other
    engine would. It starts only after the load and the writer's check succeed. Each count is
    recorded in `<name>_counts` before it is validated. Returns that report.
    """
    table = namespace.create().table(name)
    report_table = table.sibling("counts")
    report_table.drop()
    table.rebuild(rows, schema)
    report_table.rebuild(
        _build_count_report("writer", table, expected_rows), _COUNT_REPORT_SCHEMA
    )
    checks.require_passed(report_table.read(), f"the row count of {table}")

    reader = namespace.reader()
    reader.table(report_table.name).append(
        _build_count_report("reader", reader.table(name), expected_rows)
    )
    checks.require_passed(report_table.read(), f"the row count of {table}")
    return report_table.read()


def load_latest(table: Table, feed_df: DataFrame) -> Table:
    """Rebuild `table` with the latest feed row per id, storing each id's row count in `copies`.

    Ties are broken by highest batch, day and label. Rows with a null id go to `<table>_without_id`.
    """
    has_id = F.col("id").isNotNull()
    order_by = ["landed_at", "batch_id", "dt", "label"]
    table.sibling("without_id").rebuild(rebalance_small_output(feed_df.filter(~has_id)))
    return table.rebuild(
        get_latest_per_key(feed_df.filter(has_id), "id", order_by, "copies").drop(
            "batch_id"
        )
    )


def append_expecting(table: Table, rows: DataFrame, expected_total: int) -> None:
    """Append `rows` if the resulting row count is `expected_total`; otherwise leave `table` as is."""
    check = checks.expect_rows(expected_total, f"the row count of {table}")
    staging.append_checked(table, rows, check)


def reload_partitions(table: Table, rows: DataFrame) -> None:
    """Overwrite the partitions present in `rows` and verify their row counts."""
    partition_by = table.describe().partition_by
    with ScratchSpace(table.spark) as scratch:
        expected_counts_df = scratch.keep(count_rows(rows, partition_by, "expected"))
        table.overwrite_partitions(rows)
        reloaded_df = table.read_partitions(
            collect_partitions(expected_counts_df, partition_by)
        )
        report_df = checks.check_group_counts(
            reloaded_df, partition_by, expected_counts_df
        )
        checks.require_passed(report_df, f"the reloaded partitions of {table}")


def _build_count_report(checked_by: str, table: Table, expected_rows: int) -> DataFrame:
    report_df = checks.check_row_count(table.read(), expected_rows)
    return report_df.withColumn("checked_by", F.lit(checked_by))
