"""Verified table replication to another storage root, and text exports for external consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.catalog import Namespace, Table
from tarnhouse.catalog.partitions import in_partitions, collect_partitions
from tarnhouse.errors import UnsafeWrite
from tarnhouse.functions.names import named
from tarnhouse.operators.checks import check_same_rows, require_passed
from tarnhouse.plans.bags import count_copies
from tarnhouse.plans.scratch import materialize
from tarnhouse.sources.exports import EXPORT_FORMATS, read_export, write_export


def copy_table(source: Table, target: Namespace) -> DataFrame:
    """Copy `source` into the `target` namespace with the same name, schema and partitioning.

    The replica references nothing under the source's storage root. Fails if any row differs;
    otherwise returns the `compare_tables` report.
    """
    source_info = source.describe()
    replica = target.table(source.name)
    if replica.folder == source_info.location or replica.sql_name == source.sql_name:
        raise UnsafeWrite(
            f"a copy of {source} needs a namespace and a folder of its own"
        )
    target.create()
    replica.rebuild(source.read(), partition_by=source_info.partition_by)
    report_df = compare_tables(source, replica)
    require_passed(report_df, f"the copy {replica}")
    return report_df


def compare_tables(source: Table, target: Table) -> DataFrame:
    """Return source, target and unmatched row counts per `source` partition, including duplicates.

    Checksums identify matching partitions without a shuffle; only the rest are compared row by row.
    """
    partition_by = source.describe().partition_by
    source_df = source.read()
    target_df = target.read()
    checksum_report_df = materialize(
        check_same_rows(target_df, source_df, partition_by)
    )
    matched_df = checksum_report_df.filter("passed").select(
        *map(named, partition_by),
        F.col("expected").alias("source_rows"),
        F.col("actual").alias("target_rows"),
        F.lit(0).cast("bigint").alias("differing_rows"),
        "passed",
    )
    mismatched_partitions = collect_partitions(
        checksum_report_df.filter(~F.col("passed")), partition_by
    )
    if not mismatched_partitions:
        return matched_df

    partition_filter = in_partitions(partition_by, mismatched_partitions)
    counts_df = count_copies(
        source_df.filter(partition_filter), target_df.filter(partition_filter)
    )
    mismatched_df = counts_df.groupBy(*map(named, partition_by)).agg(
        F.sum("old_copies").alias("source_rows"),
        F.sum("new_copies").alias("target_rows"),
        F.sum(F.abs(F.col("old_copies") - F.col("new_copies"))).alias("differing_rows"),
        F.lit(False).alias("passed"),
    )
    return matched_df.unionByName(mismatched_df)


def export_table(
    table: Table, output_dir: str, file_formats: Sequence[str] = EXPORT_FORMATS
) -> dict[str, DataFrame]:
    """Export a table to `<output_dir>/<format>` for each format, overwriting any previous export.

    Reads each export back and fails unless it matches the table. Returns these DataFrames by format.
    """
    df, exports = table.read(), {}
    for file_format in file_formats:
        write_export(df, output_dir, file_format)
        exports[file_format] = read_export(
            table.spark, output_dir, file_format, df.schema
        )
        require_passed(
            check_same_rows(exports[file_format], df),
            f"the {file_format} export of {table}",
        )
    return exports
