"""Table maintenance: small-file compaction, partition retention and layout migration."""

import math
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarnhouse.catalog import Table, staging
from tarnhouse.catalog.partitions import (
    Partition,
    partition_from_path,
    collect_partitions,
    stored_text,
)
from tarnhouse.functions.days import parse_day
from tarnhouse.functions.names import named
from tarnhouse.operators.checks import expect_rows
from tarnhouse.plans.joins import lookup_join
from tarnhouse.schemas import create_dataframe

DEFAULT_FILE_BYTES = 128 * 2**20

# Large tables are compacted in batches of partitions. This bounds the shuffle size and staging
# space, and an interruption loses only the work of the current batch.
_FILES_PER_STEP = 20_000

# Maps each partition to its target file count.
FilePlan = dict[Partition, int]


def list_data_files(table: Table) -> DataFrame:
    """List each data file's `partition`, `path` and size in `bytes`, without opening any file."""
    info = table.describe()
    listing = table.spark.read.load(
        info.location, "binaryFile", recursiveFileLookup=True
    )
    partition = partition_from_path(F.col("path"), len(info.partition_by))
    return listing.select(
        partition.alias("partition"), "path", F.col("length").alias("bytes")
    )


def compact(table: Table, target_bytes: int = DEFAULT_FILE_BYTES) -> set[Partition]:
    """Compact small files to about `target_bytes` each, and return the rewritten partitions.

    A partition is rewritten only if that at least halves its file count, so a few small files don't
    trigger a huge rewrite. Old files are deleted only after the staged row count is validated.
    """
    staging.recover_staged_change(table)
    compacted: FilePlan = {}
    # Compacted data can compress well enough to fit in even fewer files. Repeat until it no longer
    # does, so that the next run is a no-op.
    while not compacted or max(compacted.values()) > 1:
        candidates = _plan_compaction(table, target_bytes)
        plan = {
            part: n
            for part, n in candidates.items()
            if n < compacted.get(part, math.inf)
        }
        if not plan:
            break
        for batch in _split_plan_into_batches(plan):
            _rewrite_into_files(table, batch)
        compacted |= plan
    return set(compacted)


def drop_expired_partitions(
    table: Table, today: date, keep_days: int, date_col: str = "dt"
) -> set[Partition]:
    """Drop and return the partitions dated more than `keep_days` before `today`.

    Uses the catalog's partition list, so no data is read. Partitions with a null or invalid date
    never expire.
    """
    if keep_days < 0:
        raise ValueError(f"keep_days must not be negative, but is {keep_days}")
    staging.recover_staged_change(table)
    partition_cols = table.describe().partition_by
    if date_col not in partition_cols:
        raise ValueError(f"{table} is not partitioned by {date_col}")
    catalog_partitions = create_dataframe(
        table.spark, table.partitions(), _string_schema(partition_cols)
    )
    is_expired = parse_day(named(date_col)) < F.lit(today - timedelta(days=keep_days))
    expired = collect_partitions(catalog_partitions.filter(is_expired), partition_cols)
    table.drop_partitions(expired)
    return expired


def migrate(
    table: Table, columns: Mapping[str, Column], partition_by: Sequence[str] = ()
) -> bool:
    """Rewrite a table in place with new partitioning and `columns` derived from the old ones.

    The old layout is removed only after the row counts match. If the table already has the target
    layout, it is left unchanged and False is returned, so an interrupted migration can be rerun.
    """
    staging.recover_staged_change(table)
    info = table.describe()
    if (info.columns, info.partition_by) == (tuple(columns), tuple(partition_by)):
        return False
    existing = table.read()
    row_count_check = expect_rows(existing.count(), f"the migrated rows of {table}")
    migrated = existing.select(*[expr.alias(name) for name, expr in columns.items()])
    staging.replace_table(table, migrated, partition_by, row_count_check)
    return True


def _plan_compaction(table: Table, target_bytes: int) -> FilePlan:
    files_by_partition = list_data_files(table).groupBy("partition")
    file_counts = files_by_partition.agg(
        F.count("*").alias("files"),
        F.ceil(F.sum("bytes") / target_bytes).alias("wanted"),
    )
    # Safe to collect: at most one row per partition, and Spark already holds that list in memory.
    candidates = file_counts.filter(F.col("files") >= 2 * F.col("wanted")).collect()
    catalog_partitions = table.partitions() if table.describe().partition_by else {()}
    return {
        tuple(row.partition): row.wanted
        for row in candidates
        if tuple(row.partition) in catalog_partitions
    }


def _split_plan_into_batches(plan: FilePlan) -> Iterator[FilePlan]:
    batch, batch_file_count = {}, 0
    for partition, file_count in plan.items():
        if batch and batch_file_count + file_count > _FILES_PER_STEP:
            yield batch
            batch, batch_file_count = {}, 0
        batch[partition] = file_count
        batch_file_count += file_count
    yield batch


def _rewrite_into_files(table: Table, plan: FilePlan) -> None:
    """Assign each partition a range of output file ids, and distribute its rows across them."""
    file_ranges = create_dataframe(
        table.spark,
        zip(plan, plan.values(), accumulate(plan.values(), initial=0)),
        "_partition ARRAY<STRING>, _files INT, _first_file INT",
    )
    existing = table.read_partitions(plan, bookkeeping=True)
    partition_values = map(stored_text, table.describe().partition_by)
    partition = F.array(*partition_values).cast("array<string>")
    # Hashing the source file and row index spreads duplicates evenly and is stable across retries.
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    hashed = existing.withColumns({"_place": position_hash, "_partition": partition})
    file_id = F.col("_first_file") + F.pmod("_place", "_files").cast("int")
    repartitioned = (
        lookup_join(hashed, file_ranges, ["_partition"])
        .repartitionById(sum(plan.values()), file_id)
        .drop("_place", *file_ranges.columns)
    )
    row_count_check = expect_rows(existing.count(), f"the compacted rows of {table}")
    staging.replace_partitions(
        table, plan.keys(), repartitioned, row_count_check, rebalance=False
    )


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
