"""Multi-column clustering, so that a filter on any clustering column can skip most files."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.catalog import Table, staging
from tarnhouse.errors import UnsafeWrite
from tarnhouse.functions.names import named
from tarnhouse.operators.checks import expect_rows
from tarnhouse.operators.upkeep import DEFAULT_FILE_BYTES, list_data_files
from tarnhouse.plans.scratch import ScratchSpace

# Sample size for estimating bucket boundaries. Poor estimates hurt data skipping, not correctness.
_SAMPLE_ROWS = 100_000


def cluster(
    table: Table,
    columns: Sequence[str],
    target_bytes: int = DEFAULT_FILE_BYTES,
    least_files: int = 1,
) -> None:
    """Rewrite an unpartitioned table so that each file covers a narrow range of `columns`.

    Every column but the last is split into quantile buckets, and each bucket is sorted by the
    last column (sort-tile-recursive packing). With n files and d columns, the fraction of files
    whose range includes a given value is about n ** (-1 / d). The old files are deleted only after
    the new row count has been validated.
    """
    staging.recover_staged_change(table)
    if table.describe_for_write().partition_by:
        raise UnsafeWrite(
            f"{table} is partitioned; only unpartitioned tables are clustered"
        )
    df = table.read(bookkeeping=True)
    n_rows = df.count()
    n_bytes = list_data_files(table).agg(F.sum("bytes")).first()[0] or 0
    n_files = max(least_files, math.ceil(n_bytes / target_bytes))
    n_buckets = max(1, round(n_files ** (1 / len(columns))))
    *bucket_cols, sort_col = columns
    with ScratchSpace(table.spark) as scratch:
        fraction = min(1.0, _SAMPLE_ROWS / max(n_rows, 1))
        sample = scratch.keep(df.select(*map(named, columns)).sample(fraction, seed=0))
        buckets = {
            f"_slab{i}": _quantile_bucket(sample, name, n_buckets, scratch)
            for i, name in enumerate(bucket_cols)
        }
        # Break ties by source file position so that many equal rows can span several files.
        tiebreaker = {
            "_place": F.xxhash64("_metadata.file_name", "_metadata.row_index")
        }
        sort_keys = [*buckets, named(sort_col), *tiebreaker]
        clustered = df.withColumns(buckets | tiebreaker).repartitionByRange(
            n_files, *sort_keys
        )
        clustered = clustered.sortWithinPartitions(*sort_keys).drop(
            *buckets, *tiebreaker
        )
        staging.replace_table(
            table, clustered, check=expect_rows(n_rows, f"the new files of {table}")
        )


def _quantile_bucket(
    sample: DataFrame, name: str, n_buckets: int, scratch: ScratchSpace
) -> Column:
    """Return each row's bucket index based on the sample's quantiles. Nulls sort first."""
    values = F.sort_array(F.collect_list(named(name))).alias("values")
    indices = ((F.size("values") * i / n_buckets).cast("int") for i in range(n_buckets))
    quantiles = F.array(*(F.get("values", index) for index in indices))
    bounds = scratch.keep(sample.agg(values).select(quantiles.alias("bounds"))).scalar()
    bounds_with_value = F.sort_array(F.array_append(bounds, named(name)))
    return F.coalesce(F.array_position(bounds_with_value, named(name)), F.lit(0))
