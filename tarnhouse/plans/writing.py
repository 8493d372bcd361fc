"""Balance writes across tasks to avoid small or oversized output files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarnhouse.functions.names import named

_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Bounds on the shuffle bytes per write task. The upper bound produces files of roughly 100 MB.
_MIN_TASK_BYTES = 4 * 2**20
_MAX_TASK_BYTES = 256 * 2**20

# Sentinel that Spark reports for an input of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def rebalance_partitions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance so each small partition goes to one task and skewed ones are split across many."""
    return df.hint("rebalance", *map(named, partition_by))


def rebalance_small_output(df: DataFrame) -> DataFrame:
    """Rebalance a small side output to avoid writing one tiny file per input task."""
    return df.hint("rebalance")


def partitioned_write_settings(df: DataFrame) -> dict[str, str]:
    """Return settings that size the tasks of a partitioned write, for an isolated session."""
    spark = df.sparkSession
    input_bytes = _estimate_input_bytes(df)
    bytes_per_core = input_bytes // spark.sparkContext.defaultParallelism
    # Spark would otherwise coalesce a small load into one task that writes its files sequentially.
    settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    if (
        spark.conf.get(_TASK_BYTES_SETTING, None) is None
        and input_bytes < _UNKNOWN_BYTES
    ):
        settings[_TASK_BYTES_SETTING] = str(
            min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
        )
    return settings


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of `df` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
