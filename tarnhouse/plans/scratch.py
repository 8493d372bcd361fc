"""Materialize intermediate results to shared storage, so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tarnhouse import storage
from tarnhouse.errors import TarnhouseError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that the session names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise TarnhouseError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarnhouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return storage.child_uri(get_shared_folder(spark), f"tarnhouse-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to the shared folder and read them back, so they are computed only once.

    Unlike a checkpoint, the copy is columnar and has size statistics for join planning. The files
    are not cleaned up, because the returned DataFrame may be read at any later time. The result is
    bound to the `reader` session, which defaults to the session of `rows`.
    """
    return _materialize_to_folder(
        reader or rows.sparkSession, rows, new_scratch_folder(rows.sparkSession)
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves partition order and row order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


class ScratchSpace:
    """Context manager for temporary intermediate results.

    Results are written to a new folder owned by this instance, which is deleted on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_folder(spark)
        self._results = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        filesystem, scratch_path = storage.open_filesystem(self._spark, self._folder)
        filesystem.delete(scratch_path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`. The result is readable until the `with` block exits."""
        self._results += 1
        return _materialize_to_folder(
            self._spark, rows, storage.child_uri(self._folder, str(self._results))
        )


def _materialize_to_folder(
    spark: SparkSession, rows: DataFrame, folder: str
) -> DataFrame:
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
