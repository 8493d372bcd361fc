"""Distributed listing and reading of a landing folder on the executors.

Spark's file sources collect the status of every file on the driver, which doesn't scale to millions
of small files. Here the file listing is a regular DataFrame. File names and lines follow the rules
of `tarnhouse.sources.landing`.
"""

import codecs
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tarnhouse import storage
from tarnhouse.functions.days import from_microseconds
from tarnhouse.plans.scratch import ScratchSpace
from tarnhouse.workers import ship_package

# Object stores are excluded: Arrow can't see their endpoint and credential settings.
_DIRECT_URI = re.compile(r"(file:|hdfs://[^/]*)(/.*)", re.DOTALL)

_FILE_FIELDS = [("file_path", pa.string()), ("modified_ms", pa.int64())]
_ENTRIES_SCHEMA = pa.schema(
    [*_FILE_FIELDS, ("size", pa.int64()), ("is_folder", pa.bool_())]
)
_LINES_SCHEMA = pa.schema(
    [*_FILE_FIELDS, ("_split", pa.int64()), ("lines", pa.list_(pa.binary()))]
)

_SPLIT_BYTES = 2 * 2**20
_TASK_BYTES = 64 * 2**20
# Estimated cost of opening a file, expressed in bytes read.
_OPEN_COST_BYTES = 2**10


@dataclass(frozen=True)
class Folder:
    """A folder that executor tasks can access directly through PyArrow."""

    filesystem: FileSystem = field(repr=False)
    root: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self | None:
        """Open `folder`, or return None if it is missing or only Spark's readers can access it."""
        uri_match = _DIRECT_URI.fullmatch(storage.qualified_uri(spark, folder))
        if not uri_match:
            return None
        try:
            filesystem, root = FileSystem.from_uri(uri_match[1] + quote(uri_match[2]))
            is_folder = filesystem.get_file_info(root).type == FileType.Directory
        except (OSError, pa.ArrowException):
            return None
        return cls(filesystem, root.rstrip("/")) if is_folder else None

    def files(
        self, spark: SparkSession, suffix: str, scratch: ScratchSpace
    ) -> DataFrame:
        """List files ending in `suffix` breadth-first, as (file_path, modified_ms, size)."""
        ship_package(spark)

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (folder,) in _rows(batches):
                if entries := list(self._entries(folder, suffix)):
                    yield _to_record_batch(entries, _ENTRIES_SCHEMA)

        folders = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
        levels = []
        while True:
            levels.append(
                scratch.keep(
                    folders.mapInArrow(list_entries, from_arrow_schema(_ENTRIES_SCHEMA))
                )
            )
            folders = levels[-1].where("is_folder").select("file_path")
            if not (n_folders := folders.count()):
                return (
                    reduce(DataFrame.union, levels)
                    .where("NOT is_folder")
                    .drop("is_folder")
                )
            folders = folders.repartition(
                min(n_folders, spark.sparkContext.defaultParallelism)
            )

    def lines(self, files: DataFrame) -> DataFrame:
        """Read the lines of the files in the materialized listing `files`.

        The result still needs `landing.add_provisional_line_numbers` and
        `landing.finalize_line_numbers`.
        """
        ship_package(files.sparkSession)

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for path, modified_ms, offset in _rows(batches):
                lines = self._split_lines(path, offset)
                buffer.append((path, modified_ms, offset, lines))
                buffered_bytes += _OPEN_COST_BYTES + len(lines) + sum(map(len, lines))
                if buffered_bytes >= _SPLIT_BYTES:
                    yield _to_record_batch(buffer, _LINES_SCHEMA)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield _to_record_batch(buffer, _LINES_SCHEMA)

        size = F.col("size")
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        cost_bytes = files.agg(F.sum(size + _OPEN_COST_BYTES)).first()[0] or 0
        offset = F.explode(F.sequence(F.lit(0), size - 1, F.lit(_SPLIT_BYTES))).alias(
            "_split"
        )
        splits = files.where(size > 0).select("file_path", "modified_ms", offset)
        repartitioned = splits.repartition(
            max(parallelism, cost_bytes // _TASK_BYTES), "file_path", "_split"
        )
        lines_by_split = repartitioned.mapInArrow(
            read_splits, from_arrow_schema(_LINES_SCHEMA)
        )
        return lines_by_split.withColumn("line", F.explode("lines")).select(
            "file_path",
            "_split",
            F.col("line").cast("string").alias("line_text"),
            from_microseconds(F.col("modified_ms") * 1000).alias("landed_at"),
        )

    def _entries(self, folder: str, suffix: str) -> Iterator[tuple]:
        for info in self.filesystem.get_file_info(
            FileSelector(f"{self.root}/{folder}")
        ):
            name = info.base_name
            if _is_hidden(name):
                continue
            if info.type == FileType.Directory:
                yield f"{folder}{name}/", None, None, True
            elif info.is_file and name.endswith(suffix):
                yield folder + name, info.mtime_ns // 10**6, info.size, False

    def _split_lines(self, path: str, offset: int) -> list[bytes]:
        """Read the complete lines that begin within the split at byte `offset`."""
        with io.BufferedReader(
            self.filesystem.open_input_file(f"{self.root}/{path}")
        ) as stream:
            if offset:
                stream.seek(offset - 1)
                stream.readline(_SPLIT_BYTES + 1)
            content = stream.read(offset + _SPLIT_BYTES - stream.tell())
            if content and not content.endswith(b"\n"):
                content += stream.readline()
        if not offset:
            content = content.removeprefix(codecs.BOM_UTF8)
        if not content:
            return []
        return [
            line.removesuffix(b"\r")
            for line in content.removesuffix(b"\n").split(b"\n")
        ]


def _is_hidden(name: str) -> bool:
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
