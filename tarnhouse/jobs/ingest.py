"""Ingestion from the landing zone into warehouse tables."""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.catalog import Table, staging
from tarnhouse.catalog.exactly_once import append_once
from tarnhouse.catalog.table import IDENTITY_PROPERTY
from tarnhouse.errors import UnsafeWrite
from tarnhouse.functions import json_lines
from tarnhouse.functions.names import quoted
from tarnhouse.operators.checks import expect_rows
from tarnhouse.plans.joins import disable_broadcast, semi_join, anti_join
from tarnhouse.plans.scratch import ScratchSpace
from tarnhouse.plans.writing import rebalance_small_output
from tarnhouse.schemas import Schema, as_struct
from tarnhouse.session import create_isolated_session
from tarnhouse.sources import landing, listing, records
from tarnhouse.sources.datasets import (
    DATED_RECORD_SCHEMA,
    LANDED_RECORD_SCHEMA,
    read_files,
)
from tarnhouse.streaming.runner import start_stream

PARSERS = {
    "csv": partial(records.parse_csv, with_headers=True),
    "json": records.parse_json,
}

_LINEAGE_SCHEMA = "file_path STRING, line_no BIGINT"
_QUARANTINE_SCHEMA = f"{_LINEAGE_SCHEMA}, line_text STRING, reject_reason STRING"
_FILE_LOG_SCHEMA = "file_path STRING, loaded_lines BIGINT, rejected_lines BIGINT"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Keys that may become columns. The catalog is case-insensitive, so only lowercase keys qualify.
_COLUMN_NAME_PATTERN = r"\A[a-z][a-z0-9_]*\z"


def ingest_files(
    table: Table,
    paths: Mapping[str, str],
    schema: Schema = LANDED_RECORD_SCHEMA,
    file_format: str = "parquet",
) -> Table:
    """Rebuild `table` from well-formed files of any schema version and verify the row count.

    `paths` maps source names to files or directories. Each row stores its source name in `origin`.
    """
    source_dfs = [
        read_files(table.spark, path, schema, file_format).withColumn(
            "origin", F.lit(origin)
        )
        for origin, path in paths.items()
    ]
    df = reduce(DataFrame.unionByName, source_dfs)
    check = expect_rows(df.count(), f"the row count of {table}")
    # Type mismatches only surface at read time, so stage the write to preserve the existing table.
    staging.replace_table(staging.prepare_for_append(table, df.schema), df, check=check)
    return table


@dataclass(frozen=True)
class Ingestion:
    """Loads each landed CSV or JSON Lines file exactly once and quarantines invalid lines.

    Records are written to `table` with their source file and line number. A file is logged in
    `<table>_begun` before its lines are written and in `<table>_files` afterwards. Partially loaded
    files are retried, skipping lines already written. Files are identified by their path within
    the landing directory, so a modified file must land under a new name.
    """

    table: Table
    file_format: str
    schema: Schema = LANDED_RECORD_SCHEMA

    @property
    def quarantine(self) -> Table:
        """The table of rejected lines, with their text, lineage and rejection reason."""
        return self.table.sibling("quarantine")

    @property
    def files(self) -> Table:
        """The table of completed files, with their loaded and rejected line counts."""
        return self.table.sibling("files")

    def load_folder(self, path: str) -> None:
        """Load new files under `path` without opening those already ingested.

        On a mounted file system or HDFS, the file listing stays on the executors. Other stores use
        Spark's file stream source, which holds the listing in a single process.
        """
        self._prepare()
        spark = self.table.spark
        folder = listing.Folder.open(spark, path)
        if folder is None:
            self._stream_folder(path)
            return
        with ScratchSpace(spark) as scratch:
            landed_files_df = folder.files(spark, f".{self.file_format}", scratch)
            new_files_df = scratch.keep(
                anti_join(landed_files_df, _file_keys(self.files.read()))
            )
            if not new_files_df.isEmpty():
                self._load_scanned(folder.lines(new_files_df))

    def load_lines(self, lines_df: DataFrame) -> None:
        """Load complete files supplied as (file_path, line_no, line_text) rows."""
        self._prepare()
        with ScratchSpace(self.table.spark) as scratch:
            parsed_df = scratch.keep(self._parsed(lines_df))
            self._load(parsed_df, parsed_df, scratch)

    def outcome(self) -> DataFrame:
        """Return every line loaded or rejected so far, with its values or its `reject_reason`."""
        rejected_df = self.quarantine.read().drop("line_text")
        return self.table.read().unionByName(rejected_df, allowMissingColumns=True)

    @property
    def _begun(self) -> Table:
        return self.table.sibling("begun")

    @property
    def _target(self) -> str | None:
        return self.table.describe().properties.get(IDENTITY_PROPERTY)

    def _prepare(self) -> None:
        staging.prepare_for_append(
            self.table, f"{_LINEAGE_SCHEMA}, {as_struct(self.schema).toDDL()}"
        )
        staging.prepare_for_append(self.quarantine, _QUARANTINE_SCHEMA)
        staging.prepare_for_append(self.files, _FILE_LOG_SCHEMA)
        started_files_df = staging.prepare_for_append(
            self._begun, "file_path STRING, target STRING"
        ).read()
        if not started_files_df.filter(F.col("target") != self._target).isEmpty():
            raise UnsafeWrite(
                f"{self.files} belongs to an earlier {self.table}, which was dropped or rebuilt; "
                "to load it all again, truncate the table's side tables"
            )

    def _stream_folder(self, path: str) -> None:
        def load_micro_batch(batch_df: DataFrame, _: int) -> None:
            self._load_scanned(batch_df)

        # By default, Spark launches one task per new file just to look up its size.
        parallelism = self.table.spark.sparkContext.defaultParallelism
        session = create_isolated_session(
            self.table.spark, {_LISTING_PARALLELISM_KEY: str(parallelism)}
        )
        lines_df = landing.stream_lines(session, path, f".{self.file_format}")
        source_id = f"{self.file_format}-{zlib.crc32(path.rstrip('/').encode()):08x}"
        start_stream(
            lines_df, self.table, load_micro_batch, source=source_id
        ).awaitTermination()

    def _load_scanned(self, scanned_df: DataFrame) -> None:
        with ScratchSpace(self.table.spark) as scratch:
            lines_df = landing.add_provisional_line_numbers(scanned_df)
            if self.file_format == "csv":
                # CSV parsing needs each file's header line, so finalize line numbers first.
                parsed_df = scratch.keep(
                    self._parsed(landing.finalize_line_numbers(scratch.keep(lines_df)))
                )
                self._load(parsed_df, parsed_df, scratch)
            else:
                parsed_df = scratch.keep(self._parsed(lines_df))
                self._load(parsed_df, landing.finalize_line_numbers(parsed_df), scratch)

    def _parsed(self, lines_df: DataFrame) -> DataFrame:
        return PARSERS[self.file_format](lines_df, self.schema)

    def _load(
        self, parsed_df: DataFrame, numbered_df: DataFrame, scratch: ScratchSpace
    ) -> None:
        """Load `parsed_df` (materialized, one row per line); `numbered_df` adds the final `line_no`."""
        reject_reason = F.col("reject_reason")
        is_valid = reject_reason.isNull()
        is_rejected = reject_reason != records.HEADER
        files_df = scratch.keep(
            parsed_df.groupBy("file_path").agg(
                F.count_if(is_valid).alias("loaded_lines"),
                F.count_if(is_rejected).alias("rejected_lines"),
            )
        )
        valid_df = numbered_df.filter(is_valid).drop("reject_reason", "line_text")
        rejected_df = numbered_df.filter(is_rejected).select(
            *as_struct(_QUARANTINE_SCHEMA).names
        )
        # In the common case all files are new, so lines need no join against existing data.
        started_files_df = semi_join(
            self._begun.read().select("file_path"), _file_keys(files_df)
        )
        if not started_files_df.isEmpty():
            started_files_df = scratch.keep(started_files_df)
            files_df = scratch.keep(anti_join(files_df, _file_keys(self.files.read())))
            pending_files_df = _file_keys(files_df)
            retry_files_df = semi_join(started_files_df, pending_files_df)
            valid_df = _exclude_loaded_lines(
                semi_join(valid_df, pending_files_df), self.table, retry_files_df
            )
            rejected_df = _exclude_loaded_lines(
                semi_join(rejected_df, pending_files_df),
                self.quarantine,
                retry_files_df,
            )
        if files_df.isEmpty():
            return

        self._begun.append(
            files_df.select("file_path", F.lit(self._target).alias("target"))
        )
        self.table.append(valid_df)
        self.quarantine.append(rebalance_small_output(rejected_df))
        self.files.append(files_df)


def ingest_evolving_json(
    table: Table,
    lines_df: DataFrame,
    run_no: int,
    initial_schema: Schema = DATED_RECORD_SCHEMA,
) -> list[str]:
    """Load JSON lines with schema evolution, adding a STRING column per new string-valued key.

    Existing rows are not rewritten and read as null in new columns. Values that don't fit the
    column type load as null, and lines that aren't JSON objects go to `<table>_quarantine`.
    Rerunning with the same `run_no` is idempotent. Returns the names of the added columns.
    """
    staging.prepare_for_append(table, initial_schema)
    quarantine = staging.prepare_for_append(
        table.sibling("quarantine"), _QUARANTINE_SCHEMA
    )
    members = F.col("members")
    with ScratchSpace(table.spark) as scratch:
        rejected_text = F.when(members.isNull(), F.col("line_text")).alias("line_text")
        parsed_df = records.parse_json_objects(lines_df).select(
            "file_path", "line_no", rejected_text, members
        )
        parsed_df = scratch.keep(parsed_df)
        new_columns = _find_new_string_keys(parsed_df, table)
        if new_columns:
            table.add_columns(
                ", ".join(f"{quoted(name)} STRING" for name in new_columns)
            )

        output_columns = [
            records.json_value(
                json_lines.get_member(members, F.lit(c.name)), c.dataType
            ).alias(c.name)
            for c in table.read().schema
        ]
        rejected_df = parsed_df.filter(members.isNull()).withColumn(
            "reject_reason", F.lit("bad_json")
        )
        append_once(
            table, parsed_df.filter(members.isNotNull()).select(*output_columns), run_no
        )
        append_once(
            quarantine, rebalance_small_output(rejected_df.drop("members")), run_no
        )
    return new_columns


def _file_keys(files_df: DataFrame) -> DataFrame:
    return disable_broadcast(files_df.select("file_path"))


def _exclude_loaded_lines(
    lines_df: DataFrame, target: Table, retry_files_df: DataFrame
) -> DataFrame:
    target.sync_partitions()
    existing_df = semi_join(target.read(), _file_keys(retry_files_df))
    return anti_join(
        lines_df, disable_broadcast(existing_df.select("file_path", "line_no"))
    )


def _find_new_string_keys(parsed_df: DataFrame, table: Table) -> list[str]:
    columns = [name.lower() for name in table.describe().columns]
    key_name = F.col("name")
    keys_df = parsed_df.select(
        F.inline(json_lines.member_types(F.col("members"), other_than=columns))
    )
    new_keys_df = keys_df.filter(
        (F.col("kind") == "string") & key_name.rlike(_COLUMN_NAME_PATTERN)
    )
    return sorted(row.name for row in new_keys_df.select(key_name).distinct().collect())
