"""Incremental loading of rows that have landed since the last run."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tarnhouse.catalog import Table, staging
from tarnhouse.catalog.exactly_once import append_or_quarantine
from tarnhouse.catalog.partitions import has_valid_partition
from tarnhouse.catalog.table import IDENTITY_PROPERTY
from tarnhouse.errors import UnsafeWrite
from tarnhouse.functions.days import timestamp_ntz_literal
from tarnhouse.functions.names import named
from tarnhouse.plans.bags import missing_copies
from tarnhouse.plans.scratch import ScratchSpace
from tarnhouse.schemas import Schema, as_struct
from tarnhouse.sources.datasets import DATED_RECORD_SCHEMA

_PROGRESS_SCHEMA = "run_no INT, finished BOOLEAN, after TIMESTAMP_NTZ, through TIMESTAMP_NTZ, target STRING"


class Run(NamedTuple):
    """A run number and its landing time range. Both bounds are None until data has landed."""

    run_no: int
    after: datetime | None
    through: datetime | None


@dataclass(frozen=True)
class IncrementalLoad:
    """Appends each row of a growing feed to `table` exactly once, tagged with its `run_no`.

    The high-water mark is the latest landing time loaded, so late-arriving rows are picked up in
    any partition. `<table>_progress` tracks it with one row at the start of a run and one at the
    end. New feed rows must not have a landing time before the high-water mark, but may equal it:
    `<table>_boundary` records the rows already loaded at that exact timestamp.

    Spark cannot skip Parquet data using a TIMESTAMP_NTZ filter, so exclude old landing directories
    from a large feed. A run only needs the rows since the last completed run.
    """

    table: Table
    schema: Schema = DATED_RECORD_SCHEMA
    partition_by: Sequence[str] = ("dt",)
    time_column: str = "landed_at"

    def run(self, feed_df: DataFrame, cutoff: datetime | None = None) -> Run:
        """Load new rows that landed before `cutoff`. Safe to retry after an interruption."""
        with ScratchSpace(self.table.spark) as scratch:
            pending_run = self._next_run()
            new_df = self._landed_since(feed_df, pending_run.after, cutoff)
            if pending_run.after:
                observation = Observation()
                new_df = scratch.keep(new_df.observe(observation, self._latest))
                latest_time = observation.get["latest"]
            else:
                # The initial load may cover the full feed, which is cheaper to scan than to copy.
                latest_time = new_df.agg(self._latest).first().latest
            run = self._begin(pending_run, latest_time)
            self.write(new_df, run)
        self.finish(run)
        return run

    def begin(self, feed_df: DataFrame, cutoff: datetime | None = None) -> Run:
        """Determine and record the next run's time range. An unfinished run keeps its number."""
        pending_run = self._next_run()
        new_df = self._landed_since(feed_df, pending_run.after, cutoff)
        return self._begin(pending_run, new_df.agg(self._latest).first().latest)

    def write(self, feed_df: DataFrame, run: Run) -> None:
        """Append the run's rows, skipping those written by a previous attempt.

        Several steps need the edge cases: rows on either time bound or with invalid partition
        values. These are materialized in one scan, so only the append reads the remaining rows.
        """
        if run.through is None:
            return
        landing_time = named(self.time_column)
        run_df = self._landed_since(feed_df, run.after).filter(
            landing_time <= timestamp_ntz_literal(run.through)
        )
        boundary_table = self.table.sibling("boundary")
        staging.prepare_for_append(
            boundary_table, f"{as_struct(run_df.schema).toDDL()}, run_no INT"
        )
        at_lower_bound = (
            landing_time == timestamp_ntz_literal(run.after)
            if run.after
            else F.lit(False)
        )
        at_upper_bound = landing_time == timestamp_ntz_literal(run.through)
        is_valid_partition = has_valid_partition(
            run_df, self.table.describe().partition_by
        )
        is_edge_case = at_lower_bound | at_upper_bound | ~is_valid_partition
        with ScratchSpace(self.table.spark) as scratch:
            edge_cases_df = scratch.keep(run_df.filter(is_edge_case))
            if run.after:
                loaded_df = boundary_table.read().filter(
                    at_lower_bound & (F.col("run_no") < run.run_no)
                )
                new_boundary_df = missing_copies(
                    edge_cases_df.filter(at_lower_bound), loaded_df.drop("run_no")
                )
                edge_cases_df = scratch.keep(
                    edge_cases_df.filter(~at_lower_bound).unionByName(new_boundary_df)
                )
            if run.through == run.after and edge_cases_df.isEmpty():
                return
            upper_bound_df = edge_cases_df.filter(at_upper_bound).withColumn(
                "run_no", F.lit(run.run_no)
            )
            recorded_df = boundary_table.read().filter(F.col("run_no") == run.run_no)
            boundary_table.append(missing_copies(upper_bound_df, recorded_df))
            schema_columns = [named(name) for name in as_struct(self.schema).names]
            run_df = (
                run_df.filter(~is_edge_case)
                .unionByName(edge_cases_df)
                .select(schema_columns)
            )
            append_or_quarantine(
                self.table,
                run_df,
                run.run_no,
                "run_no",
                edge_cases_df.select(schema_columns),
            )

    def finish(self, run: Run) -> None:
        """Record that all of the run's rows have been written."""
        self._record(run, finished=True)

    @property
    def _progress(self) -> Table:
        return self.table.sibling("progress")

    @property
    def _target(self) -> str | None:
        return self.table.describe().properties.get(IDENTITY_PROPERTY)

    @property
    def _latest(self) -> Column:
        return F.max(named(self.time_column)).alias("latest")

    def _next_run(self) -> Run:
        """Return the pending run. `through` is the upper bound of an interrupted attempt, if any."""
        schema_ddl = f"{as_struct(self.schema).toDDL()}, run_no INT"
        staging.prepare_for_append(self.table, schema_ddl, self.partition_by)
        progress_df = staging.prepare_for_append(
            self._progress, _PROGRESS_SCHEMA
        ).read()
        last_run = progress_df.orderBy(
            "run_no", "finished", "through", ascending=False
        ).first()
        if last_run is None:
            return Run(1, None, None)
        if last_run.target not in (None, self._target):
            raise UnsafeWrite(
                f"{self._progress} belongs to an earlier {self.table}, which was dropped or "
                "rebuilt; to load it all again, truncate the table's side tables"
            )
        if last_run.finished:
            return Run(last_run.run_no + 1, last_run.through, None)
        return Run(last_run.run_no, last_run.after, last_run.through)

    def _begin(self, pending_run: Run, latest_time: datetime | None) -> Run:
        run_no, after, attempted_through = pending_run
        through = latest_time or after
        if attempted_through and (through is None or through < attempted_through):
            raise UnsafeWrite(
                f"run {run_no} must be offered its rows up to {attempted_through} again"
            )
        run = Run(run_no, after, through)
        self._record(run, finished=False)
        return run

    def _record(self, run: Run, finished: bool) -> None:
        self._progress.insert_values(
            [(run.run_no, finished, run.after, run.through, self._target)]
        )

    def _landed_since(
        self, feed_df: DataFrame, after: datetime | None, cutoff: datetime | None = None
    ) -> DataFrame:
        column_names = dict.fromkeys([*as_struct(self.schema).names, self.time_column])
        df = feed_df.select(*map(named, column_names))
        if cutoff:
            df = df.filter(named(self.time_column) < timestamp_ntz_literal(cutoff))
        return (
            df.filter(named(self.time_column) >= timestamp_ntz_literal(after))
            if after
            else df
        )
