"""Helpers for comparing results and simulating job crashes."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tarnhouse import Table
from tarnhouse.plans.scratch import ScratchSpace

# Small Spark jobs spend most of their time waiting, so tests run independent jobs concurrently.
THREADS = 6


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing `except Exception` cleanup handlers."""


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2026-01-01 00:00."""
    return datetime(2026, 1, 1) + timedelta(hours=hours)


def row_counts(source: DataFrame | Table) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    df = source.read() if isinstance(source, Table) else source
    return Counter(tuple(row) for row in df.collect())


def get_table_path(table: Table) -> Path:
    return Path(table.describe().location.removeprefix("file:"))


def files_of(table: Table) -> set[str]:
    """Return the relative paths of the table's data files, including any not in the catalog."""
    table_path = get_table_path(table)
    return {str(path.relative_to(table_path)) for path in table_path.rglob("part-*")}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once an action has run on `df`."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture executed plans of DataFrames materialized, appended or checked with `isEmpty`."""
    plans = []

    def spy_on(owner: type, method: str):
        original = getattr(owner, method)

        def capture_plan(*args, **kwargs):
            df = args[-1]
            df.collect()
            plans.append(get_physical_plan(df))
            return original(*args, **kwargs)

        return mock.patch.object(owner, method, capture_plan)

    df_cls = type(spark.range(0))
    with spy_on(ScratchSpace, "keep"), spy_on(Table, "append"), spy_on(
        df_cls, "isEmpty"
    ):
        yield plans


def reopen_in_fresh_catalog(table: Table) -> Table:
    """Simulate a new process by reopening the table in an empty namespace at the same location."""
    name = f"fresh_{uuid4().hex}"
    table.spark.sql(
        f"CREATE SCHEMA {name} LOCATION :folder", {"folder": table.namespace_location}
    )
    return replace(table, namespace=name)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping(
    owner: object, function: str, call_no: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject and expect a `SimulatedCrash` before or after call `call_no` to `owner.function`."""
    original, call_count = getattr(owner, function), 0

    def crash_on_call(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count != call_no:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash

    with mock.patch.object(owner, function, crash_on_call), pytest.raises(
        SimulatedCrash
    ):
        yield


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the result of `sql` in DuckDB on the same input tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        relation = conn.sql(sql)
        columns = relation.columns
        expected = relation.fetchall()
    assert result_df.columns == columns

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def approx_if_float(value: object) -> object:
        return (
            pytest.approx(value, rel=1e-9, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    actual = sorted(map(tuple, result_df.collect()), key=sort_key)
    assert actual == [
        tuple(map(approx_if_float, row)) for row in sorted(expected, key=sort_key)
    ]
