"""Crash recovery tests that interrupt a job before each SQL write in turn, then rerun it."""

import shutil
import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tarnhouse import CheckFailed, Table, UnsafeWrite, storage
from tarnhouse.catalog import definitions, staging
from tarnhouse.catalog.exactly_once import append_once
from tarnhouse.jobs import table_loads
from tarnhouse.jobs.incremental import IncrementalLoad
from tarnhouse.jobs.ingest import Ingestion
from tarnhouse.jobs.publication import AuditedTable
from tarnhouse.operators import updates, upkeep
from tarnhouse.operators.versions import VersionedTable
from tarnhouse.sources.datasets import (
    DATED_RECORD_SCHEMA,
    NOTED_RECORD_SCHEMA,
    RECORD_SCHEMA,
    SCHEMAS,
)
from tests.support import (
    THREADS,
    SimulatedCrash,
    timestamp_at,
    row_counts,
    files_of,
    get_table_path,
    reopen_in_fresh_catalog,
    stopping,
)

ROWS = [(1, "d1", "a"), (1, "d1", "a"), (2, "d2", "b"), (3, None, "c")]


def crash_and_rerun_at_each_write(namespace, setup, job) -> list[Table]:
    """Crash and rerun `job` at each write statement, returning one table per crash point."""
    original_sql = SparkSession.sql
    thread_state = threading.local()

    def sql_or_crash(spark, statement, *args, **kwargs):
        if not statement.startswith(("DESCRIBE", "SHOW")):
            thread_state.statements += 1
            if thread_state.statements == thread_state.stop_at:
                raise SimulatedCrash
        return original_sql(spark, statement, *args, **kwargs)

    def run_step(step, table: Table, stop_at: int | None = None) -> int:
        thread_state.statements, thread_state.stop_at = 0, stop_at
        step(table)
        return thread_state.statements

    def crash_and_rerun(statement_no: int) -> Table:
        table = namespace.table(f"stop{statement_no}")
        run_step(setup, table)
        with pytest.raises(SimulatedCrash):
            run_step(job, table, stop_at=statement_no)
        run_step(job, table)
        assert table.siblings("_") == []
        return table

    with mock.patch.object(SparkSession, "sql", sql_or_crash), ThreadPoolExecutor(
        THREADS
    ) as pool:
        run_step(setup, namespace.table("unstopped"))
        num_statements = run_step(job, namespace.table("unstopped"))
        assert num_statements > 2
        return list(pool.map(crash_and_rerun, range(1, num_statements + 1)))


@pytest.fixture(params=["inherited location", "explicit location"])
def load(request):
    def create_and_load(table: Table, partition_by=("dt",)) -> None:
        location = table.folder if request.param == "explicit location" else None
        table.create(DATED_RECORD_SCHEMA, partition_by, location).insert_values(ROWS)

    return create_and_load


def test_schema_evolution(namespace, frame):
    old_df = frame([(1, "a")], RECORD_SCHEMA)
    new_df = frame([(2, "b", "n")], NOTED_RECORD_SCHEMA)

    def job(table):
        table_loads.schema_evolution(namespace, old_df, new_df, table.name)

    for table in crash_and_rerun_at_each_write(namespace, job, job):
        assert row_counts(table) == Counter([(1, "a", None), (2, "b", "n")])


def test_merge(namespace, frame, load):
    change_rows = [
        (1, 1, "update", "d3", "moved", timestamp_at(1)),
        (2, 3, "delete", None, None, timestamp_at(2)),
    ]
    changes_df = frame(change_rows, SCHEMAS["row_changes"])
    for table in crash_and_rerun_at_each_write(
        namespace, load, lambda t: updates.merge_changes(t, changes_df)
    ):
        assert row_counts(table) == Counter([(1, "d3", "moved"), (2, "d2", "b")])
        assert len(files_of(table)) == len(table.partitions()) == 2


def test_compaction(namespace, load):
    def load_twice(table):
        load(table)
        table.insert_values(ROWS)

    for table in crash_and_rerun_at_each_write(namespace, load_twice, upkeep.compact):
        assert row_counts(table) == Counter(ROWS * 2)
        assert len(files_of(table)) == 3


def test_migration(namespace, load):
    columns = {"id": F.col("id") + 10, "kind": F.concat("label", F.lit("/ :"))}
    job = partial(upkeep.migrate, columns=columns, partition_by=["kind"])
    for table in crash_and_rerun_at_each_write(namespace, load, job):
        assert row_counts(table) == Counter(
            (id + 10, f"{label}/ :") for id, _, label in ROWS
        )
        assert {name[:5] for name in files_of(table)} == {"kind="}


def test_append_with_row_count_check(namespace, frame, load):
    def job(table):
        staging.recover_staged_change(table)
        if table.read().count() == len(ROWS):
            table_loads.append_expecting(
                table, frame(ROWS, DATED_RECORD_SCHEMA), 2 * len(ROWS)
            )

    for table in crash_and_rerun_at_each_write(namespace, load, job):
        assert row_counts(table) == Counter(ROWS * 2)


def test_incremental_load(namespace, frame):
    rows = [
        (1, "d1", "a", 1, timestamp_at(1)),
        *[(2, "d1", "b", 2, timestamp_at(2))] * 2,
        (3, "", "c", 2, timestamp_at(3)),
    ]
    source_df = frame(rows, SCHEMAS["dated_rows"])
    first_load, second_load = (
        lambda t, cutoff=cutoff: IncrementalLoad(t).run(source_df, cutoff)
        for cutoff in (timestamp_at(2), None)
    )
    for table in crash_and_rerun_at_each_write(namespace, first_load, second_load):
        assert row_counts(table) == Counter(
            [(1, "d1", "a", 1), (2, "d1", "b", 2), (2, "d1", "b", 2)]
        )
        assert row_counts(table.sibling("set_aside")) == Counter([(3, "", "c", 2)])


def test_ingestion(namespace, frame):
    rows = [
        ("a.json", 1, '{"id":1}', timestamp_at(0)),
        ("a.json", 2, "", timestamp_at(0)),
    ]
    lines_df = frame(rows, SCHEMAS["landed_lines"])
    expected = Counter([("a.json", 1, 1, None), ("a.json", 2, None, "bad_json")])

    def job(table, input_df=lines_df):
        Ingestion(table, "json", "id BIGINT").load_lines(input_df)

    for table in crash_and_rerun_at_each_write(
        namespace, lambda t: job(t, lines_df.limit(0)), job
    ):
        ingestion = Ingestion(table, "json")
        assert row_counts(ingestion.outcome()) == expected
        assert row_counts(ingestion.files) == Counter([("a.json", 1, 1)])


def test_publication(namespace, frame):
    source_df = frame([(1, 1), (2, 1), (3, 2)], "id BIGINT, batch_id BIGINT")
    manifests_df = frame([(1, 2), (2, 2)], "batch_id BIGINT, declared_rows BIGINT")

    def job(table, input_df=source_df):
        AuditedTable(table).offer(input_df, manifests_df)

    for table in crash_and_rerun_at_each_write(namespace, lambda t: None, job):
        assert row_counts(table.read().drop("release_no")) == Counter([(1, 1), (2, 1)])
        assert row_counts(AuditedTable(table).held) == Counter([(3, 2, 2, 1)])


def test_interrupted_commit_is_not_visible_in_later_versions(table, frame):
    versioned_table = VersionedTable(table, "id").ensure(RECORD_SCHEMA)
    versioned_table.commit("load", add=frame([(1, "a")], RECORD_SCHEMA))
    with stopping(Table, "append"):
        versioned_table.commit(
            "stopped",
            delete=frame([(1, "a")], RECORD_SCHEMA),
            add=frame([(2, "b")], RECORD_SCHEMA),
        )
    assert row_counts(versioned_table.read()) == Counter([(1, "a")])
    assert versioned_table.commit("next", add=frame([(3, "c")], RECORD_SCHEMA)) == 2
    assert row_counts(versioned_table.read()) == Counter([(1, "a"), (3, "c")])


def test_failed_check_leaves_table_unchanged_and_cleans_up_staging(table, frame, load):
    load(table)
    files_before = files_of(table)
    with pytest.raises(CheckFailed, match="expected=9, actual=8"):
        table_loads.append_expecting(table, frame(ROWS, DATED_RECORD_SCHEMA), 9)
    assert files_of(table) == files_before
    assert table.siblings("_") == []


def test_writes_are_blocked_until_interrupted_change_is_recovered(table, frame, load):
    load(table)
    with stopping(storage, "move_data_files"):
        updates.delete_keys(table, frame([(1,)], "id BIGINT"))
    with pytest.raises(UnsafeWrite, match="interrupted"):
        table.insert_values(ROWS)
    with stopping(staging, "_clear", after=True):
        upkeep.migrate(table, {"key": F.col("id")})
    with pytest.raises(UnsafeWrite, match="interrupted"):
        table.ensure(DATED_RECORD_SCHEMA)
    staging.recover_staged_change(table)
    assert row_counts(table) == Counter([(2,), (3,)])


def test_new_process_recovers_committed_changes_and_ignores_uncommitted(
    namespace, frame, load
):
    changes_df = frame(
        [(1, 1, "update", "d3", "moved", timestamp_at(1))], SCHEMAS["row_changes"]
    )
    delete = partial(updates.delete_keys, keys=frame([(2,)], "id BIGINT"))
    migrate = partial(
        upkeep.migrate, columns={"id": F.col("id"), "kind": F.col("label")}
    )
    expected_by_job = {
        partial(updates.merge_changes, changes=changes_df): [
            (1, "d3", "moved"),
            *ROWS[2:] * 2,
        ],
        delete: [row for row in ROWS * 2 if row[0] != 2],
        upkeep.compact: ROWS * 2,
        partial(migrate, partition_by=["kind"]): [
            (id, label) for id, _, label in ROWS * 2
        ],
    }
    original_save = definitions.save
    thread_state = threading.local()

    def save_or_crash(*args) -> None:
        thread_state.left -= 1
        if thread_state.left == 0:
            raise SimulatedCrash
        original_save(*args)

    def crash_and_rerun(case_no: int, job, stop_at: int) -> None:
        table, thread_state.left = namespace.table(f"case{case_no}"), -1
        load(table)
        table.insert_values(ROWS)
        thread_state.left = stop_at
        with pytest.raises(SimulatedCrash):
            job(table)
        reopened_table = reopen_in_fresh_catalog(table)
        if stop_at > 1:
            with pytest.raises(UnsafeWrite, match="interrupted"):
                reopened_table.reopen()
        staging.recover_staged_change(reopened_table)
        assert reopened_table.reopen()
        assert row_counts(reopened_table) == Counter(
            expected_by_job[job] if stop_at > 1 else ROWS * 2
        )
        job(reopened_table)
        assert row_counts(reopened_table) == Counter(expected_by_job[job])

    # Crash before the commit point, after clearing the old data, and after moving the files.
    cases = [(job, stop_at) for job in expected_by_job for stop_at in (1, 2, 3)]
    with mock.patch.object(definitions, "save", save_or_crash), ThreadPoolExecutor(
        THREADS
    ) as pool:
        list(pool.map(crash_and_rerun, range(len(cases)), *zip(*cases)))


def _simulate_partial_commit(table: Table) -> None:
    """Simulate a commit that left partition d2 unwritten and d3 unregistered in the catalog."""
    shutil.rmtree(get_table_path(table) / "dt=d2")
    table.spark.sql(
        f"ALTER TABLE {table} DROP PARTITION (dt = 'd2'), PARTITION (dt = 'd3')"
    )


def test_append_once_retry_completes_partial_commit(table, frame):
    rows = [
        (1, "d1", "a"),
        (1, "d1", "a"),
        (2, "d2", "b"),
        (2, "d2", "b"),
        (None, "d3", None),
    ]
    table.create(DATED_RECORD_SCHEMA, ["dt"], table.folder)
    append_once(table, frame(rows[:1], DATED_RECORD_SCHEMA), 1)
    append_once(table, frame(rows, DATED_RECORD_SCHEMA), 2)
    _simulate_partial_commit(table)
    append_once(table, frame(rows, DATED_RECORD_SCHEMA), 2)
    assert row_counts(table) == Counter([rows[0], *rows])
    with_metadata_df = table.read(bookkeeping=True)
    assert row_counts(with_metadata_df) == Counter(
        [(*rows[0], 1), *[(*row, 2) for row in rows]]
    )

    table.drop()
    append_once(
        table.ensure(DATED_RECORD_SCHEMA, ["dt"]), frame(rows, DATED_RECORD_SCHEMA), 2
    )
    assert table.read().count() == 1 + len(rows)


def test_recovery_completes_partially_committed_staged_append(table, frame):
    rows = [(1, "d1", "a"), (2, "d2", "b"), (3, "d3", "c")]
    table.create(DATED_RECORD_SCHEMA, ["dt"], table.folder).insert_values(rows[:1])
    with stopping(storage, "move_data_files"):
        table_loads.append_expecting(table, frame(rows, DATED_RECORD_SCHEMA), 4)
    (staging_table,) = table.siblings("_")
    (get_table_path(staging_table) / "dt=d2").rename(get_table_path(table) / "dt=d2")
    staging.recover_staged_change(table)
    assert row_counts(table) == Counter([rows[0], *rows])
