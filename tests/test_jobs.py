"""Tests that load jobs write the expected rows and fail their checks on bad data."""

import random
from collections import Counter
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tarnhouse import CheckFailed, Namespace, Table, UnsafeWrite
from tarnhouse.jobs import daily_summary, table_loads
from tarnhouse.jobs.incremental import IncrementalLoad
from tarnhouse.jobs.ingest import ingest_files
from tarnhouse.jobs.publication import AuditedTable
from tarnhouse.jobs.validation import validate_and_load
from tarnhouse.operators.reads import partition_counts
from tarnhouse.sources.datasets import (
    DATED_RECORD_SCHEMA,
    NOTED_RECORD_SCHEMA,
    RECORD_SCHEMA,
    SCHEMAS,
)
from tests.support import timestamp_at, row_counts, files_of, stopping

PLAIN_ROWS = [(1, "hello"), (2, "cold"), (3, "lake")]
DATED_ROWS = [(1, "2026-01-01", "a"), (2, "2026-01-01", "b"), (3, "2026-01-02", "c")]
FEED_SCHEMA = SCHEMAS["dated_rows"]


def inject_write_fault(method: str, corrupt):
    """Patch a `Table` write method to write `corrupt(df)` instead of `df`."""
    original = getattr(Table, method)
    return mock.patch.object(
        Table, method, lambda table, df: original(table, corrupt(df))
    )


def test_round_trip_is_idempotent(namespace, frame):
    for _ in range(2):
        table = table_loads.round_trip(
            namespace, frame(PLAIN_ROWS, RECORD_SCHEMA), expected_rows=3
        )
    assert row_counts(table) == Counter(PLAIN_ROWS)
    with pytest.raises(CheckFailed, match="expected=4, actual=3"):
        table_loads.round_trip(
            namespace, frame(PLAIN_ROWS, RECORD_SCHEMA), expected_rows=4
        )


def test_partitioned_load_quarantines_invalid_partition_values(namespace, frame):
    table = table_loads.partitioned_load(
        namespace, frame([*DATED_ROWS, (4, "", "d")], DATED_RECORD_SCHEMA)
    )
    assert row_counts(partition_counts(table)) == Counter(
        [("2026-01-01", 2), ("2026-01-02", 1)]
    )
    assert row_counts(table.sibling("set_aside")) == Counter([(4, "", "d")])


def test_partitioned_load_detects_swapped_columns_despite_matching_total(
    namespace, frame
):
    with (
        inject_write_fault("overwrite", lambda df: df.toDF("id", "label", "dt")),
        pytest.raises(CheckFailed, match="expected=2, actual=None, status='missing'"),
    ):
        table_loads.partitioned_load(namespace, frame(DATED_ROWS, DATED_RECORD_SCHEMA))


def test_schema_evolution_leaves_old_notes_null_and_detects_corrupted_notes(
    namespace, frame
):
    old_df = frame([(1, "before"), (2, "before")], RECORD_SCHEMA)
    new_df = frame([(3, "after", "evolved")], NOTED_RECORD_SCHEMA)
    actual = (
        table_loads.schema_evolution(namespace, old_df, new_df)
        .read()
        .orderBy("id")
        .collect()
    )
    assert actual == [(1, "before", None), (2, "before", None), (3, "after", "evolved")]
    with (
        inject_write_fault("append", lambda df: df.withColumn("note", F.upper("note"))),
        pytest.raises(CheckFailed, match="has_note=True, expected=1, actual=1"),
    ):
        table_loads.schema_evolution(namespace, old_df, new_df)


def test_schema_evolution_detects_non_null_notes_in_existing_rows(namespace, frame):
    def add_with_default(table, _):
        table.spark.sql(f"ALTER TABLE {table} ADD COLUMN note STRING DEFAULT ''")

    with mock.patch.object(Table, "add_columns", add_with_default), pytest.raises(
        CheckFailed
    ):
        table_loads.schema_evolution(
            namespace, frame(PLAIN_ROWS, RECORD_SCHEMA), frame([], NOTED_RECORD_SCHEMA)
        )


def test_reader_verifies_row_count_only_after_successful_load(namespace, frame):
    df = frame(PLAIN_ROWS, RECORD_SCHEMA)
    with mock.patch.object(Namespace, "reader") as reader:
        with pytest.raises(CheckFailed, match="'writer', expected=2, actual=3"):
            table_loads.load_and_verify(namespace, df, 2)
        reader.assert_not_called()
    with stopping(Namespace, "reader"):
        table_loads.load_and_verify(namespace, df, 3)
    report = table_loads.load_and_verify(namespace, df, 3)
    assert row_counts(report) == Counter(
        [("writer", 3, 3, True), ("reader", 3, 3, True)]
    )


def test_reader_counts_rows_independently_of_writer(namespace, frame):
    original = Namespace.reader

    def reader_after_extra_insert(self):
        self.table("demo").insert_values(PLAIN_ROWS[:1])
        return original(self)

    with (
        mock.patch.object(Namespace, "reader", reader_after_extra_insert),
        pytest.raises(CheckFailed, match="'reader', expected=3, actual=4"),
    ):
        table_loads.load_and_verify(namespace, frame(PLAIN_ROWS, RECORD_SCHEMA), 3)


def test_reload_partitions_detects_missing_rows(table, frame):
    table.create(DATED_RECORD_SCHEMA, ["dt"])
    with (
        inject_write_fault("overwrite_partitions", lambda df: df.filter("id > 1")),
        pytest.raises(CheckFailed, match="expected=2, actual=1"),
    ):
        table_loads.reload_partitions(table, frame(DATED_ROWS, DATED_RECORD_SCHEMA))


def test_ingest_fails_on_type_mismatch_and_preserves_existing_table(
    table, frame, tmp_path
):
    valid_path = str(tmp_path / "good")
    invalid_path = str(tmp_path / "bad")
    frame([("a", 1, True)], "label STRING, id INT, undeclared BOOLEAN").write.parquet(
        valid_path
    )
    frame([("one",)], "id STRING").write.parquet(invalid_path)
    ingest_files(table, {"good": valid_path})
    with pytest.raises(Py4JJavaError, match="PARQUET_COLUMN_DATA_TYPE_MISMATCH"):
        ingest_files(table, {"good": valid_path, "bad": invalid_path})
    assert row_counts(table) == Counter([(1, None, "a", None, "good")])


def test_incremental_watermark_survives_catalog_loss_and_cutoff_ahead_of_data(
    namespace, table, frame
):
    rows = [(i, "d", "x", None, timestamp_at(i)) for i in range(3)]
    IncrementalLoad(table).run(frame(rows[:1], FEED_SCHEMA), cutoff=timestamp_at(100))

    new_namespace = Namespace(
        namespace.spark, namespace.warehouse, f"{namespace.name}_new"
    ).create()
    reopened = Table(table.spark, new_namespace.name, namespace.location, table.name)
    assert IncrementalLoad(reopened).run(frame(rows, FEED_SCHEMA)) == (
        2,
        timestamp_at(0),
        timestamp_at(2),
    )
    assert row_counts(reopened.read().select("id", "run_no")) == Counter(
        [(0, 1), (1, 2), (2, 2)]
    )


def test_incremental_retry_can_extend_but_not_shrink_load_window(table, frame):
    feed_df = frame(
        [(i, "d", "x", None, timestamp_at(i)) for i in range(4)], FEED_SCHEMA
    )
    load = IncrementalLoad(table)
    load.write(feed_df, load.begin(feed_df, timestamp_at(2)))
    with pytest.raises(UnsafeWrite, match="must be offered"):
        load.run(feed_df, timestamp_at(1))
    load.run(feed_df)
    assert row_counts(table.read().select("id", "run_no")) == Counter(
        (i, 1) for i in range(4)
    )


def test_rows_at_watermark_are_loaded_exactly_once(table, frame):
    first_row = (1, "d", "x", None, timestamp_at(1))
    tied_row = (2, "d", "x", None, timestamp_at(1))
    load = IncrementalLoad(table)
    later_row = (3, "d", "x", None, timestamp_at(2))
    load.run(frame([first_row], FEED_SCHEMA))
    feed_df = frame([first_row, first_row, tied_row], FEED_SCHEMA)
    load.write(feed_df, load.begin(feed_df))
    for input_df in (
        feed_df,
        feed_df,
        feed_df.union(frame([tied_row, later_row], FEED_SCHEMA)),
    ):
        load.run(input_df)
    expected = [(1, 1), (1, 2), (2, 2), (2, 4), (3, 4)]
    assert row_counts(table.read().select("id", "run_no")) == Counter(expected)
    table.drop()
    with pytest.raises(UnsafeWrite, match="belongs to an earlier"):
        load.run(feed_df)


def test_incremental_load_avoids_rescanning_source_for_each_step(spark, table):
    rows = [(i, dt, "x", None, timestamp_at(i)) for i in range(9) for dt in ("d", "")]
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    feed_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 1).map(count_read), FEED_SCHEMA
    )
    load = IncrementalLoad(table)
    load.run(feed_df, timestamp_at(3))
    assert rows_read.value == 3 * len(rows)
    load.write(feed_df, load.begin(feed_df, timestamp_at(6)))
    assert rows_read.value == 6 * len(rows)
    load.run(feed_df, timestamp_at(6))
    assert rows_read.value == 7 * len(rows)


def test_incremental_load_preserves_nulls_duplicates_and_empty_dates_across_runs(
    table, frame
):
    records = [(None, None, None), (1, "", "x"), (1, "d", ""), (1, "d", "")]
    rows = [
        (*record, None, timestamp_at(hour)) for hour in range(4) for record in records
    ]
    null_timestamp_row = (2, "d", "x", None, None)
    load = IncrementalLoad(table)
    assert load.run(frame([], FEED_SCHEMA)) == (1, None, None)
    assert load.run(
        frame([*rows, null_timestamp_row], FEED_SCHEMA), timestamp_at(2)
    ) == (2, None, timestamp_at(1))
    feed_df = frame(
        [
            *rows,
            null_timestamp_row,
            *[(*record, None, timestamp_at(1)) for record in records],
        ],
        FEED_SCHEMA,
    )
    load.write(feed_df, load.begin(feed_df))
    assert load.run(feed_df) == (3, timestamp_at(1), timestamp_at(3))
    assert load.run(feed_df, timestamp_at(0)) == (4, timestamp_at(3), timestamp_at(3))
    assert load.run(frame([], FEED_SCHEMA)) == (5, timestamp_at(3), timestamp_at(3))

    expected = [(*record, run_no) for run_no in (2, 2, 3, 3, 3) for record in records]
    assert row_counts(table) == Counter(row for row in expected if row[1] != "")
    assert row_counts(table.sibling("set_aside")) == Counter(
        row for row in expected if row[1] == ""
    )
    boundary_rows = [
        (*record, *run)
        for run in ((timestamp_at(1), 2), (timestamp_at(3), 3))
        for record in records
    ]
    assert row_counts(table.sibling("boundary")) == Counter(boundary_rows)


def test_validation_routes_rows_to_target_or_quarantine_idempotently(table, frame):
    records = [(None, "junk"), (1, "2026-02-30"), (2, "2026-01-02"), (3, "2026-01-01")]
    feed_df = frame(
        [(id, dt, "x", None, timestamp_at(23.9)) for id, dt in records], FEED_SCHEMA
    )
    for _ in range(2):
        validate_and_load(table, feed_df)
    assert table.partitions() == {("2026-01-01",)}
    rejected_df = table.sibling("quarantine").read().select("id", "reject_reason")
    assert row_counts(rejected_df) == Counter(
        [(None, "missing_id"), (1, "bad_dt"), (2, "future_dt")]
    )


def test_held_batches_are_published_exactly_once_when_complete(table, frame):
    audited = AuditedTable(table)

    def submit(rows, manifests):
        audited.offer(
            frame(rows, "id BIGINT, batch_id BIGINT"),
            frame(manifests, "batch_id BIGINT, declared_rows BIGINT"),
        )

    for _ in range(2):
        submit([(1, 1), (1, 1), (2, 2), (3, 3), (4, None)], [(1, 2), (1, 2), (2, 2)])
    assert row_counts(table) == Counter([(1, 1, 1), (1, 1, 1)])
    assert row_counts(audited.held) == Counter(
        [(2, 2, 2, 1), (3, 3, None, 1), (4, None, None, 1)]
    )

    submit([(5, 2)], [(1, 2), (2, 2), (3, 1)])
    assert row_counts(table.read_partitions(["2"])) == Counter(
        [(2, 2, 2), (5, 2, 2), (3, 3, 2)]
    )
    assert row_counts(audited.held) == Counter([(4, None, None, 1)])


def test_every_row_is_published_or_held_across_random_submissions(table, frame):
    rng, audited, submitted_rows, declared_counts = (
        random.Random(5),
        AuditedTable(table),
        [],
        {},
    )
    expected = set()
    for _ in range(3):
        rows = [
            (len(submitted_rows) + i, rng.choice([None, *range(25)])) for i in range(30)
        ]
        batch_ids = rng.sample(range(25), 12)
        manifests = [
            (id, rng.randint(1, 3)) for id in batch_ids if id not in declared_counts
        ]
        for _ in range(rng.randint(1, 2)):
            audited.offer(
                frame(rows, "id BIGINT, batch_id BIGINT"),
                frame(manifests, "batch_id BIGINT, declared_rows BIGINT"),
            )
        submitted_rows += rows
        declared_counts |= dict(manifests)
        batch_sizes = Counter(batch_id for _, batch_id in submitted_rows)
        expected |= {
            row
            for row in submitted_rows
            if batch_sizes[row[1]] == declared_counts.get(row[1])
        }
        assert row_counts(table.read().drop("release_no")) == Counter(expected)
        assert row_counts(audited.held) == Counter(
            (*row, declared_counts.get(row[1]), batch_sizes[row[1]])
            for row in submitted_rows
            if row not in expected
        )


def test_summary_refresh_rewrites_only_affected_partitions(table, frame):
    existing_rows = [
        (1, "2026-01-01", "a"),
        (1, "2026-01-02", "a"),
        (1, "", "a"),
        (1, None, "a"),
    ]
    new_rows = [(1, "2026-01-01", "a"), (2, "", "a")]
    daily_summary.build_summary(table, frame(existing_rows, DATED_RECORD_SCHEMA))
    files_before = files_of(table)
    for _ in range(2):
        daily_summary.refresh_summary(
            table,
            frame(existing_rows + new_rows, DATED_RECORD_SCHEMA),
            frame(new_rows, DATED_RECORD_SCHEMA),
        )
    assert len(files_before & files_of(table)) == 2
    refreshed_df = (
        table.read().filter("refreshed").select("dt", "row_count", "distinct_ids")
    )
    assert row_counts(refreshed_df) == Counter([("2026-01-01", 2, 1), ("", 2, 2)])


def test_load_latest_keeps_entire_latest_row_and_quarantines_null_ids(table, frame):
    rows = [
        (0, "d", "old", 9, timestamp_at(0)),
        (0, None, None, 1, timestamp_at(1)),
        (0, "d", "tied", None, timestamp_at(1)),
    ]
    null_id_rows = [(None, "d", "x", 1, timestamp_at(0))] * 2
    table_loads.load_latest(table, frame(rows + null_id_rows, FEED_SCHEMA))
    assert row_counts(table) == Counter([(0, None, None, timestamp_at(1), 3)])
    assert row_counts(table.sibling("without_id")) == Counter(null_id_rows)
