"""Tests that streaming results are unaffected by out-of-order input and mid-batch failures."""

import random
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tarnhouse import UnsafeWrite, storage
from tarnhouse.plans import joins
from tarnhouse.queries import streams
from tarnhouse.sources.datasets import DATED_RECORD_SCHEMA, SCHEMAS, read_dataset
from tarnhouse.sources.inbox import Inbox
from tarnhouse.streaming import loads, monitors, runner
from tests.support import assert_matches_sql, row_counts, reopen_in_fresh_catalog

RECORD_COLUMNS = ["id", "dt", "label"]
NUM_BATCHES = 3

CASES = {
    "append": (
        lambda stream, table: loads.start_append(stream.select(RECORD_COLUMNS), table),
        ["dated_rows"],
        RECORD_COLUMNS,
        streams.STREAM_APPEND_SQL,
    ),
    "deduplication": (
        lambda stream, table: loads.start_deduplication(
            stream.select(RECORD_COLUMNS), table
        ),
        ["dated_rows"],
        RECORD_COLUMNS,
        streams.STREAM_DEDUP_SQL,
    ),
    "merge": (
        loads.start_merge,
        ["row_changes"],
        [*RECORD_COLUMNS, "change_id"],
        streams.STREAM_MERGE_CHANGES_SQL,
    ),
    "hourly changes": (
        monitors.start_hourly_changes,
        ["row_changes"],
        ["hour_start", "op", "change_count"],
        streams.STREAM_HOURLY_CHANGES_SQL,
    ),
    "batch completion": (
        monitors.start_batch_completion,
        ["dated_rows", "deliveries"],
        ["batch_id", "declared_rows", "landed_rows", "last_landed_at", "status"],
        streams.STREAM_BATCH_COMPLETION_SQL,
    ),
}
SIDE_OUTPUTS = {
    "append": ("set_aside", "id", "SELECT id FROM dated_rows WHERE dt = ''"),
    "merge": (
        "unusable",
        "change_id",
        "SELECT change_id FROM row_changes WHERE id IS NULL OR op !~ 'insert|update|delete'",
    ),
}


def start_and_fail(stream, table, write_portion, *args, **kwargs):
    """Like `start_stream`, but fail the micro-batch after the write and before the commit."""

    def write_and_fail(batch_df, batch_id):
        write_portion(batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    return runner.start_stream(stream, table, write_and_fail, *args, **kwargs)


@pytest.mark.parametrize("case", CASES)
def test_out_of_order_batches_with_replay(
    spark, table, frame, awkward_dir, tmp_path: Path, case
):
    start_query, datasets, columns, expected_sql = CASES[case]
    inboxes = {
        name: Inbox(spark, str(tmp_path / name), SCHEMAS[name]) for name in datasets
    }
    rows_by_dataset = {
        name: read_dataset(spark, awkward_dir, name).collect() for name in datasets
    }
    for rows in rows_by_dataset.values():
        random.Random(2).shuffle(rows)

    def run_to_completion() -> None:
        start_query(
            *[inbox.stream() for inbox in inboxes.values()], table
        ).awaitTermination()

    for batch_no in range(NUM_BATCHES):
        for name, inbox in inboxes.items():
            inbox.deliver(
                frame(rows_by_dataset[name][batch_no::NUM_BATCHES], inbox.schema)
            )
        if batch_no == 1:
            with (
                mock.patch.object(loads, "start_stream", start_and_fail),
                mock.patch.object(monitors, "start_stream", start_and_fail),
                pytest.raises(StreamingQueryException, match="stopped for the test"),
            ):
                run_to_completion()
        elif batch_no == 0 and case not in ("append", "deduplication"):
            # Simulate a process crash during publishing that also loses the catalog.
            with (
                mock.patch.object(
                    storage, "move_data_files", side_effect=OSError("died")
                ),
                pytest.raises(StreamingQueryException, match="died"),
            ):
                run_to_completion()
            table = reopen_in_fresh_catalog(table)
        else:
            run_to_completion()

    assert_matches_sql(table.read().select(columns), expected_sql, awkward_dir)
    if case in SIDE_OUTPUTS:
        suffix, column, side_sql = SIDE_OUTPUTS[case]
        assert_matches_sql(
            table.sibling(suffix).read().select(column), side_sql, awkward_dir
        )


def run_deduplication(inbox, table, df) -> int:
    """Deliver `df`, run the deduplication stream, and return the number of input rows scanned."""
    inbox.deliver(df)
    query = loads.start_deduplication(inbox.stream(), table)
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_deduplication_rescans_batch_only_to_check_existing_partitions(
    table, frame, tmp_path
):
    inbox = Inbox(table.spark, str(tmp_path / "inbox"), DATED_RECORD_SCHEMA)
    scan_counts = [
        run_deduplication(inbox, table, frame([(1, dt, "a")], DATED_RECORD_SCHEMA))
        for dt in ("2026-01-01", "2026-01-02", "2026-01-01")
    ]
    assert scan_counts == [1, 2, 3]


def test_deduplication_handles_invalid_dates_nulls_and_empty_batches(
    table, frame, tmp_path
):
    inbox = Inbox(table.spark, str(tmp_path / "inbox"), DATED_RECORD_SCHEMA)
    # The malformed dates are synthetic test data.
    dates = [
        None,
        "",
        "2026/01/01",
        "2026-02-30",
        "0000-01-01",
        "1582-10-10",
        "2026-01-01",
    ]
    rows = [(id, dt, label) for id in (None, 1) for dt in dates for label in (None, "")]
    with mock.patch.object(
        loads, "broadcast_if_small", wraps=joins.broadcast_if_small
    ) as broadcast_spy:
        for batch in ([], rows[::2] * 2, [], rows * 3):
            run_deduplication(inbox, table, frame(batch, DATED_RECORD_SCHEMA))
    assert row_counts(table.read().select(RECORD_COLUMNS)) == Counter(rows)
    assert broadcast_spy.call_args.args[1] == 3 * len(rows) * loads._KEY_BYTES


def test_streaming_appends_to_existing_table_are_visible(
    namespace, table, frame, tmp_path
):
    inbox = Inbox(
        table.spark, str(tmp_path / "inbox"), DATED_RECORD_SCHEMA, portion_bytes=1
    )
    reader = namespace.reader().table(table.name)
    rows = [(1, "d1", "a"), (1, "d1", "a"), (2, "d2", "b")]
    table.create(DATED_RECORD_SCHEMA, ["dt"]).insert_values(rows[:1])
    query = loads.start_append(inbox.stream(), table, every="100 milliseconds")
    try:
        for expected_count, row in enumerate(rows[1:], start=2):
            inbox.deliver(frame([row], DATED_RECORD_SCHEMA))
            query.processAllAvailable()
            assert row_counts(reader) == Counter(rows[:expected_count])
    finally:
        query.stop()
    table.drop()
    with pytest.raises(UnsafeWrite, match="belongs to an earlier"):
        loads.start_append(inbox.stream(), table)
