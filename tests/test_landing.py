"""Tests for reading real files from a landing folder. The malformed lines are synthetic."""

import gzip
import json
import os
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tarnhouse import Table, UnsafeWrite
from tarnhouse.jobs import ingest
from tarnhouse.plans.scratch import ScratchSpace
from tarnhouse.sources import listing
from tarnhouse.sources.datasets import RECORD_SCHEMA, SCHEMAS
from tarnhouse.sources.landing import (
    finalize_line_numbers,
    add_provisional_line_numbers,
    read_lines,
)
from tests.support import (
    timestamp_at,
    row_counts,
    files_of,
    plans_run,
    stopping,
    temporary_settings,
)


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    folder = tmp_path / "landing zone"
    (folder / "sender=a+b").mkdir(parents=True)
    return folder


def count_discovered_files(spark) -> int:
    """Return the number of files discovered by Spark's file listing in this application."""
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def test_read_lines_returns_path_line_number_text_and_landing_time(spark, landing):
    (landing / "sender=a+b" / "100% é.csv").write_bytes(b"id\r\n\r\n a\rb \r\nlast")
    (landing / "other.tmp").write_text("unfinished")
    os.utime(landing / "sender=a+b" / "100% é.csv", (86400, 86400))
    assert row_counts(read_lines(spark, str(landing), ".csv")) == Counter(
        ("sender=a+b/100% é.csv", line_no, text, datetime(1970, 1, 2))
        for line_no, text in enumerate(["id", "", " a\rb ", "last"], 1)
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, landing):
    content = "".join(f"{line_no}\n" for line_no in range(1, 5001))
    (landing / "big.csv").write_text(content)
    (landing / "small.csv").write_text("1\n2\n")
    (landing / "packed.csv.gz").write_bytes(gzip.compress(content.encode()))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, str(landing))
    assert lines_df.count() == 10_002
    assert lines_df.filter("line_no != CAST(line_text AS BIGINT)").isEmpty()


def test_each_file_is_loaded_once_and_bad_lines_are_quarantined(table, landing):
    ingestion = ingest.Ingestion(table, "csv", RECORD_SCHEMA)
    (landing / "first.csv").write_text("id,label\n1,a\nx,b\n")
    ingestion.load_folder(str(landing))
    (landing / "second.csv").write_text("label,id\na,1\n")
    os.utime(landing / "second.csv", (86400, 86400))
    for _ in range(2):
        ingestion.load_folder(str(landing))
    ingestion.load_lines(read_lines(table.spark, str(landing)))
    assert row_counts(table) == Counter(
        [("first.csv", 2, 1, "a"), ("second.csv", 2, 1, "a")]
    )
    assert row_counts(ingestion.quarantine) == Counter(
        [("first.csv", 3, "x,b", "bad_id")]
    )
    assert row_counts(ingestion.files) == Counter(
        [("first.csv", 1, 1), ("second.csv", 1, 0)]
    )


def test_invalid_utf8_is_rejected_instead_of_replaced(table, landing):
    (landing / "f.json").write_bytes(
        b'{"label":"caf\xe9"}\r\n{"label":"caf\xc3\xa9"}\r\n'
    )
    ingestion = ingest.Ingestion(table, "json", RECORD_SCHEMA)
    ingestion.load_folder(str(landing))
    outcome_df = ingestion.outcome().select("label", "reject_reason")
    assert row_counts(outcome_df) == Counter([(None, "bad_json"), ("café", None)])


def test_retrying_interrupted_file_after_another_load_adds_no_duplicates(table, frame):
    first_df, second_df = (
        frame([(name, 1, '{"id":1}', timestamp_at(0))], SCHEMAS["landed_lines"])
        for name in ("first.json", "second.json")
    )
    ingestion = ingest.Ingestion(table, "json", "id BIGINT")
    with stopping(Table, "append", call_no=2, after=True):
        ingestion.load_lines(first_df)
    ingestion.load_lines(second_df)
    ingestion.load_lines(first_df)
    assert row_counts(table) == Counter([("first.json", 1, 1), ("second.json", 1, 1)])


def test_new_string_fields_become_columns_without_rewriting_files(table, frame):
    def run_ingestion(run_no: int, *texts: str) -> list[str]:
        lines = [
            (f"{run_no}.json", i, text, timestamp_at(0))
            for i, text in enumerate(texts, 1)
        ]
        return ingest.ingest_evolving_json(
            table, frame(lines, SCHEMAS["landed_lines"]), run_no
        )

    assert run_ingestion(1, '{"id":1,"channel":5,"Upper":"x"}', "{") == []
    files_before = files_of(table)
    assert run_ingestion(2, '{"id":"two","channel":"web"}') == ["channel"]
    assert run_ingestion(2, '{"id":"two","channel":"web"}') == []
    assert files_before < files_of(table)
    assert row_counts(table.read().select("id", "channel")) == Counter(
        [(1, None), (None, "web")]
    )
    assert row_counts(table.sibling("quarantine")) == Counter(
        [("1.json", 2, "{", "bad_json")]
    )
    assert (
        len(run_ingestion(3, json.dumps({f"key{i}": f"v{i}" for i in range(2001)})))
        == 2001
    )
    assert row_counts(table.read().select("key2000")) == Counter(
        [(None,), (None,), ("v2000",)]
    )


def test_header_only_file_is_recorded_and_long_file_is_fully_loaded(table, landing):
    (landing / "bare.csv").write_text("id,label\n")
    (landing / "long.csv").write_text(
        "id\n" + "".join(f"{i}\n" for i in range(2, 200_002))
    )
    ingestion = ingest.Ingestion(table, "csv", RECORD_SCHEMA)
    ingestion.load_folder(str(landing))
    assert row_counts(ingestion.files) == Counter(
        [("bare.csv", 0, 0), ("long.csv", 200_000, 0)]
    )
    assert table.read().filter("id = line_no").count() == 200_000
    table.drop()
    with pytest.raises(UnsafeWrite, match="belongs to an earlier"):
        ingestion.load_folder(str(landing))


def test_distributed_listing_and_read_match_spark_text_reader(spark, landing):
    split_bytes = listing._SPLIT_BYTES
    contents = {
        "sender=a+b/100% é.csv": b"\xef\xbb\xbfid\r\n\r\n a\rb \r\r\n\xe9\n\xef\xbb\xbflast",
        "_day=1/deep.csv/blank.csv": b"\n\n",
        "edges.csv": b"a" * (split_bytes - 1)
        + b"\n"
        + b"b" * (split_bytes - 1)
        + b"\r\nc\n",
        "long.csv": b"a\n" + b"b" * 2 * split_bytes + b"\n\nc",
        "mark.csv": b"\xef\xbb\xbf",
        "empty.csv": b"",
    }
    ignored = [
        "_a.csv",
        ".a.csv",
        "_work/a.csv",
        ".work/a.csv",
        "a._COPYING_/a.csv",
        "a.csv.tmp",
    ]
    for name, content in (contents | dict.fromkeys(ignored, b"unread")).items():
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_bytes(content)
    folder = listing.Folder.open(spark, str(landing))
    select_exprs = ["file_path", "line_no", "md5(line_text)", "landed_at"]
    with ScratchSpace(spark) as scratch:
        lines_df = finalize_line_numbers(
            scratch.keep(
                add_provisional_line_numbers(
                    folder.lines(folder.files(spark, ".csv", scratch))
                )
            )
        )
        actual = row_counts(lines_df.selectExpr(*select_exprs))
    assert actual == row_counts(
        read_lines(spark, str(landing), ".csv").selectExpr(*select_exprs)
    )
    assert actual.total() == 14


def test_spark_only_filesystem_is_loaded_in_batches(table, landing, monkeypatch):
    monkeypatch.setattr(listing.Folder, "open", lambda *_: None)
    monkeypatch.setattr("tarnhouse.sources.landing._PORTION_FILES", 2)
    for i in range(3):
        (landing / f"{i}.json").write_text(json.dumps({"id": i}))
    for _ in range(2):
        ingest.Ingestion(table, "json", "id BIGINT").load_folder(str(landing))
    assert row_counts(table) == Counter((f"{i}.json", 1, i) for i in range(3))


def test_many_json_files_load_without_collecting_file_list(table, landing):
    for i in range(1000):
        (landing / f"{i}.json").write_text(json.dumps({"id": i}))
    discovered_before = count_discovered_files(table.spark)
    ingest.Ingestion(table, "json", "id BIGINT").load_folder(str(landing))
    assert count_discovered_files(table.spark) - discovered_before < 1000
    assert row_counts(table) == Counter((f"{i}.json", 1, i) for i in range(1000))


def test_many_csv_files_use_per_file_headers_without_collecting_file_list(
    table, landing
):
    for i in range(1000):
        (landing / f"{i}.csv").write_text(
            f"id,label\n{i},a" if i % 2 else f"label,id\na,{i}"
        )
    discovered_before = count_discovered_files(table.spark)
    for _ in range(2):
        ingest.Ingestion(table, "csv", RECORD_SCHEMA).load_folder(str(landing))
    assert count_discovered_files(table.spark) - discovered_before < 1000
    assert row_counts(table) == Counter((f"{i}.csv", 2, i, "a") for i in range(1000))


@pytest.mark.parametrize(
    "file_format, content, first_no, reason",
    [("csv", "id\n1\nx\n", 2, "bad_id"), ("json", '{"id":1}\n{\n', 1, "bad_json")],
    ids=["csv", "json"],
)
def test_initial_and_resumed_loads_do_not_broadcast_file_list(
    table, landing, file_format, content, first_no, reason
):
    ingestion = ingest.Ingestion(table, file_format, "id BIGINT")
    file_names = [f"{name}.{file_format}" for name in ("stopped", "later")]
    with plans_run(table.spark) as plans:
        (landing / file_names[0]).write_text(content)
        with stopping(Table, "append", call_no=2, after=True):
            ingestion.load_folder(str(landing))
        (landing / file_names[1]).write_text(content)
        ingestion.load_folder(str(landing))
    assert any("Join" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)
    lines = [(first_no, 1, None), (first_no + 1, None, reason)]
    assert row_counts(ingestion.outcome()) == Counter(
        (name, *line) for name in file_names for line in lines
    )
    assert row_counts(ingestion.files) == Counter((name, 1, 1) for name in file_names)
