"""Tests for table replication across warehouses and for CSV and JSON exports."""

import csv
import itertools
import json
import shutil
from collections import Counter

import pytest

from tarnhouse import CheckFailed, Namespace, UnsafeWrite
from tarnhouse.jobs.replication import compare_tables, copy_table, export_table
from tarnhouse.sources.datasets import (
    DATED_RECORD_SCHEMA,
    NOTED_RECORD_SCHEMA,
    RECORD_SCHEMA,
)
from tests.support import timestamp_at, row_counts, get_table_path

ROWS = [(1, "a/b", "x"), (1, "a/b", "x"), (None, None, None), (2, "d", "")]


def test_copy_preserves_partitioning_and_is_independent_of_source(
    namespace, table, tmp_path
):
    table.create(DATED_RECORD_SCHEMA, ["dt"]).insert_values(ROWS)
    target = Namespace(
        table.spark, (tmp_path / "second").as_uri(), f"{namespace.name}_copy"
    )
    with pytest.raises(UnsafeWrite):
        copy_table(table, Namespace(table.spark, target.warehouse, namespace.name))
    copy_table(table, target)
    shutil.rmtree(get_table_path(table))
    assert row_counts(target.table(table.name)) == Counter(ROWS)
    assert target.table(table.name).describe().partition_by == ("dt",)


def test_compare_tables_counts_unmatched_rows_including_duplicates(table):
    table.create(DATED_RECORD_SCHEMA, ["dt"]).insert_values(ROWS)
    other = table.sibling("other").create(DATED_RECORD_SCHEMA, ["dt"])
    other.insert_values([ROWS[0], ROWS[2], (2, "d", None), (3, "new", "x")])
    assert set(row_counts(compare_tables(table, other))) == {
        ("a/b", 2, 1, 1, False),
        (None, 1, 1, 0, True),
        ("d", 1, 1, 2, False),
        ("new", 0, 1, 1, False),
    }


def test_export_round_trips_special_characters_in_spark_and_python(table, tmp_path):
    chars = [
        "",
        " ",
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "\u2028",
        "N",
        "📦",
    ]
    texts = [None, *{"".join(parts) for parts in itertools.product(chars, repeat=3)}]
    rows = [(None, text, text) for text in texts]
    table.create(NOTED_RECORD_SCHEMA).insert_values(rows)
    for exported_df in export_table(table, str(tmp_path / "out")).values():
        assert row_counts(exported_df) == Counter(rows)

    csv_notes, json_notes = [], []
    for path in (tmp_path / "out").rglob("part-*"):
        with path.open(encoding="utf-8", newline="") as file:
            if path.suffix == ".csv":
                csv_notes += [record["note"] for record in csv.DictReader(file)]
            else:
                json_notes += [json.loads(line)["note"] for line in file]
    assert Counter(json_notes) == Counter(texts)
    assert Counter(csv_notes) == Counter(text or "" for text in texts)


def test_export_overwrites_previous_export_but_not_unrelated_files(
    table, frame, tmp_path
):
    schema = f"{RECORD_SCHEMA}, landed_at TIMESTAMP_NTZ"
    for row in [(1, "old", timestamp_at(0)), (2, "new", timestamp_at(1e-9))]:
        exports = export_table(
            table.rebuild(frame([row], schema)), str(tmp_path / "out")
        )
    assert row_counts(exports["csv"]) == row_counts(exports["json"]) == Counter([row])

    (tmp_path / "theirs" / "csv").mkdir(parents=True)
    (tmp_path / "theirs" / "csv" / "keep.csv").touch()
    with pytest.raises(UnsafeWrite, match="not an earlier export"):
        export_table(table, str(tmp_path / "theirs"))
    assert (tmp_path / "theirs" / "csv" / "keep.csv").exists()


def test_export_fails_on_row_loss(table, tmp_path):
    # A null in a single-column table is written to CSV as an empty line.
    table.create("label STRING").insert_values([("a",), (None,)])
    with pytest.raises(CheckFailed, match="expected=2, actual=1"):
        export_table(table, str(tmp_path / "out"))
