"""Tests for row-level updates, table maintenance and versioning."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tarnhouse.errors import UnknownVersion
from tarnhouse.operators import clustering, repairs, updates, upkeep
from tarnhouse.operators.versions import VersionedTable
from tarnhouse.queries.upkeep import cluster_table, compact_partitions
from tarnhouse.queries.workspace import DAY_TABLE_SQL
from tarnhouse.sources.datasets import DATED_RECORD_SCHEMA, RECORD_SCHEMA, SCHEMAS
from tests.support import assert_matches_sql, timestamp_at, row_counts, files_of

ROWS = [
    (1, "d1", "a"),
    (2, "d1", None),
    (1, "d2", "a"),
    (3, "d3", "c"),
    (None, None, None),
]


@pytest.fixture
def loaded(table):
    table.create(DATED_RECORD_SCHEMA, ["dt"]).insert_values(ROWS)
    return table


def get_partition_prefixes(files: set[str]) -> set[str]:
    return {name.partition("/")[0].removeprefix("dt=")[:2] for name in files}


def test_delete_keys_rewrites_only_matching_partitions(loaded, frame):
    files_before = files_of(loaded)
    keys_df = frame([(1,), (1,), (None,), (9,)], "id BIGINT")
    assert updates.delete_keys(loaded, keys_df) == {("d1",), ("d2",)}
    assert row_counts(loaded) == Counter(row for row in ROWS if row[0] != 1)
    assert get_partition_prefixes(files_before - files_of(loaded)) == {"d1", "d2"}
    assert get_partition_prefixes(files_of(loaded) - files_before) == {"d1"}
    assert updates.delete_keys(loaded, keys_df) == set()


def test_merge_returns_rejected_changes_and_is_idempotent(loaded, frame):
    change_log = [
        (1, 1, "update", "d3", "late in the log", timestamp_at(2)),
        (2, 1, "delete", None, None, timestamp_at(1)),
        (3, 1, "update", "", "unstorable", timestamp_at(3)),
        (4, None, "insert", "d1", "x", timestamp_at(0)),
        (5, 2, "UPDATE", "d1", "x", timestamp_at(0)),
    ]
    for _ in range(2):
        rejected_df = updates.merge_changes(
            loaded, frame(change_log, SCHEMAS["row_changes"])
        )
        assert row_counts(loaded) == Counter(
            [ROWS[1], *ROWS[3:], (1, "d3", "late in the log")]
        )
    expected_reasons = [(3, "bad_partition"), (4, "missing_id"), (5, "unknown_op")]
    assert row_counts(rejected_df.select("change_id", "reason")) == Counter(
        expected_reasons
    )


@pytest.mark.parametrize("partition_by", [[], ["dt"]])
def test_upsert_matches_keys_with_null_safe_equality(table, frame, partition_by):
    table.create(DATED_RECORD_SCHEMA, partition_by).insert_values(ROWS)
    source_rows = [(None, None, "filled"), (4, "d1", "added")]
    updates.upsert(table, frame(source_rows, DATED_RECORD_SCHEMA), ["id", "dt"])
    assert row_counts(table) == Counter([*ROWS[:4], *source_rows])


def test_insert_missing_is_idempotent(loaded, frame):
    files_before = files_of(loaded)
    source_df = frame(
        [(1, "d9", "known"), (4, "d1", "new"), (None, "d1", "no id")],
        DATED_RECORD_SCHEMA,
    )
    for _ in range(2):
        updates.insert_missing(loaded, source_df, ["id"])
    assert row_counts(loaded) == Counter([*ROWS, (4, "d1", "new")])
    assert files_before < files_of(loaded)


def test_backfill_rewrites_only_affected_partitions_and_reports_conflicts(
    loaded, frame
):
    loaded.add_column("note", "STRING")
    notes = [
        (1, "x"),
        (1, "y"),
        (3, ""),
        (3, ""),
        (3, None),
        (None, "z"),
        (9, "x"),
        (9, "y"),
    ]
    files_before = files_of(loaded)
    source_df = frame(notes, "id BIGINT, note STRING")
    assert row_counts(updates.fill_column(loaded, "note", source_df, "id")) == Counter(
        [(1, "x", "y")]
    )
    assert row_counts(loaded) == Counter(
        (*row, "" if row[0] == 3 else None) for row in ROWS
    )
    files_after = files_of(loaded)
    assert get_partition_prefixes(files_before - files_after) == {"d3"}
    updates.fill_column(loaded, "note", source_df, "id")
    assert files_of(loaded) == files_after


@pytest.mark.parametrize("files_per_step", [1, 100])
def test_compaction_skips_already_compact_partitions(
    loaded, monkeypatch, files_per_step
):
    monkeypatch.setattr(upkeep, "_FILES_PER_STEP", files_per_step)
    loaded.insert_values([ROWS[0], ROWS[4]])
    files_before = files_of(loaded)
    expected_counts = row_counts(loaded)
    assert upkeep.compact(loaded) == {("d1",), (None,)}
    assert row_counts(loaded) == expected_counts
    assert get_partition_prefixes(files_before & files_of(loaded)) == {"d2", "d3"}
    assert len(files_of(loaded)) == 4
    assert upkeep.compact(loaded) == set()


@pytest.mark.parametrize(
    ("partition_by", "explicit"), [(["dt"], False), ([], False), ([], True)]
)
def test_compaction_writes_files_near_target_size(spark, table, partition_by, explicit):
    table.create(DATED_RECORD_SCHEMA, partition_by, table.folder if explicit else None)
    df = spark.range(1500, numPartitions=1).withColumn("dt", F.lit("hot"))
    for batch_id in range(8):
        table.append(
            df.withColumn("label", F.md5(F.concat_ws("-", "id", F.lit(batch_id))))
        )
    expected_counts = row_counts(table)
    target_bytes = 160_000
    assert upkeep.compact(table, target_bytes)
    file_sizes = [file.bytes for file in upkeep.list_data_files(table).collect()]
    assert 2 < len(file_sizes) < 8
    assert all(target_bytes / 2 < size < target_bytes * 1.1 for size in file_sizes)
    assert row_counts(table) == expected_counts
    assert upkeep.compact(table, target_bytes) == set()


def test_compaction_query_reports_one_file_per_partition_and_unchanged_row_counts(
    spark, awkward_dir
):
    report_df = compact_partitions(spark, awkward_dir)
    assert {row.files_before for row in report_df.collect()} >= {3}
    counts_sql = "count(*) AS c, count(DISTINCT id) AS distinct_ids, 1 AS files_after"
    expected_sql = f"SELECT dt, {counts_sql} FROM {DAY_TABLE_SQL} GROUP BY dt"
    assert_matches_sql(report_df.drop("files_before"), expected_sql, awkward_dir)


def test_clustering_balances_files_and_enables_data_skipping_on_both_columns(
    spark, data_dir
):
    result_df = cluster_table(spark, data_dir)
    assert_matches_sql(result_df.drop("file_no"), "FROM dated_rows", data_dir)
    result_pdf = result_df.toPandas()
    rows_per_file = result_pdf.file_no.value_counts()
    assert sorted(rows_per_file.index) == list(range(1, len(rows_per_file) + 1))
    assert len(rows_per_file) >= 64
    assert rows_per_file.max() <= 3 * rows_per_file.mean()
    for column in ("id", "landed_at"):
        file_ranges = (
            result_pdf.groupby("file_no")[column].agg(["min", "max"]).dropna().values
        )
        avg_files_scanned = sum(
            result_pdf[column].dropna().between(low, high).mean()
            for low, high in file_ranges
        )
        assert avg_files_scanned / len(rows_per_file) <= 1 / 3


def test_clustering_splits_duplicate_rows_across_files(table):
    table.create(RECORD_SCHEMA).insert_values([(0, "hot")] * 400 + [(None, None)])
    clustering.cluster(table, ["label", "id"], least_files=4)
    assert len(files_of(table)) == 4
    assert row_counts(table) == Counter({(0, "hot"): 400, (None, None): 1})


def test_repair_moves_rows_reports_corrections_and_skips_unaffected_partitions(
    table, frame
):
    unaffected_rows = [
        (1, "2026-01-01", "Café"),
        (2, "2026/02/30", "ab"),
        (3, "2026-01/02", None),
    ]
    repairable_rows = [
        (4, " 2026/01/02", " CAFE\u0301"),
        (4, "20260102", "Café"),
        (5, None, "café"),
    ]
    table.create(DATED_RECORD_SCHEMA, ["dt"]).insert_values(
        unaffected_rows + repairable_rows
    )
    files_before = files_of(table)
    labels_df = frame([("Café",), ("AB",), ("Ab",)], "label STRING")
    for _ in range(2):
        assert set(row_counts(repairs.repair_values(table, labels_df))) == {
            ("dt", " 2026/01/02", "2026-01-02", 1),
            ("dt", "20260102", "2026-01-02", 1),
            ("label", " CAFE\u0301", "Café", 1),
            ("label", "café", "Café", 1),
        }
    assert row_counts(table) == Counter(
        [*unaffected_rows, *[(4, "2026-01-02", "Café")] * 2, (5, None, "Café")]
    )
    assert len(files_before & files_of(table)) == 3
    assert len(files_of(table)) == len(table.partitions()) == 5


def test_migration_preserves_table_properties_and_runs_only_once(loaded):
    loaded.set_property("team", "billing")
    assert upkeep.migrate(loaded, {"key": F.col("id")})
    assert not upkeep.migrate(loaded, {"key": F.col("id")})
    assert loaded.describe().properties["team"] == "billing"


def test_retention_keeps_cutoff_date_and_non_date_partitions(table):
    retained_values = [
        "2026-02-03",
        "2099-12-31",
        "2026-01-32",
        " 2026-01-01",
        "2026-1-1",
        None,
    ]
    partition_values = ["2026-02-02", "1970-01-01", *retained_values]
    table.create(DATED_RECORD_SCHEMA, ["dt"]).insert_values(
        [(1, dt, "x") for dt in partition_values]
    )
    files_before = files_of(table)
    assert upkeep.drop_expired_partitions(table, date(2026, 3, 5), 30) == {
        ("2026-02-02",),
        ("1970-01-01",),
    }
    assert table.partitions() == {(dt,) for dt in retained_values}
    assert (
        len(files_of(table))
        == len(files_before & files_of(table))
        == len(retained_values)
    )
    assert upkeep.drop_expired_partitions(table, date(2026, 3, 5), 30) == set()


def test_snapshots_are_unchanged_by_later_commits(table, frame):
    versioned_table = VersionedTable(table, "id").ensure(RECORD_SCHEMA)
    initial_rows = [(1, "a"), (1, "a"), (2, "b"), (None, "n")]
    versioned_table.commit("load", add=frame(initial_rows, RECORD_SCHEMA))
    versioned_table.commit(
        "erase", delete=frame([(1, None), (None, None)], RECORD_SCHEMA)
    )
    versioned_table.commit("return", add=frame([(1, "a")], RECORD_SCHEMA))
    versioned_table.commit(
        "correct",
        delete=frame([(2, "c")], RECORD_SCHEMA),
        add=frame([(2, "c")], RECORD_SCHEMA),
    )

    snapshots = [
        initial_rows,
        initial_rows[2:],
        initial_rows[1:],
        [(1, "a"), (2, "c"), (None, "n")],
    ]
    assert [
        row_counts(versioned_table.read(version)) for version in (1, 2, 3, None)
    ] == list(map(Counter, snapshots))
    assert set(row_counts(versioned_table.diff(1, 4))) == {
        (1, "a", 2, 1),
        (2, "b", 1, 0),
        (2, "c", 0, 1),
    }
    assert set(row_counts(versioned_table.diff(3, 2))) == {(1, "a", 1, 0)}
    for unknown_version in (0, 5):
        with pytest.raises(UnknownVersion):
            versioned_table.read(unknown_version)


def test_large_snapshot_is_read_and_aggregated_in_small_tasks(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tarnhouse.operators.versions._TASK_BYTES", 2**16)
    monkeypatch.setattr("tarnhouse.operators.versions._TASK_ROWS", 10_000)
    versioned_table = VersionedTable(table, "id").ensure(RECORD_SCHEMA)
    original_conf = spark.conf.getAll
    source_df = spark.range(200_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS id", "'a' AS label"
    )
    versioned_table.commit("load", add=source_df)
    snapshot_df = versioned_table.in_small_tasks().read()
    for df in (snapshot_df, snapshot_df.groupBy("id").count()):
        rows_per_task = [
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(rows_per_task) == 200_000
        assert max(rows_per_task) < 20_000
    assert spark.conf.getAll == original_conf


def test_random_commits_match_in_memory_model(table, frame):
    rng = random.Random(4)
    versioned_table = VersionedTable(table, "id").ensure(RECORD_SCHEMA)
    snapshots = [[]]

    def generate_rows(count: int) -> list[tuple]:
        return [
            (rng.choice([None, 1, 2, 3, 4]), rng.choice([None, "a"]))
            for _ in range(count)
        ]

    for _ in range(5):
        deleted_rows, added_rows = generate_rows(2), generate_rows(4)
        versioned_table.commit(
            "random",
            delete=frame(deleted_rows, RECORD_SCHEMA),
            add=frame(added_rows, RECORD_SCHEMA),
        )
        deleted_ids = {id for id, _ in deleted_rows} - {None}
        snapshots.append(
            [row for row in snapshots[-1] if row[0] not in deleted_ids] + added_rows
        )

    for old_version, new_version in [(1, 5), (2, 3), (4, 2), (3, 3)]:
        old_counts, new_counts = Counter(snapshots[old_version]), Counter(
            snapshots[new_version]
        )
        assert row_counts(versioned_table.read(old_version)) == old_counts
        assert row_counts(versioned_table.diff(old_version, new_version)) == Counter(
            (*row, old_counts[row], new_counts[row])
            for row in old_counts | new_counts
            if old_counts[row] != new_counts[row]
        )
