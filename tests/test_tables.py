"""Tests for creating, writing and reading catalog tables."""

import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from unittest import mock
from uuid import uuid4

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarnhouse import Namespace, SchemaMismatch, UnsafeWrite
from tarnhouse.catalog.partitions import HIVE_DEFAULT_PARTITION
from tarnhouse.jobs import table_loads
from tarnhouse.jobs.scripts import run_script
from tarnhouse.operators import reads, updates, upkeep
from tarnhouse.sources.datasets import DATED_RECORD_SCHEMA, RECORD_SCHEMA
from tests.support import (
    THREADS,
    row_counts,
    files_of,
    get_table_path,
    get_physical_plan,
    temporary_settings,
)

ROWS = [(1, "2026-01-01", "a"), (2, "2026-01-01", "b"), (3, "2026-01-02", "c")]
EDGE_CASE_VALUES = [
    None,
    " ",
    " 1",
    "01",
    "1",
    "null",
    "Null",
    "a/b",
    "a=b",
    "%41",
    "a+b",
]
EDGE_CASE_VALUES += ["é📦", "'", ".."]
EDGE_CASE_ROWS = [(row_id, value, "x") for row_id, value in enumerate(EDGE_CASE_VALUES)]
OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"


@pytest.fixture
def loaded(table):
    table.create(DATED_RECORD_SCHEMA, ["dt"]).insert_values(ROWS)
    return table


def test_insert_values_uses_declared_column_order_in_partitioned_table(loaded):
    assert loaded.read().dtypes == [
        ("id", "bigint"),
        ("dt", "string"),
        ("label", "string"),
    ]
    assert row_counts(loaded) == Counter(ROWS)
    assert loaded.partitions() == {("2026-01-01",), ("2026-01-02",)}


def test_append_resolves_columns_by_name_and_preserves_existing_files(loaded, frame):
    files_before = files_of(loaded)
    loaded.append(frame([("d", 4, "2026-01-01")], "LABEL STRING, id INT, dt STRING"))
    loaded.append(frame([(5,)], "id BIGINT"))
    assert row_counts(loaded) == Counter(
        [*ROWS, (4, "2026-01-01", "d"), (5, None, None)]
    )
    assert files_before < files_of(loaded)


@pytest.mark.parametrize(
    "offered",
    ["'7' AS id", "7.5D AS id", "7 AS label", "current_date AS dt", "7 AS other"],
)
def test_append_rejects_schema_mismatch_without_writing(spark, loaded, offered):
    with pytest.raises(SchemaMismatch):
        loaded.append(spark.sql(f"SELECT {offered}"))
    assert row_counts(loaded) == Counter(ROWS)


@pytest.mark.parametrize(
    "row",
    [
        (4, "d"),
        (4, "d", "l", "x"),
        ("4", "d", "l"),
        (4.5, "d", "l"),
        (True, "d", "l"),
        (4, 5, "l"),
    ]
    + [(2**63, "d", "l"), "abc"],
)
def test_insert_values_rejects_schema_mismatch_without_writing(loaded, row):
    with pytest.raises(SchemaMismatch):
        loaded.insert_values([(9, "2026-01-03", "fine"), row])
    assert row_counts(loaded) == Counter(ROWS)


def test_rejects_empty_partition_value_that_would_read_as_null(loaded):
    with pytest.raises(PySparkException, match="partition column dt can't hold"):
        loaded.insert_values([(4, "2026-01-03", "d"), (5, "", "e")])
    assert row_counts(loaded) == Counter(ROWS)


def test_supports_partition_values_that_are_invalid_directory_names(namespace, frame):
    values = [
        "x" * 300,
        "x" * 252,
        "x" * 253,
        "/" * 85,
        "📦" * 70,
        HIVE_DEFAULT_PARTITION,
        None,
    ]
    rows = [(row_id, value, "a") for row_id, value in enumerate(values)]
    table = table_loads.partitioned_load(namespace, frame(rows, DATED_RECORD_SCHEMA))
    table.insert_values(rows)
    assert len(upkeep.compact(table)) == len(table.partitions()) == len(values)
    assert row_counts(
        table.read_partitions([values[0], HIVE_DEFAULT_PARTITION])
    ) == Counter([rows[0], rows[5]] * 2)
    updates.delete_keys(table, frame([(0,)], "id BIGINT"))
    assert row_counts(namespace.sql(f"SELECT * FROM {table}")) == Counter(rows[1:] * 2)
    assert len(files_of(table)) == len(values) - 1


def test_concurrent_writes_do_not_modify_session_config(spark, namespace, loaded):
    def copy_twice(index: int) -> Counter:
        table = namespace.table(f"copy{index}").create(DATED_RECORD_SCHEMA, ["dt"])
        table.append(loaded.read())
        table.insert_values(ROWS)
        return row_counts(table)

    with mock.patch.object(spark.conf, "set") as mock_set, ThreadPoolExecutor(
        THREADS
    ) as pool:
        assert list(pool.map(copy_twice, range(12))) == [Counter(ROWS * 2)] * 12
    mock_set.assert_not_called()


def test_create_rejects_namespace_that_exists_under_another_root(namespace, tmp_path):
    with pytest.raises(UnsafeWrite, match="exists at"):
        Namespace(namespace.spark, str(tmp_path / "elsewhere"), namespace.name).create()


def test_supported_data_types_round_trip(table):
    schema = (
        "price DECIMAL(9, 2), share DOUBLE, ok BOOLEAN, raw BINARY, day DATE, at TIMESTAMP_NTZ, "
        "tags ARRAY<STRING>, sizes MAP<STRING, INT>, `odd.name` STRUCT<x: INT>"
    )
    row = [
        Decimal("1.50"),
        0.5,
        True,
        b"\x00",
        date(2026, 1, 2),
        datetime(2026, 3, 8, 2, 30),
    ]
    row += [["a", None], {"k": 1}, (7,)]
    table.create(schema, ["day"]).insert_values([row])
    assert [list(stored_row) for stored_row in table.read().collect()] == [row]


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_rebuild_replaces_all_data_regardless_of_overwrite_mode(
    spark, table, frame, mode
):
    with temporary_settings(spark, {OVERWRITE_MODE_KEY: mode}):
        table.rebuild(frame(ROWS, DATED_RECORD_SCHEMA), partition_by=["dt"])
        table.rebuild(frame(ROWS[:2], DATED_RECORD_SCHEMA), partition_by=["dt"])
        table.insert_values([(4, "2026-01-02", "d")])
    assert row_counts(table) == Counter([*ROWS[:2], (4, "2026-01-02", "d")])


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_overwrite_partitions_preserves_other_partitions(spark, loaded, frame, mode):
    unaffected_files = {
        name for name in files_of(loaded) if name.startswith("dt=2026-01-02")
    }
    replacement_rows = [(7, "2026-01-01", "new"), (8, None, "new")]
    with temporary_settings(spark, {OVERWRITE_MODE_KEY: mode}):
        loaded.overwrite_partitions(frame(replacement_rows, DATED_RECORD_SCHEMA))
    assert row_counts(loaded) == Counter([ROWS[2], *replacement_rows])
    assert unaffected_files < files_of(loaded)


def test_partition_operations_reject_unpartitioned_table(table, frame):
    table.create(DATED_RECORD_SCHEMA).insert_values(ROWS)
    with pytest.raises(UnsafeWrite, match="no partitions"):
        table.overwrite_partitions(frame(ROWS[:1], DATED_RECORD_SCHEMA))
    with pytest.raises(SchemaMismatch, match="isn't partitioned"):
        table.ensure(DATED_RECORD_SCHEMA, ["dt"])
    assert row_counts(table) == Counter(ROWS)


def test_rejected_rebuild_preserves_existing_data(loaded, frame):
    with pytest.raises(UnsafeWrite, match="from itself"):
        loaded.rebuild(loaded.read().filter("id > 1"))
    with pytest.raises(SchemaMismatch):
        loaded.rebuild(frame([("x",)], "id STRING"), DATED_RECORD_SCHEMA)
    with pytest.raises(SchemaMismatch):
        loaded.rebuild(frame(ROWS, DATED_RECORD_SCHEMA), partition_by=["day"])
    assert row_counts(loaded) == Counter(ROWS)


def test_create_rejects_non_empty_location(table, tmp_path):
    (tmp_path / "taken").mkdir()
    (tmp_path / "taken" / "file").touch()
    with pytest.raises(UnsafeWrite, match="not empty"):
        table.create(RECORD_SCHEMA, location=str(tmp_path / "taken"))
    assert not table.exists()


def test_attached_files_are_read_only(namespace, table, frame, tmp_path):
    df = frame([(1, "a")], RECORD_SCHEMA)
    df.write.parquet(str(tmp_path / "theirs"))
    table.attach(str(tmp_path / "theirs"))
    for write in (table.append, table.overwrite, table.rebuild):
        with pytest.raises(UnsafeWrite, match="read-only"):
            write(df)
    for statement in (
        f"INSERT OVERWRITE {table} VALUES (2, 'b')",
        f"DROP TABLE {table}",
    ):
        with pytest.raises(UnsafeWrite, match="not a query"):
            namespace.sql(statement)
    with pytest.raises(UnsafeWrite, match="read-only"):
        run_script(namespace, f"INSERT OVERWRITE {table} VALUES (2, 'b')")
    table.drop()
    assert row_counts(table.attach(str(tmp_path / "theirs"))) == Counter([(1, "a")])


def test_added_column_is_last_and_null_for_existing_rows(loaded):
    files_before = files_of(loaded)
    loaded.add_column("note", "STRING")
    assert files_of(loaded) == files_before
    for existing_column in ("NOTE", "Dt"):
        with pytest.raises(SchemaMismatch, match="already has"):
            loaded.add_column(existing_column, "INT")
    loaded.insert_values([(4, "2026-01-01", "d", "new")])
    assert row_counts(loaded) == Counter(
        [*[(*row, None) for row in ROWS], (4, "2026-01-01", "d", "new")]
    )


def test_recovery_restores_exact_partition_values(table, frame):
    table.rebuild(frame(EDGE_CASE_ROWS, DATED_RECORD_SCHEMA), partition_by=["dt"])
    files_before = files_of(table)
    table.drop()
    table.ensure(DATED_RECORD_SCHEMA, ["dt"])
    assert row_counts(table) == Counter(EDGE_CASE_ROWS)
    assert table.partitions() == {(value,) for value in EDGE_CASE_VALUES}
    assert files_of(table) == files_before


def test_recovery_preserves_columns_and_partitioning(table, frame):
    table.rebuild(frame(ROWS, DATED_RECORD_SCHEMA), partition_by=["dt"]).drop()
    with pytest.raises(SchemaMismatch, match=r"partitioned by \['dt'\]"):
        table.recover(DATED_RECORD_SCHEMA)
    assert row_counts(table.recover("id BIGINT, dt STRING", ["dt"])) == Counter(ROWS)


@pytest.mark.parametrize("explicit", [False, True])
def test_drop_partitions_removes_catalog_entries_and_files(table, explicit):
    table.create(
        DATED_RECORD_SCHEMA, ["dt"], table.folder if explicit else None
    ).insert_values(EDGE_CASE_ROWS)
    table.drop_partitions({(value,) for value in EDGE_CASE_VALUES if value != "1"})
    assert table.partitions() == {("1",)}
    assert [name.partition("/")[0] for name in files_of(table)] == ["dt=1"]


def test_read_partitions_matches_composite_partition_keys(table):
    rows = [(1, "a", 1), (2, "a", 2), (3, None, 1), (4, None, 2)]
    table.create("id INT, region STRING, hour INT", ["region", "hour"]).insert_values(
        rows
    )
    assert row_counts(table.read_partitions([("a", "1"), (None, "2")])) == Counter(
        [rows[0], rows[3]]
    )
    with pytest.raises(ValueError, match="one value for each"):
        table.read_partitions(["a"])


def test_read_partitions_prunes_other_partitions(loaded):
    # Corrupt this file so the read fails unless its partition is pruned.
    next(get_table_path(loaded).glob("dt=2026-01-02/part-*")).write_bytes(
        b"not parquet"
    )
    assert row_counts(loaded.read_partitions(["2026-01-01", "absent"])) == Counter(
        ROWS[:2]
    )
    assert row_counts(loaded.read_partitions([])) == Counter()


def test_lookups_use_predicate_pushdown_and_counts_read_no_columns(loaded, frame):
    assert "PushedFilters: [In(id, [1,3])]" in get_physical_plan(
        reads.lookup(loaded, "id", [1, 3])
    )
    assert "EqualTo(id,3)" in get_physical_plan(reads.lookup(loaded, "id", [3]))
    assert "ReadSchema: struct<>" in get_physical_plan(reads.partition_counts(loaded))
    keys_df = frame([(3,), (3,), (None,), (9,)], "id BIGINT")
    assert row_counts(reads.lookup(loaded, "id", keys_df)) == Counter(ROWS[2:])


def test_append_writes_one_file_for_small_partition_and_splits_skewed_partition(
    spark, table
):
    partition_col = F.when(F.col("id") % 100 > 0, "hot").otherwise("cold").alias("dt")
    df = spark.range(40_000, numPartitions=8).select("id", partition_col)
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        table.create(DATED_RECORD_SCHEMA, ["dt"]).append(df)
    file_counts = Counter(name.partition("/")[0] for name in files_of(table))
    assert file_counts["dt=cold"] == 1
    assert file_counts["dt=hot"] > 2


def test_task_output_from_killed_job_is_not_committed(loaded):
    table_path = get_table_path(loaded)
    stale_task_dir = (
        table_path
        / "_temporary"
        / "0"
        / "task_202601010000_0001_m_000000"
        / "dt=2026-01-02"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        next(table_path.glob("dt=2026-01-02/part-*")),
        stale_task_dir / "part-killed.parquet",
    )
    loaded.insert_values([(4, "2026-01-02", "d")])
    assert row_counts(loaded) == Counter([*ROWS, (4, "2026-01-02", "d")])


def test_writes_are_visible_to_another_session_and_duckdb(namespace, loaded):
    reader = namespace.reader().table(loaded.name)
    assert row_counts(reader) == Counter(ROWS)
    loaded.insert_values(ROWS)
    assert row_counts(reader) == Counter(ROWS * 2)
    relation = duckdb.read_parquet(
        f"{get_table_path(loaded)}/*/*.parquet", hive_partitioning=True
    )
    assert Counter(relation.select("id, dt::VARCHAR, label").fetchall()) == Counter(
        ROWS * 2
    )


def test_table_listing_excludes_temporary_views(spark, namespace, loaded):
    sibling_table = loaded.sibling("side").create(RECORD_SCHEMA)
    spark.range(1).createTempView("records_view")
    try:
        assert namespace.tables() == [loaded, sibling_table]
        assert loaded.siblings("") == [sibling_table]
    finally:
        spark.catalog.dropTempView("records_view")


def test_parameterized_sql_resolves_identifiers_and_prevents_injection(
    namespace, loaded
):
    statement = "SELECT id FROM IDENTIFIER(:t) WHERE label = :label"
    for table_ref in (loaded, str(loaded), f"spark_catalog.{loaded}", loaded.read()):
        assert row_counts(namespace.sql(statement, t=table_ref, label="a")) == Counter(
            [(1,)]
        )
    # Synthetic SQL injection payloads.
    for payload in ("a' OR '1'='1", "\\' OR true --", ":t", "${spark.app.name}"):
        assert (
            row_counts(namespace.sql(statement, t=loaded, label=payload)) == Counter()
        )
        assert namespace.sql("SELECT :value", value=payload).first()[0] == payload


@pytest.mark.parametrize(
    "name", ["", "a.b", "../x", "a b", "a`; DROP TABLE t", "_hidden"]
)
def test_rejects_table_names_unsafe_for_sql_or_paths(namespace, name):
    with pytest.raises(ValueError, match="must be a letter"):
        namespace.table(name)


def test_supports_orc_under_root_path_with_special_characters(spark, frame, tmp_path):
    namespace = Namespace(
        spark, f"{tmp_path}/o'dd %41 root/", f"N{uuid4().hex}", "orc"
    ).create()
    table = (
        namespace.create()
        .table("demo")
        .rebuild(frame(ROWS, DATED_RECORD_SCHEMA), partition_by=["dt"])
    )
    assert row_counts(table) == Counter(ROWS)
    assert {row.folder for row in namespace.inventory().collect()} == {"demo"}
    assert len(list((tmp_path / "o'dd %41 root").rglob("part-*.orc"))) == 2
    with pytest.raises(UnsafeWrite, match="from itself"):
        table.rebuild(table.read())


_RECORD = st.tuples(st.none() | st.integers(0, 3), st.sampled_from(EDGE_CASE_VALUES))
_RECORDS = st.lists(_RECORD, max_size=3)
_STEPS = st.tuples(
    st.sampled_from(["append", "widen", "rebuild", "reload", "recover"]), _RECORDS
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(steps=st.lists(_STEPS, min_size=3, max_size=6))
def test_operation_sequences_match_in_memory_model(table, frame, steps):
    schema = "id BIGINT, dt STRING"
    table.rebuild(frame([], schema), partition_by=["dt"])
    added_columns, expected_rows = [], []
    for action, records in steps:
        if action == "widen":
            added_columns.append(f"extra_{len(added_columns)}")
            table.add_column(added_columns[-1], "STRING")
        elif action == "recover":
            declared_schema = table.read().schema
            table.drop()
            table.recover(declared_schema, ["dt"])
        elif action == "rebuild":
            added_columns, expected_rows = [], []
        rows = [
            {"id": id, "dt": dt, **{name: name for name in added_columns}}
            for id, dt in records
        ]
        values = [tuple(row.values()) for row in rows]
        if action == "rebuild":
            table.rebuild(frame(values, schema), partition_by=["dt"])
        elif action == "reload":
            table.overwrite_partitions(frame(values, table.read().schema))
            expected_rows = [
                row
                for row in expected_rows
                if row["dt"] not in {dt for _, dt in records}
            ]
        else:
            table.insert_values(values)
        expected_rows += rows
    columns = ["id", "dt", *added_columns]
    assert row_counts(table) == Counter(
        tuple(map(row.get, columns)) for row in expected_rows
    )
