"""Tests for SQL queries, SQL scripts, and restoring tables when a namespace is reopened."""

from collections import Counter

import pytest
from pyspark.errors import ParseException

from tarnhouse import SchemaMismatch, TarnhouseError, UnsafeWrite
from tarnhouse.jobs.scripts import run_script
from tarnhouse.sources.datasets import DATED_RECORD_SCHEMA, RECORD_SCHEMA
from tests.support import row_counts, files_of

ROW = (1, "2026-01-01", "a")


def test_long_lived_reader_sees_writes_through_every_identifier_form(
    namespace, table, frame
):
    reader = namespace.reader()

    def assert_visible_rows(*rows: tuple) -> None:
        for name in (str(table), f"spark_catalog.{table.sql_name}", "IDENTIFIER(:t)"):
            assert row_counts(
                reader.sql(f"SELECT * FROM {name};", t=str(table))
            ) == Counter(rows)

    table.create(RECORD_SCHEMA).insert_values([(1, "a")])
    assert_visible_rows((1, "a"))
    table.insert_values([(2, "b")])
    assert_visible_rows((1, "a"), (2, "b"))
    table.add_column("note", "STRING")
    assert_visible_rows((1, "a", None), (2, "b", None))
    table.rebuild(frame([ROW], DATED_RECORD_SCHEMA), partition_by=["dt"])
    assert_visible_rows(ROW)


def test_sql_keeps_column_order_with_aliases_and_preserves_literals(namespace, table):
    table.create(DATED_RECORD_SCHEMA, ["dt"]).insert_values([ROW])
    for statement in (
        f"SELECT r.* FROM {table} r JOIN {table} other USING (id) -- it's {table}",
        f"SELECT records.id, {table}.dt, label FROM {table}",
        f"WITH records AS (SELECT 5 AS id) SELECT * FROM {table} WHERE id NOT IN (TABLE records)",
    ):
        assert namespace.sql(statement).collect() == [ROW]
    assert (
        namespace.sql(f"SELECT '{table} --' FROM {table}").first()[0] == f"{table} --"
    )
    assert namespace.sql(f"SHOW PARTITIONS {table}").collect() == [("dt=2026-01-01",)]
    with pytest.raises(ParseException):
        namespace.sql(f"WITH x AS (TABLE {table}) INSERT INTO {table} TABLE x")
    assert row_counts(table) == Counter([ROW])


def test_script_inserts_in_declared_column_order_and_is_rerunnable(
    namespace, table, tmp_path
):
    script = f"""
        DROP TABLE IF EXISTS {table}; -- a comment; with a semicolon
        CREATE TABLE {table} (id BIGINT, dt STRING, price DECIMAL(5, 2))
        PARTITIONED BY (dt) LOCATION '{tmp_path}/elsewhere';
        INSERT INTO {table} VALUES (1, 'a;b', 2);
        ALTER TABLE {table} ADD COLUMNS (note STRING);
        insert into {table} (note, id) SELECT dt, id + 1 FROM {table}
    """
    for _ in range(2):
        run_script(namespace, script)
        assert row_counts(table) == Counter(
            [(1, "a;b", 2, None), (2, None, None, "a;b")]
        )


@pytest.mark.parametrize(
    ("statement", "error"),
    [
        ("INSERT INTO {table} VALUES (1)", SchemaMismatch),
        ("CREATE TABLE {table} (id INT)", UnsafeWrite),
        ("CREATE TABLE {table}_twin (id INT) LOCATION '{table.folder}'", UnsafeWrite),
        ("DROP TABLE other.records", UnsafeWrite),
        ("TRUNCATE TABLE {table}", TarnhouseError),
    ],
)
def test_failing_statement_aborts_script(namespace, table, statement, error):
    table.create(RECORD_SCHEMA).insert_values([(1, "a")])
    with pytest.raises(error):
        run_script(namespace, [statement.format(table=table), f"DROP TABLE {table}"])
    assert row_counts(table) == Counter([(1, "a")])


def test_open_restores_tables_without_rewriting_and_skips_dropped(
    namespace, table, tmp_path
):
    table.create(DATED_RECORD_SCHEMA, ["dt"], str(tmp_path / "far away")).insert_values(
        [ROW]
    )
    table.set_property("team", "billing")
    table.sibling("gone").rebuild(table.read()).drop()
    state_before = table.describe(), files_of(table)
    namespace.close()
    assert namespace.tables() == []
    assert namespace.open().open().tables() == [table]
    assert (table.describe(), files_of(table)) == state_before
    assert row_counts(table) == Counter([ROW])

    table.sibling("owning").create(RECORD_SCHEMA)
    with pytest.raises(UnsafeWrite, match="would go with them"):
        namespace.close()
