"""Tests for the CLI, run against the sample datasets."""

import subprocess
import sys
from pathlib import Path

import pytest

from tarnhouse.cli import main
from tarnhouse.session import object_store_settings
from tarnhouse.sources.datasets import DATED_RECORD_SCHEMA, dataset_path, read_dataset


@pytest.fixture
def run(namespace, data_dir):
    """Return a CLI runner that expands `@name` to the path of that sample dataset."""

    def run_command(command: str, *extra_args: str) -> int:
        args = [
            dataset_path(data_dir, arg[1:]) if arg.startswith("@") else arg
            for arg in command.split()
        ]
        namespace_args = [
            "--warehouse",
            namespace.warehouse,
            "--namespace",
            namespace.name,
        ]
        return main([*args, *extra_args, *namespace_args], namespace.spark)

    return run_command


def test_loads_report_success_and_failure(run, namespace, capsys):
    assert run("round-trip --source @plain_rows") == 0
    assert run("schema-evolution --source @plain_rows --later-source @noted_rows") == 0
    row_count = namespace.table("demo").read().count()
    assert run(f"load-and-verify --source @plain_rows --expected-rows {row_count}") == 0
    assert run("load-and-verify --source @plain_rows --expected-rows 3") == 1
    assert f"expected=3, actual={row_count}" in capsys.readouterr().err


def test_table_lifecycle_end_to_end(run, namespace, tmp_path):
    table = namespace.table("partitioned_demo")
    table_arg = "--table partitioned_demo"
    assert run("partitioned-load --source @row_changes") == 0
    assert run(f"merge {table_arg} --source @row_changes") == 0
    assert not table.sibling("unusable").read().isEmpty()
    assert run(f"repair {table_arg} --source @label_tree") == 0
    assert run(f"erase {table_arg} --source @noted_rows") == 0
    assert run(f"expire {table_arg} --today 2026-03-05 --keep-days 30") == 0
    assert run(f"compact {table_arg}") == 0
    row_count = table.read().count()

    table.drop()
    assert run(f"recover {table_arg}") == 1
    assert (
        run(f"recover {table_arg} --partition-by dt --schema", DATED_RECORD_SCHEMA) == 0
    )
    assert run(f"export {table_arg} --folder {tmp_path}/export") == 0
    assert (
        run(
            f"copy {table_arg} --to-warehouse {tmp_path}/b --to-namespace {namespace.name}_b"
        )
        == 0
    )
    count_command = (
        f"sql --param t={namespace.name}_b.{table.name} --output {tmp_path}/count"
    )
    assert run(count_command, "SELECT count(*) AS n FROM IDENTIFIER(:t)") == 0
    assert table.spark.read.parquet(f"{tmp_path}/count").first().n == row_count > 0


def test_sql_attaches_tables_missing_from_catalog(run, namespace, capsys):
    table = namespace.table("feed")
    table.create(DATED_RECORD_SCHEMA, ["dt"], table.folder).insert_values(
        [(1, "01", "a")]
    )
    table.add_column("note", "STRING")
    table.insert_values([(2, "01", "b", "new"), (3, "1", "c", "other day")])
    table.drop()
    statement = f"SELECT concat(count(*), ':', max(note)) FROM {table} WHERE dt = :day"
    assert run("sql --attach feed --param day=01", statement) == 0
    assert "2:new|" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "load-new-rows --source @dated_rows --cutoff 2026-01-03",
        "validate --source @dated_rows",
        "publish --source @dated_rows --manifests @deliveries",
        "ingest-landed --format csv --landing {folder}/csv",
        "stream merge --inbox {folder}/parquet",
    ],
)
def test_feed_commands_populate_target_table(run, table, data_dir, tmp_path, command):
    changes_df = read_dataset(table.spark, data_dir, "row_changes")
    changes_df.write.parquet(f"{tmp_path}/parquet")
    changes_df.select("id", "dt").write.csv(f"{tmp_path}/csv", header=True)
    assert run(command.format(folder=tmp_path), "--table", table.name) == 0
    assert not table.read().isEmpty()


def run_cli_subprocess(*args: str) -> subprocess.CompletedProcess:
    return subprocess.run(
        [sys.executable, "-m", "tarnhouse", *args, "--master", "local[2]"],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )


def test_failed_check_exits_with_status_1(data_dir):
    result = run_cli_subprocess(
        "query", "check_daily_volume", "--strict", "--data", data_dir
    )
    assert result.returncode == 1
    assert "query: check of daily volume failed" in result.stderr


def test_new_process_resolves_table_by_name(namespace, table):
    table.create(DATED_RECORD_SCHEMA, ["dt"]).insert_values([(1, "01", "a")])
    table.add_column("note", "STRING")
    namespace_args = "--warehouse", namespace.warehouse, "--namespace", namespace.name
    result = run_cli_subprocess("sql", f"SELECT * FROM {table}", *namespace_args)
    output_lines = result.stdout.replace(" ", "").splitlines()
    assert output_lines[1:4:2] == ["|id|dt|label|note|", "|1|01|a|NULL|"]


def test_object_store_settings_derive_from_endpoint_and_omit_credentials():
    assert object_store_settings("http://store.example:9000") == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }
