"""Execution of load scripts written in plain SQL.

Running these scripts directly in Spark has two problems: a positional INSERT would misalign columns
because partition columns are moved last, and a table dropped and recreated at the same location
would keep its rows. Each statement is therefore dispatched to the equivalent `Table` method.
"""

import re
from collections.abc import Iterable

from tarnhouse import storage
from tarnhouse.catalog import Namespace, Table, staging
from tarnhouse.catalog.statements import (
    COMMENT,
    FLAGS,
    TABLE_NAME,
    STRING_LITERAL,
    without_comments,
)
from tarnhouse.errors import SchemaMismatch, TarnhouseError, UnsafeWrite
from tarnhouse.functions.names import named
from tarnhouse.schemas import create_dataframe


def run_script(namespace: Namespace, statements: str | Iterable[str]) -> None:
    """Run DROP TABLE, CREATE TABLE, INSERT and ALTER TABLE ADD COLUMN statements in order.

    `statements` may be a single semicolon-separated string. Target tables must be in `namespace`
    and use two- or three-part names. The first failure raises and aborts the script.
    """
    if isinstance(statements, str):
        statements = re.findall(
            rf"(?:{STRING_LITERAL}|{COMMENT}|`[^`]*`|[^;])++", statements, FLAGS
        )
    for statement in filter(None, map(without_comments, statements)):
        _run_statement(namespace, statement)


def _run_statement(namespace: Namespace, statement: str) -> None:
    for pattern, handler in _STATEMENT_HANDLERS.items():
        if match := re.fullmatch(pattern.replace(" ", r"\s+"), statement, FLAGS):
            if match[1].lower() != namespace.name:
                raise UnsafeWrite(f"{match[1]}.{match[2]} is outside {namespace.name}")
            table = namespace.table(match[2])
            staging.recover_staged_change(table)
            table.reopen()
            handler(namespace, table, match)
            return
    raise TarnhouseError(f"a load script can't run: {statement[:200]}")


def _drop_table(_: Namespace, table: Table, statement: re.Match) -> None:
    if not table.exists() and not _has_existence_clause(statement):
        raise TarnhouseError(f"there is no {table} to drop")
    table.drop()


def _create_table(_: Namespace, table: Table, statement: re.Match) -> None:
    if table.exists():
        if _has_existence_clause(statement):
            return
        raise UnsafeWrite(f"{table} already exists")
    if (statement["provider"] or table.provider).lower() != table.provider:
        raise TarnhouseError(
            f"the tables of {table.namespace} are stored as {table.provider}"
        )
    schema_ddl = statement["columns"]
    partition_by = _parse_column_names(statement["partition_by"])
    location = statement["location"] and storage.qualified_uri(
        table.spark, statement["location"]
    )
    old_definition = table.stored_definition()
    if old_definition and (old_definition.location or table.folder) == (
        location or table.folder
    ):
        table.rebuild(
            create_dataframe(table.spark, [], schema_ddl),
            schema_ddl,
            partition_by,
            location,
        )
    else:
        table.create(schema_ddl, partition_by, location)


def _insert(namespace: Namespace, table: Table, statement: re.Match) -> None:
    source_df = namespace.sql(statement["query"])
    target_df = table.read()
    schema = target_df.select(
        *map(named, _parse_column_names(statement["columns"]) or target_df.columns)
    ).schema
    if len(source_df.columns) != len(schema):
        raise SchemaMismatch(
            f"expected values for {schema.names}, actual {len(source_df.columns)}"
        )
    write = (
        table.append if statement[0].split()[1].upper() == "INTO" else table.overwrite
    )
    write(source_df.toDF(*schema.names).to(schema))


def _add_columns(_: Namespace, table: Table, statement: re.Match) -> None:
    table.add_columns(statement["several"] or statement["one"])


def _has_existence_clause(statement: re.Match) -> bool:
    return statement[0].split()[2].upper() == "IF"


def _parse_column_names(column_list: str | None) -> list[str]:
    return (
        [name.strip().strip("`") for name in column_list.split(",")]
        if column_list
        else []
    )


_COLUMN_LIST_PATTERN = r"\s*`?\w+`?(?:\s*,\s*`?\w+`?)*\s*"

# A space in these patterns matches one or more whitespace characters.
_STATEMENT_HANDLERS = {
    rf"DROP TABLE (?:IF EXISTS )?{TABLE_NAME}\s*": _drop_table,
    (
        rf"CREATE TABLE (?:IF NOT EXISTS )?{TABLE_NAME}\s*\((?P<columns>.*?)\)"
        rf"(?: USING (?P<provider>\w+))?(?: PARTITIONED BY\s*\((?P<partition_by>{_COLUMN_LIST_PATTERN})\))?"
        r"(?: LOCATION '(?P<location>[^']*)')?\s*"
    ): _create_table,
    (
        rf"INSERT (?:INTO|OVERWRITE) (?:TABLE )?{TABLE_NAME}\s*"
        rf"(?:\((?P<columns>{_COLUMN_LIST_PATTERN})\))?(?P<query>.*)"
    ): _insert,
    rf"ALTER TABLE {TABLE_NAME} ADD COLUMNS?\s*(?:\((?P<several>.*)\)\s*|(?P<one>.*))": _add_columns,
}
