"""Run SQL against the latest completed write of each table, with columns in declared order.

Spark does the parsing. The regexes here only identify table names and the statement type.
"""

import re
from collections.abc import Callable, Mapping

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from tarnhouse.catalog.table import Table
from tarnhouse.errors import UnsafeWrite
from tarnhouse.functions.names import quoted
from tarnhouse.session import create_isolated_session

STRING_LITERAL = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
COMMENT = r"--[^\n]*|/\*(?!\+).*?\*/"
# A two- or three-part name, with capture groups for the namespace and the table.
TABLE_NAME = r"(?:`?spark_catalog`?\s*\.\s*)?`?([a-z]\w*)`?\s*\.\s*`?([a-z]\w*)`?"
FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII

_TABLE_REFERENCE = re.compile(
    rf"{STRING_LITERAL}|{COMMENT}|(?<![\w.`]){TABLE_NAME}|`[^`]*`", FLAGS
)
_IDENTIFIER_CLAUSE = re.compile(
    rf"{STRING_LITERAL}|{COMMENT}|\bIDENTIFIER\s*\(\s*(:\w+|'[^']*')\s*\)", FLAGS
)
_METADATA_KEYWORDS = ("DESC", "DESCRIBE", "EXPLAIN", "SHOW")
_QUERY_KEYWORDS = ("", "SELECT", "WITH", "FROM", "VALUES", "TABLE")


def run_query(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, object],
    resolve_table: Callable[[str, str], Table],
) -> DataFrame:
    """Run a read-only statement. `resolve_table` maps a namespace and table name to a Table."""
    statement = _inline_identifiers(without_comments(statement), parameters)
    view_names: dict[tuple[str, str], str] = {}
    reordered_dfs: dict[str, DataFrame] = {}
    for namespace, name in {
        _parse_table_name(match)
        for match in _TABLE_REFERENCE.finditer(statement)
        if match[1]
    }:
        table = resolve_table(namespace, name)
        if not spark.catalog.databaseExists(namespace) or not table.exists():
            continue
        # Reading also invalidates the session's cache for the table.
        table_df = table.read()
        if table_df.columns != spark.table(table.sql_name).columns:
            # Name the view after its table so `table.column` references still resolve.
            has_name_conflict = name in reordered_dfs or re.search(
                rf"\b{name}\s+AS\s*\(", statement, FLAGS
            )
            view_names[namespace, name] = (
                f"{namespace}__{name}" if has_name_conflict else name
            )
            reordered_dfs[view_names[namespace, name]] = table_df

    def rewrite_reference(match: re.Match) -> str:
        view_name = match[1] and view_names.get(_parse_table_name(match))
        return quoted(view_name) if view_name else match[0]

    session = (
        create_isolated_session(spark, views=reordered_dfs) if view_names else spark
    )
    return _run_read_only(
        session,
        _TABLE_REFERENCE.sub(rewrite_reference, statement),
        statement,
        parameters,
    )


def without_comments(statement: str) -> str:
    """Strip comments and the trailing semicolon from a statement, preserving hints."""
    stripped = re.sub(
        rf"({STRING_LITERAL}|`[^`]*`)|{COMMENT}",
        lambda m: m[1] or " ",
        statement,
        flags=FLAGS,
    )
    return stripped.strip().rstrip(";")


def _inline_identifiers(statement: str, parameters: Mapping[str, object]) -> str:
    """Inline each IDENTIFIER clause whose value is exactly a qualified table name."""

    def inline_identifier(match: re.Match) -> str:
        argument = match[1] or ""
        value = (
            parameters.get(argument[1:]) if argument.startswith(":") else argument[1:-1]
        )
        name_match = (
            re.fullmatch(TABLE_NAME, value, FLAGS) if isinstance(value, str) else None
        )
        return (
            f"{quoted(name_match[1])}.{quoted(name_match[2])}"
            if name_match
            else match[0]
        )

    return _IDENTIFIER_CLAUSE.sub(inline_identifier, statement)


def _parse_table_name(match: re.Match) -> tuple[str, str]:
    return match[1].lower(), match[2].lower()


def _run_read_only(
    spark: SparkSession,
    query: str,
    original_statement: str,
    parameters: Mapping[str, object],
) -> DataFrame:
    first_keyword = re.match(r"\w*", original_statement)[0].upper()
    if first_keyword in _METADATA_KEYWORDS:
        return spark.sql(original_statement, parameters)
    try:
        # Only queries parse inside parentheses, so this rejects DDL and DML.
        return spark.sql(f"({query})", parameters)
    except ParseException as error:
        if first_keyword in _QUERY_KEYWORDS:
            raise
        raise UnsafeWrite(
            f"{first_keyword} is not a query; changes go through run_script"
        ) from error
