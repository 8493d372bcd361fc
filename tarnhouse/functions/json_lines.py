"""Strict JSON Lines parsing (RFC 8259): one object per line, with arbitrary keys.

Parsing JSON as a map of strings loses the distinction between 7 and "7", and Spark ignores any
content after the first value on a line. Both are solved by prefixing every string with a marker
before parsing: marked values were strings, and an unmarked sentinel object appended to the line is
parsed as the second value only if the line contained exactly one value.
"""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions import large_json
from tarnhouse.workers import ship_package

_STRING_MARKER = "s"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_END_KEY = "end"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Shorter lines cannot reach any of the size limits of Spark's JSON reader.
_LARGE_LINE_BYTES = 1000

# JSON type by the first character of the parsed value. Anything else is a number.
_JSON_TYPES_BY_PREFIX = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def with_members(lines: DataFrame, line: Column, output_column: str) -> DataFrame:
    """Add a map of each line's top-level members, or null unless the line is a single JSON object.

    Use this module's accessors to read it. Only long lines Spark rejects fall back to `large_json`.
    """
    ship_package(lines.sparkSession)
    members = F.col(output_column)
    fallback_line = F.when(
        members.isNull() & (F.octet_length(line) >= _LARGE_LINE_BYTES), line
    )
    fallback_members = F.arrow_udf(_parse_large, "map<string,string>")(
        F.try_validate_utf8(fallback_line)
    )
    parsed_df = lines.withColumn(output_column, _parse_object(line))
    return parsed_df.withColumn(output_column, F.coalesce(members, fallback_members))


def _parse_large(lines: pa.Array) -> pa.Array:
    def encode_token(token: str) -> str | None:
        if token.startswith('"'):
            return _STRING_MARKER + large_json.unescape_string(token)
        return None if token == "null" else token

    def parse_entries(line: str | None) -> list[tuple] | None:
        members = None if line is None else large_json.parse_top_level_members(line)
        return (
            None
            if members is None
            else [(_STRING_MARKER + k, encode_token(v)) for k, v in members.items()]
        )

    return pa.array(
        map(parse_entries, lines.to_pylist()), pa.map_(pa.string(), pa.string())
    )


def _parse_object(line: Column) -> Column:
    marked = F.regexp_replace(
        F.try_validate_utf8(line), _STRING, f'"{_STRING_MARKER}$1'
    )
    wrapped = F.concat(F.lit("["), marked, F.lit(f',{{"{_END_KEY}":null}}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def extract_single_object(values: Column) -> Column:
        return F.when(
            F.map_keys(F.get(values, 1)) == F.lit([_END_KEY]), F.get(values, 0)
        )

    # Bind the result to a lambda variable so it is parsed once despite being referenced twice.
    return F.get(F.transform(F.array(parsed), extract_single_object), 0)


def member_types(members: Column, other_than: Collection[str] = ()) -> Column:
    """Return an array of (name, kind) structs with each distinct unescaped key and its JSON type."""

    def describe_member(key: Column) -> Column:
        name = _strip_marker(key)
        return F.struct(
            name.alias("name"), json_type(get_member(members, name)).alias("kind")
        )

    excluded_keys = F.lit([_STRING_MARKER + name for name in other_than]).cast(
        "array<string>"
    )
    return F.transform(
        F.array_except(F.map_keys(members), excluded_keys), describe_member
    )


def get_member(members: Column, name: Column) -> Column:
    """Return the encoded value for key `name`, using the last occurrence of a duplicate key."""
    reverse_position = F.array_position(
        F.reverse(F.map_keys(members)), F.concat(F.lit(_STRING_MARKER), name)
    )
    return F.get(
        F.map_values(members), (F.size(members) - reverse_position).cast("int")
    )


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'array', 'object' or 'null' (also for missing values)."""
    type_expr = F.when(value.isNull(), "null")
    for prefix, type_name in _JSON_TYPES_BY_PREFIX.items():
        type_expr = type_expr.when(value.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def as_string(value: Column) -> Column:
    """Return the unescaped text of a JSON string, or null for any other type."""
    return F.when(value.startswith(_STRING_MARKER), _strip_marker(value))


def as_literal(value: Column, expected_type: str) -> Column:
    """Return the value's text if it has `expected_type` ('number' or 'boolean'), otherwise null."""
    return F.when(json_type(value) == expected_type, value)


def _strip_marker(text: Column) -> Column:
    return F.substr(text, F.lit(len(_STRING_MARKER) + 1))
