"""Strict CSV parsing (RFC 4180), with one record per line.

Spark's CSV reader tolerates unescaped quotes and assumes the same column order for every file.
Ingestion must instead reject such lines and resolve columns from each file's own header.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def parse_header(line: Column, declared_columns: Sequence[str]) -> Column:
    """Return the header's column names, or null unless all are unquoted, distinct and declared."""
    names = F.split(line, ",")
    known_names = F.array_intersect(names, F.lit(list(declared_columns)))
    return F.when(F.size(known_names) == F.size(names), names)


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null for an empty or malformed line."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)
    return F.when((line != "") & F.is_valid_utf8(line) & line.rlike(_RECORD), fields)


def get_field_value(fields: Column, header: Column, name: str) -> Column:
    """Return the unquoted value of column `name`, or null if it is empty or not in the header."""
    field = F.get(fields, (F.array_position(header, name) - 1).cast("int"))
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))
