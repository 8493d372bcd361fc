"""Parsing landed lines into records of a declared schema.

Both parsers return `file_path`, `line_no`, the declared columns, `reject_reason` and `line_text`.
Valid rows have a null `reject_reason` and `line_text`; rejected rows have null in every declared
column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

from tarnhouse.functions import csv_lines, json_lines
from tarnhouse.functions.casts import strict_cast
from tarnhouse.functions.names import named
from tarnhouse.plans.joins import lookup_join, disable_broadcast
from tarnhouse.schemas import Schema, as_struct

# Sentinel `reject_reason` value that marks a valid header line.
HEADER = "header"


def parse_csv(
    lines: DataFrame, schema: Schema, *, with_headers: bool = False
) -> DataFrame:
    """Parse each line of the '.csv' files into a row, mapping fields by each file's header.

    Reject reasons are 'bad_header' for all lines of a file without a valid line 1, 'bad_shape' for
    a line that is empty, incorrectly quoted or has a different field count than the header, and
    'bad_<column>' for the first value that can't be cast to its type. Empty fields are null.
    Valid headers are dropped unless `with_headers` is set, which keeps them marked as HEADER.
    """
    target_schema = as_struct(schema)
    line = F.col("line_text")
    lines = lines.filter(F.col("file_path").endswith(".csv"))
    is_first_line = F.col("line_no") == 1
    header = F.col("_header")
    fields = F.col("_fields")
    headers = lines.filter(is_first_line).select(
        "file_path", csv_lines.parse_header(line, target_schema.names).alias("_header")
    )
    raw_columns = {
        _raw_column_name(name): csv_lines.get_field_value(fields, header, name)
        for name in target_schema.names
    }
    raw_df = (
        lookup_join(lines, disable_broadcast(headers), ["file_path"])
        .filter(~is_first_line | header.isNull() | with_headers)
        .withColumn("_fields", csv_lines.split_record(line))
        .withColumns(raw_columns)
    )

    values = {
        field.name: strict_cast(_raw_column(field.name), field.dataType)
        for field in target_schema
    }
    reason = F.when(header.isNull(), "bad_header").when(is_first_line, HEADER)
    reason = reason.when(
        fields.isNull() | (F.size(fields) != F.size(header)), "bad_shape"
    )
    for name, value in values.items():
        reason = reason.when(
            _raw_column(name).isNotNull() & value.isNull(), f"bad_{name}"
        )
    return _build_parse_result(raw_df, values, reason)


def parse_json(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse each line of the '.json' files into a row.

    Undeclared keys are ignored and missing keys are null. Reject reasons are 'bad_json' for a line
    that isn't exactly one object, and 'bad_type' if a declared key holds a value that doesn't match
    its column type, such as a quoted number.
    """
    target_schema = as_struct(schema)
    members = F.col("members")
    raw_df = parse_json_objects(lines).withColumns(
        {
            _raw_column_name(name): json_lines.get_member(members, F.lit(name))
            for name in target_schema.names
        }
    )
    values = {
        field.name: json_value(_raw_column(field.name), field.dataType)
        for field in target_schema
    }
    reason = F.when(members.isNull(), "bad_json")
    for name, value in values.items():
        reason = reason.when(_raw_column(name).isNotNull() & value.isNull(), "bad_type")
    return _build_parse_result(raw_df, values, reason)


def parse_json_objects(lines: DataFrame) -> DataFrame:
    """Return the '.json' file lines with their `members`, null unless the line is one object."""
    json_df = lines.filter(F.col("file_path").endswith(".json"))
    return json_lines.with_members(json_df, F.col("line_text"), "members")


def json_value(member: Column, data_type: DataType) -> Column:
    """Cast a JSON member to `data_type`, returning null on a type mismatch.

    Numbers and booleans must be unquoted; all other types must be quoted.
    """
    if isinstance(data_type, NumericType):
        return strict_cast(json_lines.as_literal(member, "number"), data_type)
    if isinstance(data_type, BooleanType):
        return json_lines.as_literal(member, "boolean").cast(data_type)
    return strict_cast(json_lines.as_string(member), data_type)


def _raw_column_name(name: str) -> str:
    """Return the name of the temporary column holding a declared column's value before casting."""
    return f"_raw_{name}"


def _raw_column(name: str) -> Column:
    return named(_raw_column_name(name))


def _build_parse_result(
    lines: DataFrame, values: dict[str, Column], reason: Column
) -> DataFrame:
    is_valid = F.col("reject_reason").isNull()
    return lines.withColumn("reject_reason", reason).select(
        "file_path",
        "line_no",
        *[F.when(is_valid, value).alias(name) for name, value in values.items()],
        "reject_reason",
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
    )
