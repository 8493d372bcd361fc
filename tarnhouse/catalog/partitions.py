"""Helpers for encoding, parsing and filtering table partitions.

A partition is a tuple with one entry per partition column: its string value, or None for null.
"""

import hashlib
import re
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarnhouse.functions.names import named
from tarnhouse.functions.predicates import is_one_of

Partition = tuple[str | None, ...]

# The directory name Spark uses for a null partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A value that can't be a directory name is replaced by a surrogate: this prefix plus its SHA-256.
# The original is kept in a hidden column named ORIGINAL_VALUE_PREFIX + the partition column name.
_SURROGATE_PREFIX = "sha256-"
ORIGINAL_VALUE_PREFIX = "_whole_"
SURROGATE_REQUIRED_MESSAGE = "a partition value can't name a folder"

# The name length limit on common file systems, and characters that may be escaped to three bytes.
_MAX_FOLDER_NAME_BYTES = 255
_ESCAPED_CHAR_PATTERN = r"[\x00-\x2c/:-@\[-^`{-\x7f]"


def is_valid_partition_value(value: Column) -> Column:
    """Check that a partition value is not the empty string. The result is never null."""
    return value.isNull() | (value != "")


def has_valid_partition(df: DataFrame, columns: Sequence[str]) -> Column:
    """Check that a row of `df` has valid partition values in `columns`. The result is never null."""
    conditions = (
        is_valid_partition_value(named(name))
        for name in get_string_columns(df, columns)
    )
    return reduce(and_, conditions, F.lit(True))


def encode_partition_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace partition values that can't be directory names with surrogates.

    Writing the result fails on an empty string, which would silently read back as null. It fails
    with SURROGATE_REQUIRED_MESSAGE if a surrogate is needed but `df` has no hidden column for the
    original value.
    """
    for name in get_string_columns(df, columns):
        value = named(name)
        original_column = ORIGINAL_VALUE_PREFIX + name
        needs_surrogate = _needs_surrogate(name)
        surrogate = F.raise_error(SURROGATE_REQUIRED_MESSAGE)
        if original_column in df.columns:
            df = df.withColumn(original_column, F.when(needs_surrogate, value))
            surrogate = stored_text(name)
        encoded = F.when(
            value == "", F.raise_error(f"partition column {name} can't hold ''")
        )
        df = df.withColumn(
            name, encoded.when(needs_surrogate, surrogate).otherwise(value)
        )
    return df


def stored_text(name: str) -> Column:
    """Return a partition column's value as stored in the catalog: a string or its surrogate."""
    value = named(name).cast("string")
    surrogate = F.concat(F.lit(_SURROGATE_PREFIX), F.sha2(value, 256))
    return F.when(_needs_surrogate(name), surrogate).otherwise(value)


def encode_partition(columns: Sequence[str], partition: Partition) -> Partition:
    """Encode the values of one partition the same way as `stored_text`."""

    def encode_value(name: str, value: str | None) -> str | None:
        folder_bytes = len(
            f"{name}={re.sub(_ESCAPED_CHAR_PATTERN, '%00', value or '')}".encode()
        )
        if value != HIVE_DEFAULT_PARTITION and folder_bytes <= _MAX_FOLDER_NAME_BYTES:
            return value
        return _SURROGATE_PREFIX + hashlib.sha256(value.encode()).hexdigest()

    return tuple(map(encode_value, columns, partition))


def in_partitions(columns: Sequence[str], partitions: Collection[Partition]) -> Column:
    """Build a predicate for rows in `partitions` that Spark can use for partition pruning."""
    if not columns or not partitions:
        return F.lit(bool(partitions))
    string_columns = [named(column).cast("string") for column in columns]
    conditions = [
        is_one_of(column, set(values))
        for column, values in zip(string_columns, zip(*partitions))
    ]
    if len(columns) > 1:
        combinations = [
            F.lit(list(values)).cast("array<string>") for values in partitions
        ]
        conditions.append(F.array(*string_columns).isin(combinations))
    return reduce(and_, conditions)


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Collect the distinct partitions in `df`. If `columns` is empty, all rows belong to `()`.

    The result has one entry per partition, like the list Spark already holds to plan a scan.
    """
    partition_values_df = df.select(
        *[named(column).cast("string") for column in columns]
    )
    return {tuple(row) for row in partition_values_df.distinct().collect()}


def parse_partition(path: str) -> Partition:
    """The partition stored in a folder such as `dt=2026-01-01/region=north`."""
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/"))
    return tuple(None if value == HIVE_DEFAULT_PARTITION else value for value in values)


def partition_from_path(path: Column, depth: int) -> Column:
    """Parse the last `depth` directories of a file path into an array, like `parse_partition`."""

    def parse_value(segment: Column) -> Column:
        escaped = F.replace(
            F.substring_index(segment, "=", -1), F.lit("+"), F.lit("%2B")
        )
        return F.nullif(F.url_decode(escaped), F.lit(HIVE_DEFAULT_PARTITION))

    segments = F.split(path, "/")
    values = [
        parse_value(F.element_at(segments, level - depth - 1)) for level in range(depth)
    ]
    return F.array(*values).cast("array<string>")


def get_string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the names in `columns` that are string columns of `df`."""
    return [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]


def _needs_surrogate(name: str) -> Column:
    value = named(name).cast("string")
    max_value_bytes = _MAX_FOLDER_NAME_BYTES - len(f"{name}=".encode())
    escaped = F.regexp_replace(value, _ESCAPED_CHAR_PATTERN, "%00")
    is_too_long = (F.octet_length(value) > max_value_bytes // 3) & (
        F.octet_length(escaped) > max_value_bytes
    )
    return is_too_long | (value == HIVE_DEFAULT_PARTITION)
