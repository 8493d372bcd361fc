"""CSV and JSON exports for external consumers, with lossless round trips.

Nulls and empty strings stay distinct. Whitespace, quotes, backslashes and newlines are preserved.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tarnhouse import storage
from tarnhouse.errors import UnsafeWrite
from tarnhouse.schemas import Schema

# Marker file identifying an export directory, whose subdirectories are safe to overwrite.
_MARKER = "_TARNHOUSE_EXPORT"

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_OPTIONS = {
    # RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
    "csv": {
        "header": True,
        "escape": '"',
        # Defaults to NUL, which causes NUL characters to be dropped from values containing a quote.
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_TIMESTAMP_OPTIONS,
    },
    "json": {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
}
EXPORT_FORMATS = tuple(_OPTIONS)


def write_export(df: DataFrame, export_dir: str, file_format: str) -> None:
    """Write `df` as UTF-8 to `<export_dir>/<file_format>`, overwriting any previous export.

    Raises UnsafeWrite if the directory is non-empty and has no export marker.
    """
    spark = df.sparkSession
    marker_path = storage.child_uri(export_dir, _MARKER)
    if storage.has_content(spark, export_dir) and not storage.exists(
        spark, marker_path
    ):
        raise UnsafeWrite(f"{export_dir} holds files that are not an earlier export")
    storage.make_marker(spark, marker_path)
    output_path = storage.child_uri(export_dir, file_format)
    df.write.save(output_path, file_format, mode="overwrite", **_OPTIONS[file_format])


def read_export(
    spark: SparkSession, export_dir: str, file_format: str, schema: Schema
) -> DataFrame:
    """Read an export using the given schema."""
    options = {**_OPTIONS[file_format], "mode": "FAILFAST"}
    if file_format == "csv":
        # Spark reads a field equal to `nullValue` as null even if it is quoted, so use a sentinel
        # that never occurs in the data. Unquoted empty fields are still read as null.
        options |= {"multiLine": True, "nullValue": uuid.uuid4().hex}
    return spark.read.load(
        storage.child_uri(export_dir, file_format), file_format, schema, **options
    )
