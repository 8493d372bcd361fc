"""Schemas and readers for the platform's input datasets."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse import storage
from tarnhouse.schemas import Schema

# The three schemas used for stored records.
RECORD_SCHEMA = "id BIGINT, label STRING"
NOTED_RECORD_SCHEMA = "id BIGINT, label STRING, note STRING"
DATED_RECORD_SCHEMA = "id BIGINT, dt STRING, label STRING"

# Superset of the columns in all schema versions of landed files.
LANDED_RECORD_SCHEMA = f"{DATED_RECORD_SCHEMA}, note STRING"

SCHEMAS = {
    "plain_rows": RECORD_SCHEMA,
    "noted_rows": NOTED_RECORD_SCHEMA,
    "dated_rows": f"{DATED_RECORD_SCHEMA}, batch_id BIGINT, landed_at TIMESTAMP_NTZ",
    "deliveries": (
        "batch_id BIGINT, sender STRING, sent_at TIMESTAMP_NTZ, declared_rows BIGINT, "
        "declared_days ARRAY<STRUCT<dt: STRING, row_count: BIGINT>>"
    ),
    "partner_rows": f"{DATED_RECORD_SCHEMA}, batch_id BIGINT, landed_at TIMESTAMP_NTZ",
    "partner_deliveries": "batch_id BIGINT, sender STRING, sent_at TIMESTAMP_NTZ",
    "row_changes": (
        "change_id BIGINT, id BIGINT, op STRING, dt STRING, label STRING, changed_at TIMESTAMP_NTZ"
    ),
    "landed_lines": "file_path STRING, line_no BIGINT, line_text STRING, landed_at TIMESTAMP_NTZ",
    "label_tree": "label STRING, parent_label STRING, owner_team STRING",
    "catalog_tables": (
        "table_id BIGINT, schema_name STRING, table_name STRING, folder STRING, "
        "created_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    ),
    "table_links": "table_id BIGINT, source_table_id BIGINT",
    "stored_objects": "object_path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ",
}

# Every format fails on a type mismatch. CSV also fails if the header doesn't match the schema.
_STRICT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": True, "enforceSchema": False, "escape": '"', "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}
FILE_FORMATS = tuple(_STRICT_OPTIONS)


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path to the named dataset's Parquet file or directory under `data_dir`."""
    return storage.child_uri(data_dir, f"{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input dataset using its schema from `SCHEMAS`."""
    return read_files(spark, dataset_path(data_dir, name), SCHEMAS[name])


def read_files(
    spark: SparkSession, path: str, schema: Schema, file_format: str = "parquet"
) -> DataFrame:
    """Read well-formed files with an explicit schema, without schema inference.

    Parquet, ORC and JSON resolve columns by name: missing columns are null and extras are dropped.
    For text files that may contain malformed lines, see `tarnhouse.jobs.ingest`.
    """
    if file_format not in _STRICT_OPTIONS:
        raise ValueError(
            f"file_format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    return spark.read.load(path, file_format, schema, **_STRICT_OPTIONS[file_format])
