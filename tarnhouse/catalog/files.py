"""Inspect a table's data files when catalog metadata is unavailable or can't be relied on alone."""

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnhouse.errors import SchemaMismatch


def reconcile_with_files(
    spark: SparkSession,
    folder: str,
    provider: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> StructType:
    """Return `schema` plus any extra columns in the files under `folder`. Only footers are read.

    Columns or partitioning missing from the catalog would be lost on the next rewrite, so extra
    columns are preserved and a partitioning mismatch raises SchemaMismatch.
    """
    try:
        stored_df = spark.read.load(
            folder, provider, mergeSchema=True, recursiveFileLookup=True
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return schema
        raise

    for (file,) in stored_df.select("_metadata.file_path").take(1):
        partition_dirs = (
            _normalize_file_uri(file)
            .removeprefix(_normalize_folder_uri(folder))
            .split("/")[:-1]
        )
        actual_partition_by = [segment.partition("=")[0] for segment in partition_dirs]
        if actual_partition_by != list(partition_by):
            raise SchemaMismatch(
                f"{folder} is partitioned by {actual_partition_by}, not {list(partition_by)}"
            )

    declared_names = {name.lower() for name in schema.names}
    return StructType(
        [
            *schema,
            *(f for f in stored_df.schema if f.name.lower() not in declared_names),
        ]
    )


def reads_from(df: DataFrame, folders: Sequence[str]) -> bool:
    """Return whether any input file of `df` is under one of `folders`."""
    prefixes = tuple(map(_normalize_folder_uri, folders))
    return bool(prefixes) and any(
        _normalize_file_uri(file).startswith(prefixes) for file in df.inputFiles()
    )


def _normalize_file_uri(file_uri: str) -> str:
    """Return the host and decoded path. Spark percent-encodes file URIs, but not table URIs."""
    parts = urlsplit(file_uri)
    return parts.netloc + unquote(parts.path)


def _normalize_folder_uri(location: str) -> str:
    return location.partition(":")[2].removeprefix("//").rstrip("/") + "/"
