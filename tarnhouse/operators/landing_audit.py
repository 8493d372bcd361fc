"""Audit reports on raw landing zone lines, as read by `tarnhouse.sources.landing`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

from tarnhouse.functions import json_lines
from tarnhouse.functions.hashing import digest_word, hash_sum
from tarnhouse.plans.joins import lookup_join
from tarnhouse.plans.scratch import materialize
from tarnhouse.schemas import Schema, as_struct
from tarnhouse.sources.records import parse_json_objects

# A file's fingerprint sums this many words (180 bits in total) of each line's SHA-256.
_DIGEST_WORDS = 3


def detect_schema_drift(lines: DataFrame, declared_schema: Schema) -> DataFrame:
    """Compare the top-level fields in the JSON files with `declared_schema`.

    For each field name and JSON type, reports line and file counts, when it first landed and
    whether it is declared. Lines that are not exactly one JSON object are ignored.
    """
    members = F.col("members")
    name = F.col("field_name")
    file_stats = (
        parse_json_objects(lines)
        .select("file_path", "landed_at", F.inline(json_lines.member_types(members)))
        .groupBy(
            F.col("name").alias("field_name"),
            F.col("kind").alias("json_type"),
            "file_path",
        )
        .agg(F.count("*").alias("lines"), F.min("landed_at").alias("landed_at"))
    )
    is_declared = F.lit(False)
    for field in as_struct(declared_schema):
        is_declared |= (name == field.name) & _is_type_compatible(
            field.dataType, F.col("json_type")
        )
    return file_stats.groupBy("field_name", "json_type").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("file_count"),
        F.min("landed_at").alias("first_landed_at"),
        is_declared.alias("is_declared"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return the files that duplicate an earlier file line for line, with their `original_path`.

    The original is the earliest file to land, with ties broken by the smallest path. Files are
    compared by summing hashes of their numbered lines, which avoids both pairwise comparison and
    collecting a whole file in one task.
    """
    digest = F.sha2(F.concat_ws(":", "line_no", "line_text"), 256)
    checksums = [
        hash_sum(digest_word(F.col("digest"), i)) for i in range(_DIGEST_WORDS)
    ]
    files = materialize(
        lines.withColumn("digest", digest)
        .groupBy("file_path")
        .agg(
            F.concat_ws(":", F.count("*"), *checksums).alias("content"),
            F.count("*").alias("line_count"),
            F.min("landed_at").alias("landed_at"),
        )
    )
    earliest_path = F.min(F.struct("landed_at", "file_path"))["file_path"]
    originals = files.groupBy("content").agg(
        earliest_path.alias("original_path"), F.count("*").alias("copies")
    )
    return (
        lookup_join(files, originals.filter(F.col("copies") > 1), ["content"], "inner")
        .filter(F.col("file_path") != F.col("original_path"))
        .select("file_path", "original_path", "line_count")
    )


def _is_type_compatible(data_type: DataType, json_type: Column) -> Column:
    if isinstance(data_type, NumericType):
        return json_type.isin("number", "null")
    return json_type.isin(
        "boolean" if isinstance(data_type, BooleanType) else "string", "null"
    )
