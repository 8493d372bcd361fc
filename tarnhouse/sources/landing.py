"""Read text files in a landing directory as (file_path, line_no, line_text, landed_at) rows.

`file_path` is relative to the directory, `line_no` is 1-based and `landed_at` is in UTC. Lines may
end in LF or CRLF. As usual in Spark, names that start with '_' or '.' are skipped. A file must be
complete once it has its final name, so producers upload with a temporary suffix such as '.tmp'.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tarnhouse import storage
from tarnhouse.functions.days import from_microseconds
from tarnhouse.plans.joins import lookup_join, disable_broadcast
from tarnhouse.plans.scratch import materialize
from tarnhouse.sources.inbox import file_stream_reader

_SCHEME_AND_HOST = r"\A[^/]+:(?://[^/]*)?"
# Spark looks up all files in a micro-batch at once, so split large backlogs across several batches.
_PORTION_FILES = 50_000


def read_lines(spark: SparkSession, landing_dir: str, suffix: str = "") -> DataFrame:
    """Read numbered lines from all files under `landing_dir` whose name ends in `suffix`."""
    return finalize_line_numbers(
        materialize(
            add_provisional_line_numbers(_scan(spark, spark.read, landing_dir, suffix))
        )
    )


def stream_lines(spark: SparkSession, landing_dir: str, suffix: str = "") -> DataFrame:
    """Stream lines from newly landed files.

    Each micro-batch must be numbered with `add_provisional_line_numbers` and, once materialized,
    `finalize_line_numbers`.
    """
    reader = file_stream_reader(spark).option("maxFilesPerTrigger", _PORTION_FILES)
    return _scan(spark, reader, landing_dir, suffix)


def add_provisional_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a provisional `line_no` struct with each line's file split and position in the task.

    A task reads each split sequentially, so positions within a split are consecutive.
    """
    provisional_line_no = F.struct(
        "_split", F.monotonically_increasing_id().alias("position")
    )
    return lines_df.select(
        "file_path", provisional_line_no.alias("line_no"), "line_text", "landed_at"
    )


def finalize_line_numbers(materialized_df: DataFrame) -> DataFrame:
    """Replace the provisional `line_no` with the 1-based line number within each file.

    The input must be materialized and have one row per line. Large files are read in multiple
    splits, so each split is offset by the number of lines in the preceding splits.
    """
    lines_df = materialized_df.withColumn("_split", F.col("line_no._split"))
    position = F.col("line_no.position")
    split_stats_df = lines_df.groupBy("file_path", "_split").agg(
        F.min(position).alias("first"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("_split")
    )
    offset = cumulative_lines - F.col("lines") - F.col("first") + 1
    offsets_df = split_stats_df.select("file_path", "_split", offset.alias("_shift"))
    joined_df = lookup_join(
        lines_df, disable_broadcast(offsets_df), ["file_path", "_split"]
    )
    return joined_df.withColumn("line_no", position + F.col("_shift")).drop(
        "_split", "_shift"
    )


def _scan(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    landing_dir: str,
    suffix: str,
) -> DataFrame:
    text_df = reader.text(
        landing_dir, lineSep="\n", pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
    line = F.col("value")
    modified_at = F.col("_metadata.file_modification_time")
    # Strip the trailing CR at the byte level so that invalid UTF-8 reaches the parser unchanged.
    without_last_byte = F.substring(
        line.cast("binary"), 1, F.octet_length(line) - 1
    ).cast("string")
    return text_df.select(
        _relative_path(storage.qualified_uri(spark, landing_dir)).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.when(line.endswith("\r"), without_last_byte)
        .otherwise(line)
        .alias("line_text"),
        from_microseconds(F.unix_micros(modified_at)).alias("landed_at"),
    )


def _relative_path(root_uri: str) -> Column:
    # File paths are percent-encoded but '+' is literal, so escape it before decoding.
    file_uri = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    file_path, root_path = (
        F.regexp_replace(uri, _SCHEME_AND_HOST, "")
        for uri in (file_uri, F.lit(root_uri))
    )
    return F.substr(file_path, F.length(F.rtrim(root_path, F.lit("/"))) + 2)
