"""Data profiling for loaded tables: column statistics, checksums and daily volume."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tarnhouse.functions.hashing import WORD_BITS, digest_word, hash_sum
from tarnhouse.functions.names import named

_BASELINE_DAYS = 7


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of `tables`: null count, exact distinct count, range and max length.

    Each column is scanned separately and aggregated to its distinct values, so each scan reads
    only one column and rows are never duplicated per column.
    """
    profiles = [
        _profile_column(df, table_name, field)
        for table_name, df in tables.items()
        for field in df.schema
    ]
    return reduce(DataFrame.unionByName, profiles)


def profile_text_completeness(df: DataFrame) -> DataFrame:
    """Return `filled_rows`, `null_rows` and exact `distinct_values` for every string column.

    All columns are profiled in a single scan, which suits wide, sparse tables.
    """
    names = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    unpivoted = df.select(
        F.posexplode(F.array(*map(named, names))).alias("place", "value")
    )
    # Add a null placeholder per column so that all-null columns still appear in the report.
    columns = df.sparkSession.range(len(names)).selectExpr(
        "int(id) AS place", "NULL AS value"
    )
    return (
        unpivoted.filter("value IS NOT NULL")
        .unionByName(columns)
        .groupBy("place")
        .agg(
            F.count("value").alias("filled"),
            F.count_distinct("value").alias("distinct_values"),
        )
        .select(
            F.get(F.lit(names), "place").alias("column_name"),
            F.col("filled").alias("filled_rows"),
            (df.count() - F.col("filled")).alias("null_rows"),
            "distinct_values",
        )
    )


def compute_fingerprints(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's `row_count` and a `fingerprint` reproducible in any engine with SHA-256.

    A row is serialized by joining its `columns` with '|': 'N' for null, 'V' plus the value for a
    string, and the plain value otherwise. The fingerprint is the sum of the first 15 hexadecimal
    digits of each row's SHA-256, modulo 2^60, so it is order-independent and additive across loads.
    """
    serialized = F.concat_ws(
        "|", *[_serialize_field(df.schema[name]) for name in columns]
    )
    hashed = df.withColumn("_word", digest_word(F.sha2(serialized, 256)))
    return hashed.groupBy(*map(named, by)).agg(
        F.count("*").alias("row_count"),
        F.pmod(hash_sum(F.col("_word")), F.lit(2**WORD_BITS))
        .cast("bigint")
        .alias("fingerprint"),
    )


def check_daily_volume(feed: DataFrame, factor: float = 2) -> DataFrame:
    """Compare each calendar day's row count with the median of the previous seven days.

    Covers the dates from the earliest to the latest `landed_at`. `status` is 'missing' for a day
    with no rows, 'low' or 'high' if the count deviates by more than a factor of `factor`, and
    otherwise 'ok'. Only 'ok' passes.
    """
    landed_on = F.col("landed_at").cast("date")
    days = feed.select(
        F.explode(F.sequence(F.min(landed_on), F.max(landed_on))).alias("day")
    )
    calendar = days.withColumn("dt", F.col("day").cast("string"))
    counts_by_dt = feed.groupBy("dt").agg(F.count("*").alias("rows"))
    daily_counts = calendar.join(counts_by_dt, "dt", "left").fillna({"rows": 0})

    # Build the rolling window by exploding each day's count to that day and the next seven.
    day_offset = F.col("ahead")
    prior_count = F.when(day_offset > 0, F.col("rows"))
    report = (
        daily_counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(_BASELINE_DAYS)))
        )
        .groupBy(F.date_add("day", day_offset).cast("string").alias("dt"))
        .agg(
            F.max(F.when(day_offset == 0, F.col("rows"))).alias("row_count"),
            F.when(F.count(prior_count) == _BASELINE_DAYS, F.median(prior_count))
            .cast("bigint")
            .alias("baseline"),
        )
        .filter(F.col("row_count").isNotNull())
    )
    count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(count == 0, "missing")
        .when(count * factor < baseline, "low")
        .when(count > baseline * factor, "high")
        .otherwise("ok")
    )
    return report.withColumn("status", status).withColumn(
        "passed", F.col("status") == "ok"
    )


def _profile_column(df: DataFrame, table_name: str, field: StructField) -> DataFrame:
    value, count = F.col("value"), F.col("count")
    length = F.length(value) if isinstance(field.dataType, StringType) else F.lit(None)
    value_counts = df.groupBy(named(field.name).alias("value")).count()
    return value_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(field.name).alias("column_name"),
        F.coalesce(F.sum(count), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNull(), count)), F.lit(0)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).cast("string").alias("min_value"),
        F.max(value).cast("string").alias("max_value"),
        F.max(length.cast("bigint")).alias("max_length"),
    )


def _serialize_field(field: StructField) -> Column:
    prefix = "V" if isinstance(field.dataType, StringType) else ""
    return F.coalesce(
        F.concat(F.lit(prefix), named(field.name).cast("string")), F.lit("N")
    )
