"""Helpers for business date strings and timestamps without a time zone (TIMESTAMP_NTZ)."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partition column for tables that must preserve any `dt`, even an empty string. It is null unless
# `dt` is a valid date.
BUSINESS_DAY = "business_day"

_DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_EPOCH = datetime(1970, 1, 1)


def parse_day(text: Column) -> Column:
    """Parse `text` as a date, returning null unless it is a valid date in exact yyyy-MM-dd format.

    A plain cast would also accept padded values, single-digit months and trailing times.
    """
    return F.when(text.rlike(_DAY_PATTERN), text.try_cast("date"))


def with_business_day(df: DataFrame) -> DataFrame:
    """Add the BUSINESS_DAY column, parsed from `dt`."""
    return df.withColumn(BUSINESS_DAY, parse_day(F.col("dt")))


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `lit` would shift the value by the system time zone."""
    if ts.tzinfo is not None:
        raise ValueError(f"{ts} has a time zone, but stored times have none")
    return F.lit(ts.isoformat()).cast("timestamp_ntz")


def to_microseconds(ts: Column) -> Column:
    """Convert `ts` to epoch microseconds. `unix_micros` would depend on the session time zone."""
    seconds = (ts - timestamp_ntz_literal(_EPOCH)).cast("decimal(20, 6)")
    return (seconds * 1_000_000).cast("bigint")


def from_microseconds(microseconds: Column) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ."""
    seconds = microseconds.cast("decimal(20, 0)") / 1_000_000
    return timestamp_ntz_literal(_EPOCH) + seconds.cast("interval second")


def hour_start(ts: Column) -> Column:
    """Truncate `ts` to the hour. `date_trunc` would depend on the session time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero
    )


def days_late(ts: Column, day: Column) -> Column:
    """Return the calendar days from `day` to the date of `ts`; negative if `ts` is earlier."""
    return F.datediff(ts.cast("date"), day)


def seconds_late(ts: Column, day: Column) -> Column:
    """Return the whole seconds from the start of `day` to `ts`, floored even when negative."""
    hours = days_late(ts, day).cast("bigint") * 24 + F.hour(ts)
    return (hours * 60 + F.minute(ts)) * 60 + F.second(ts)
