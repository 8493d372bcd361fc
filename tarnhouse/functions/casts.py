"""Strict casts from raw strings to typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType

from tarnhouse.functions.days import parse_day

_INTEGER = r"\A-?[0-9]++\z"


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null for invalid values.

    Integers and dates must match an exact format: no padding, plus sign, fraction or time of day.
    """
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return parse_day(text)
    return text.try_cast(data_type)
