"""Everyday questions to a table. Each answer is a DataFrame; the caller picks the action."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.catalog import Table
from tarnhouse.functions.names import named
from tarnhouse.plans.joins import semi_join


def lookup(table: Table, key: str, wanted: Collection | DataFrame) -> DataFrame:
    """Every row whose `key` is wanted, however often it is listed. A null key never matches.

    A Python collection is pushed down to the files. A list of any size can be given as a DataFrame
    with the column `key`.
    """
    if isinstance(wanted, DataFrame):
        return semi_join(table.read(), wanted.select(named(key)))
    return table.read().filter(named(key).isin(list(wanted)))


def count_rows(
    rows: DataFrame, by: Sequence[str] = (), name: str = "row_count"
) -> DataFrame:
    """The number of rows, repeats included: in all, or for each value of `by`."""
    return rows.groupBy(*map(named, by)).agg(F.count("*").alias(name))


def partition_counts(table: Table, name: str = "row_count") -> DataFrame:
    """The number of rows in each partition. No data column is read."""
    return count_rows(table.read(), table.describe().partition_by, name)


def compare_row_counts(by: Sequence[str], **sides: DataFrame) -> DataFrame:
    """For each value of `by`, null included, one column per side with its row count, or 0."""
    marked = [
        rows.select(*map(named, by), F.lit(position).alias("_side"))
        for position, rows in enumerate(sides.values())
    ]
    counts = [
        F.count_if(F.col("_side") == i).alias(name) for i, name in enumerate(sides)
    ]
    return reduce(DataFrame.unionByName, marked).groupBy(*map(named, by)).agg(*counts)
