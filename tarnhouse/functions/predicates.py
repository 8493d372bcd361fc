"""Null-safe predicates that treat null as a value and never evaluate to null."""

from collections.abc import Collection

from pyspark.sql import Column


def is_one_of(column: Column, values: Collection) -> Column:
    """Return a null-safe `isin` predicate, where None in `values` matches null."""
    matches_non_null = column.isNotNull() & column.isin(
        [value for value in values if value is not None]
    )
    return matches_non_null | column.isNull() if None in values else matches_non_null
