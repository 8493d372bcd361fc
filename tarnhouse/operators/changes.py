"""Utilities for reading change data capture (CDC) logs and deduplicating feeds by key.

Each change has `change_id`, `id`, `op` and `changed_at`; the remaining columns hold the record's
new values. Changes may arrive late, out of order or more than once. Duplicates are always exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.names import named
from tarnhouse.plans.ordering import SLICE_COLUMN, slice_hot_keys

OPERATIONS = ("insert", "update", "delete")

# Source timestamps are not unique, so the log position breaks ties.
CHANGE_ORDER = ("changed_at", "change_id")

_LOG_COLUMNS = ("change_id", "id", "op", "changed_at")


def invalid_change_reason() -> Column:
    """Return the reason a change can't be applied, or null if it is valid."""
    is_known_op = F.col("op").isin(*OPERATIONS).eqNullSafe(True)
    return F.when(F.col("id").isNull(), "missing_id").when(~is_known_op, "unknown_op")


def is_delete() -> Column:
    """Return a predicate that matches delete operations."""
    return F.col("op") == "delete"


def value_columns(changes: DataFrame) -> list[str]:
    """Return the names of the change log columns that hold the record's new values."""
    return [name for name in changes.columns if name not in _LOG_COLUMNS]


def get_latest_per_key(
    df: DataFrame, key_col: str, order_cols: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Return the latest row for each key, ordered by `order_cols` with nulls lowest.

    The remaining columns break ties, so the result is independent of input order. Uses an
    aggregation instead of a window so that hot keys are reduced map-side before the shuffle.
    """
    sort_cols = dict.fromkeys(
        [*order_cols, *(name for name in df.columns if name != key_col)]
    )
    aggregated_df = df.groupBy(named(key_col)).agg(
        F.max(F.struct(*map(named, sort_cols))).alias("_last"),
        F.count("*").alias("_count"),
    )
    count_exprs = [F.col("_count").alias(count_col)] if count_col else []
    latest_df = aggregated_df.select(named(key_col), "_last.*", "_count")
    return latest_df.select(*map(named, df.columns), *count_exprs)


def get_first_value_per_key(
    df: DataFrame, key_col: str, value_col: str, time_col: str
) -> DataFrame:
    """Return each key's earliest `value_col`. Ties go to the smallest value, with nulls last."""
    sort_key = F.struct(
        named(time_col), named(value_col).isNull(), named(value_col).alias("value")
    )
    return df.groupBy(named(key_col)).agg(F.min(sort_key)["value"].alias(value_col))


def get_latest_valid_changes(changes: DataFrame) -> DataFrame:
    """Return each record's latest valid change, which fully determines its final state."""
    return get_latest_per_key(
        changes.filter(invalid_change_reason().isNull()), "id", CHANGE_ORDER
    )


def build_validity_periods(changes: DataFrame) -> DataFrame:
    """Return each insert and update with its validity period (SCD Type 2).

    A period runs from `valid_from` up to `valid_to`, the timestamp of the record's next change of
    any type. If there is no next change, the period is open-ended and `is_current` is true.
    """
    sliced_df = slice_hot_keys(
        changes.filter(invalid_change_reason().isNull()), "id", CHANGE_ORDER
    )
    current_change = F.struct(*CHANGE_ORDER)

    # The last change in a slice is followed by the first change in the record's next slice. This
    # lookup has at most two rows per shuffle partition, so it is safe to broadcast.
    slice_groups = sliced_df.filter(F.col(SLICE_COLUMN).isNotNull()).groupBy(
        "id", SLICE_COLUMN
    )
    next_start = F.lead(F.min(current_change)).over(
        Window.partitionBy("id").orderBy(SLICE_COLUMN)
    )
    slice_boundaries = slice_groups.agg(next_start.alias("_next_slice"))

    slice_window = Window.partitionBy("id", SLICE_COLUMN).orderBy(*CHANGE_ORDER)
    next_change = F.coalesce("_next_in_slice", "_next_slice")
    is_last_copy = ~next_change.eqNullSafe(current_change)
    return (
        sliced_df.withColumn(
            "_next_in_slice", F.lead(current_change).over(slice_window)
        )
        .join(F.broadcast(slice_boundaries), ["id", SLICE_COLUMN], "left")
        .filter(is_last_copy & ~is_delete())
        .select(
            "change_id",
            "id",
            *map(named, value_columns(changes)),
            F.col("changed_at").alias("valid_from"),
            next_change["changed_at"].alias("valid_to"),
            next_change.isNull().alias("is_current"),
        )
    )
