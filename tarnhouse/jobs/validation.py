"""Load valid rows from the daily feed and quarantine invalid rows with a reject reason."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.catalog import Table
from tarnhouse.functions.days import days_late, parse_day
from tarnhouse.operators.checks import check_row_count, require_passed
from tarnhouse.plans.writing import rebalance_small_output


def feed_rules() -> dict[str, Column]:
    """Return the rejection rules for the daily feed, with the most basic checks first."""
    day = parse_day(F.col("dt"))
    return {
        "missing_id": F.col("id").isNull(),
        "bad_dt": day.isNull(),
        "future_dt": days_late(F.col("landed_at"), day) < 0,
    }


def validate_and_load(
    table: Table,
    df: DataFrame,
    rules: Mapping[str, Column] | None = None,
    partition_by: Sequence[str] = ("dt",),
) -> DataFrame:
    """Rebuild `table` from the valid rows and `<table>_quarantine` from the rejected rows.

    `rules` maps each `reject_reason` to its failure condition; the first match is recorded.
    Returns the union of both tables, and fails if its row count differs from the input's.
    """
    reasons = [
        F.when(condition, name) for name, condition in (rules or feed_rules()).items()
    ]
    checked = df.withColumn("reject_reason", F.coalesce(*reasons))
    is_valid = F.col("reject_reason").isNull()
    table.rebuild(
        checked.filter(is_valid).drop("reject_reason"), partition_by=partition_by
    )
    quarantine = table.sibling("quarantine").rebuild(
        rebalance_small_output(checked.filter(~is_valid))
    )

    combined = table.read().unionByName(quarantine.read(), allowMissingColumns=True)
    require_passed(
        check_row_count(combined, df.count()), f"the rows in {table} and {quarantine}"
    )
    return combined
