"""Repair malformed dates and labels in a loaded table."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.catalog import Table, staging
from tarnhouse.catalog.partitions import collect_partitions
from tarnhouse.errors import SchemaMismatch
from tarnhouse.functions.days import parse_day
from tarnhouse.operators.checks import expect_rows
from tarnhouse.plans.joins import lookup_join
from tarnhouse.plans.scratch import ScratchSpace
from tarnhouse.workers import ship_package

_CORRECTIONS_SCHEMA = (
    "column_name STRING, old_value STRING, new_value STRING, row_count BIGINT"
)
_LENIENT_DATE_PATTERN = r"\A *([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2}) *\z"


def repair_values(table: Table, known_labels: DataFrame) -> DataFrame:
    """Repair `dt` and `label` in a table partitioned by `dt`, moving rows to the correct partition.

    A valid date that is padded, uses slashes or has no separators is normalized to yyyy-MM-dd. A
    label that matches exactly one known label, ignoring padding, case and Unicode form, is replaced
    by that label. Only the affected partitions are rewritten. Returns the contents of
    `<table>_corrections`, which lists the corrections from the last run that found any.
    """
    staging.recover_staged_change(table)
    if table.describe_for_write().partition_by != ("dt",):
        raise SchemaMismatch(f"{table} is not partitioned by dt")
    report = staging.prepare_for_append(
        table.sibling("corrections"), _CORRECTIONS_SCHEMA
    )
    new_label = F.coalesce("_spelling", "label")
    new_dt = normalize_date(F.col("dt"))
    with ScratchSpace(table.spark) as scratch:
        counts = scratch.keep(table.read().groupBy("dt", "label").count())
        label_map = scratch.keep(
            _spellings(counts.select("label"), known_labels.select("label"))
        )
        changes = scratch.keep(
            lookup_join(counts, label_map, ["label"])
            .withColumns({"new_dt": new_dt, "new_label": new_label})
            .filter("dt != new_dt OR label != new_label")
        )
        partitions = collect_partitions(
            changes.selectExpr("stack(2, dt, new_dt) AS dt"), ["dt"]
        )
        if partitions:
            # Write the report first, because a rerun after the repair would find nothing to report.
            staging.replace_table(report, _summarize_corrections(changes))
            df = table.read_partitions(partitions, bookkeeping=True)
            check = expect_rows(df.count(), f"the repaired rows of {table}")
            repaired = lookup_join(df, label_map, ["label"])
            repaired = repaired.withColumns({"dt": new_dt, "label": new_label}).drop(
                "_spelling"
            )
            staging.replace_partitions(table, partitions, repaired, check)
    return report.read()


def normalize_date(text: Column) -> Column:
    """Convert valid dates in an accepted format to yyyy-MM-dd, leaving other values unchanged."""
    normalized = F.regexp_replace(text, _LENIENT_DATE_PATTERN, "$1-$3-$4")
    return F.when(parse_day(normalized).isNotNull(), normalized).otherwise(text)


def _summarize_corrections(changes: DataFrame) -> DataFrame:
    unpivoted = changes.selectExpr(
        "stack(2, 'dt', dt, new_dt, 'label', label, new_label) "
        "AS (column_name, old_value, new_value)",
        "count",
    )
    changed = unpivoted.filter("old_value != new_value").groupBy(
        "column_name", "old_value", "new_value"
    )
    return changed.agg(F.sum("count").alias("row_count"))


def _spellings(observed_labels: DataFrame, known_labels: DataFrame) -> DataFrame:
    """Return (label, _spelling), mapping each label that needs repair to its canonical form.

    Labels are deduplicated first so that each is normalized only once.
    """
    ship_package(observed_labels.sparkSession)
    join_key = F.arrow_udf(_normalize_labels, "string")("label").alias("key")
    canonical = (
        known_labels.distinct()
        .select(join_key, "label")
        .groupBy("key")
        .agg(F.when(F.count("*") == 1, F.max("label")).alias("_spelling"))
    )
    matched = lookup_join(
        observed_labels.distinct().select(join_key, "label"), canonical, ["key"]
    )
    return matched.filter("label != _spelling").drop("key")


def _normalize_labels(labels: pa.Array) -> pa.Array:
    """Trim, lowercase and NFC-normalize labels. Spark has no built-in Unicode normalization."""
    lowered = (text and text.strip(" ").lower() for text in labels.to_pylist())
    return pa.array(
        [text and unicodedata.normalize("NFC", text) for text in lowered], pa.string()
    )
