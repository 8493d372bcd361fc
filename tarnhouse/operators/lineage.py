"""Transitive table lineage queries over a dependency graph that may contain cycles.

`tables` has one row per `table_id`. Each row of `dependencies` records that `table_id` is built
from `source_table_id`.

Both queries find the smallest values that satisfy a set of lower bounds. A bound (node, source,
value) requires the node's result to be at least the source's result plus `value`, or at least
`value` if the source is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.days import from_microseconds, to_microseconds
from tarnhouse.functions.hashing import hash_sum
from tarnhouse.plans.iteration import iterate_until_convergence
from tarnhouse.plans.joins import lookup_join


def compute_rebuild_waves(tables: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Compute each table's topological level, `wave`: 0 without sources, else their maximum plus 1.

    Tables in the same wave can be rebuilt in parallel. A table in or downstream of a cycle can't
    be scheduled; it has a null wave and is marked `blocked`.
    """
    edges = _build_edges(tables.select("table_id"), dependencies)
    base_bounds = tables.select(
        F.col("table_id").alias("node"), F.lit(0).alias("value")
    )
    edge_bounds = edges.withColumn("value", F.lit(1))
    bounds = edge_bounds.unionByName(base_bounds, allowMissingColumns=True)

    # Once an iteration resolves no bounds, each unresolved table depends on another unresolved one.
    solved = iterate_until_convergence(
        bounds, _propagate_bounds, progress=F.count("source")
    )
    waves = solved.groupBy("node").agg(
        F.max("value").alias("wave"), (F.count("source") > 0).alias("blocked")
    )
    return waves.join(edges.groupBy("node").count(), "node", "left").select(
        F.col("node").alias("table_id"),
        F.coalesce("count", F.lit(0)).alias("source_count"),
        F.when(~F.col("blocked"), F.col("wave")).alias("wave"),
        "blocked",
    )


def flag_stale_tables(tables: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return each table's latest upstream `loaded_at` and whether the table is stale.

    A table is stale if it has an upstream load and its own load is older or missing.
    """
    load_times = tables.select(
        "table_id", to_microseconds(F.col("loaded_at")).alias("value")
    )
    edges = _build_edges(load_times, dependencies)
    base_bounds = edges.groupBy("node").agg(F.max("value").alias("value"))
    edge_bounds = edges.withColumn("value", F.lit(0))
    bounds = edge_bounds.unionByName(base_bounds, allowMissingColumns=True)

    # Values never decrease, so an unchanged sum means that no value has changed.
    resolved = _when_resolved(F.col("value"))
    solved = iterate_until_convergence(
        bounds,
        _propagate_bounds,
        progress=F.struct(F.count(resolved), hash_sum(resolved)),
    )

    latest_upstream = solved.filter(F.col("source").isNull()).select(
        F.col("node").alias("table_id"),
        from_microseconds(F.col("value")).alias("newest_upstream_at"),
    )
    upstream_at = F.col("newest_upstream_at")
    loaded_at = F.col("loaded_at")
    is_stale = upstream_at.isNotNull() & (
        loaded_at.isNull() | (loaded_at < upstream_at)
    )
    return tables.join(latest_upstream, "table_id", "left").select(
        "table_id", upstream_at, is_stale.alias("is_stale")
    )


def _build_edges(tables: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return distinct edges between known tables, with the source table's other columns.

    Self-loops are dropped.
    """
    edges = dependencies.select(
        F.col("table_id").alias("node"), F.col("source_table_id").alias("source")
    )
    edges = edges.filter(F.col("node") != F.col("source")).distinct()
    edges = lookup_join(
        edges, tables.select(F.col("table_id").alias("node")), ["node"], "inner"
    )
    return lookup_join(
        edges, tables.withColumnRenamed("table_id", "source"), ["source"], "inner"
    )


def _propagate_bounds(bounds: DataFrame) -> DataFrame:
    """Propagate each source's current value to the bounds that depend on it.

    A bound on a resolved source becomes resolved. A bound on a source with exactly one unresolved
    dependency is redirected to that dependency (pointer jumping), which halves every chain per
    iteration without adding bounds. Sums within a cycle are meaningless and keep growing, so they
    are allowed to overflow to null.
    """
    source, value = F.col("source"), F.col("value")
    sources = bounds.groupBy(F.col("node").alias("_node")).agg(
        F.max(_when_resolved(value)).alias("so_far"),
        F.count(source).alias("waits_for"),
        F.max(source).alias("next_source"),
        F.max(F.when(source.isNotNull(), value)).alias("next_value"),
    )
    can_jump = F.col("waits_for") == 1
    resolved = F.struct(
        F.lit(None).alias("source"), F.try_add(value, "so_far").alias("value")
    )
    remaining = F.struct(
        F.when(can_jump, F.col("next_source")).otherwise(source).alias("source"),
        F.when(can_jump, F.try_add(value, "next_value"))
        .otherwise(value)
        .alias("value"),
    )
    new_bounds = F.when(F.col("waits_for") == 0, F.array(resolved)).otherwise(
        F.array(resolved, remaining)
    )
    unresolved = bounds.filter(source.isNotNull())
    return (
        lookup_join(
            unresolved, sources.withColumnRenamed("_node", "source"), ["source"]
        )
        .fillna({"waits_for": 0})
        .select("node", F.inline(new_bounds))
        .unionByName(bounds.filter(source.isNull()))
        .groupBy("node", "source")
        .agg(F.max(value).alias("value"))
    )


def _when_resolved(value: Column) -> Column:
    return F.when(F.col("source").isNull(), value)
