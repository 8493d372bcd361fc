"""Rollups over a manually maintained hierarchy, which may be deep or contain cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.names import named
from tarnhouse.plans.iteration import iterate_until_convergence
from tarnhouse.plans.joins import lookup_join


def roll_up(df: DataFrame, tree: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return the root, depth, direct row count and subtree row count of each node in `tree`.

    `tree` has one row per `key`; a node whose `parent_key` is null or not in `tree` is a root. A
    node in or below a cycle has no root, so only its `own_rows` is populated.

    Uses pointer jumping: each iteration doubles the ancestor distance, so depth d takes about
    log2(d) iterations with one row per node, and ancestor lists are never materialized.
    """
    nodes = tree.select(named(key).alias("node"), named(parent_key).alias("parent"))
    parents = tree.select(named(key).alias("parent"), named(key).alias("ancestor"))
    counts = df.groupBy(named(key).alias("node")).count()
    own_rows = F.coalesce("count", F.lit(0))
    is_root = F.col("ancestor").isNull()
    initial_state = lookup_join(
        lookup_join(nodes, parents, ["parent"]), counts, ["node"]
    ).select(
        "node",
        "ancestor",
        F.when(is_root, F.col("node")).alias("root"),
        F.when(is_root, 0).otherwise(1).alias("depth"),
        own_rows.alias("own_rows"),
        own_rows.alias("total"),
    )

    final_state = iterate_until_convergence(
        initial_state, _pointer_jumping_step, progress=F.count("ancestor")
    )
    has_root = F.col("root").isNotNull()
    return final_state.select(
        F.col("node").alias(key),
        F.col("root").alias(f"root_{key}"),
        F.when(has_root, F.col("depth")).alias("depth"),
        "own_rows",
        F.when(has_root, F.col("total")).alias("subtree_rows"),
    )


def _pointer_jumping_step(state: DataFrame) -> DataFrame:
    """Double the jump distance from r to 2r.

    At distance r, `ancestor` is the node r levels up, or null if the root is closer, and `total`
    covers the descendants fewer than r levels down. Sums within a cycle are meaningless and keep
    growing, so they are allowed to overflow to null.
    """
    ancestors = state.select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("next_ancestor"),
        F.col("root").alias("next_root"),
        F.col("depth").alias("next_depth"),
    )
    descendant_totals = state.groupBy(F.col("ancestor").alias("node")).agg(
        F.try_sum("total").alias("more")
    )
    return lookup_join(
        lookup_join(state, ancestors, ["ancestor"]), descendant_totals, ["node"]
    ).select(
        "node",
        F.col("next_ancestor").alias("ancestor"),
        F.coalesce("root", "next_root").alias("root"),
        F.try_add("depth", F.coalesce("next_depth", F.lit(0))).alias("depth"),
        "own_rows",
        F.try_add("total", F.coalesce("more", F.lit(0))).alias("total"),
    )
