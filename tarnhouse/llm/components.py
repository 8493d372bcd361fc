"""Connected components by alternating small-star and large-star (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.plans.joins import lookup_join
from tarnhouse.plans.scratch import ScratchSpace


def connected_components(edge_list: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (node, root) for every non-root node in a two-column edge list.

    The root is the smallest node in its component. The edge count never grows, no step collects a
    node's neighbours, and each step is materialized. Chains take a logarithmic number of steps.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = scratch.keep(edges.filter("node != root").distinct())
    while not _is_forest_of_stars(edges):
        edges = scratch.keep(_large_star(scratch.keep(_small_star(edges))))
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
    return joined.select(source.alias("node"), F.col("least").alias("root")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, has_root)")
    nodes = endpoints.groupBy("end").agg(
        F.expr("bool_or(has_root) AND count(*) > 1 AS is_unsettled")
    )
    return nodes.filter("is_unsettled").count() == 0
