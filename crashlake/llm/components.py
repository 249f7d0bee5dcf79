"""Scalable connected components (Kiveris et al., "Connected components in MapReduce and beyond")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.joins import lookup_join
from crashlake.sources.scratch import settle


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for a two-column edge list, where ``root`` is the smallest node in the component.

    Roots get no row of their own. Edges are redirected to smaller nodes until every component is a star, in a number
    of iterations logarithmic in the component size. A node's neighbours are never collected in a single task.
    """
    parent_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    parent_edges = settle(
        parent_edges.filter(F.col("node") > F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(parent_edges):
        parent_edges = settle(_merge_roots(_compress_paths(parent_edges)), "links")
    return parent_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = lookup_join(
        edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum root and attach its other roots to that root."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_root_per_node(edges), ["node"])
    return joined.select(node.alias("node"), F.col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).count() == 0
