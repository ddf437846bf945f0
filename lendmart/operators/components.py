"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither
step increases the edge count, and a chain of n nodes takes about log2(n) iterations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.folders import materialize
from lendmart.operators.joins import choose_join_strategy


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest node in its component.

    A root has no row of its own. Self-loops and edges with a null endpoint are ignored.
    """
    endpoints = edges.columns
    directed_edges = edges.filter(F.col(endpoints[0]) != F.col(endpoints[1])).select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    directed_edges = materialize(directed_edges.distinct(), "links")
    join_fn = choose_join_strategy(directed_edges)
    while not _has_converged(directed_edges):
        directed_edges = materialize(
            _small_star(_large_star(directed_edges, join_fn), join_fn), "links"
        )
    return directed_edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = join_fn(
        edges,
        _min_root_per_node(edges).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and all of its other roots to its minimum root."""
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_root = join_fn(edges, _min_root_per_node(edges), ["node"])
    return with_min_root.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("has_root").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("links") > 1)).isEmpty()
