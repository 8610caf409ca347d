"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of any length converges in a logarithmic number of steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import explode_records
from tillroll.operators.lookup import lookup
from tillroll.sources.scratch import materialize, release_materialized


def find_component_roots(raw_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node."""
    edges = materialize(_edges(raw_edges, F.col(src_col), F.col(dst_col)))
    while True:
        for step in (_large_star, _small_star):
            nodes = materialize(_neighbourhoods(edges))
            if nodes.filter(~F.col("settled")).isEmpty():
                release_materialized(nodes)
                return edges.select(
                    F.col("high").alias("node"), F.col("low").alias("root")
                )
            previous_edges = edges
            edges = materialize(step(edges, nodes))
            release_materialized(previous_edges, nodes)


def _edges(raw_edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Normalize edges to distinct ``(high, low)`` pairs, dropping self-loops."""
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return raw_edges.filter(src != dst).select(*endpoints).distinct()


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute the minimum of each node and its neighbours, and flag star centres and leaves."""
    adjacency = edges.select(
        explode_records(
            [
                {"node": F.col("high"), "neighbour": F.col("low")},
                {"node": F.col("low"), "neighbour": F.col("high")},
            ]
        )
    )
    return adjacency.groupBy("node").agg(
        F.least(F.col("node"), F.min("neighbour")).alias("smallest"),
        ((F.col("node") < F.min("neighbour")) | (F.count("*") == 1)).alias("settled"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = nodes.select(F.col("node").alias("low"), "smallest")
    return _edges(
        lookup(edges, min_neighbours, ["low"], "inner"),
        F.col("high"),
        F.col("smallest"),
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    min_neighbours = nodes.select(F.col("node").alias("high"), "smallest")
    endpoints = lookup(edges, min_neighbours, ["high"], "inner").select(
        F.explode(F.array("high", "low")).alias("node"), "smallest"
    )
    return _edges(endpoints, F.col("node"), F.col("smallest"))
