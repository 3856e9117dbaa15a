"""Compute connected components at scale by alternating large-star and small-star steps.

See Kiveris et al. (2014), "Connected components in MapReduce and beyond". Each step finds every node's
minimum neighbour with a partial aggregation and joins it back, so no task has to hold all neighbours
of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.operators.joins import lookup_join
from coursemetrics.storage.workspace import Stage


def find_components(pairs: DataFrame, stage: Stage) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, given ``(first, second)`` edges.

    Nodes that have only self-loops are omitted.
    """
    canonical_edges = pairs.selectExpr(
        "greatest(first, second) AS node", "least(first, second) AS other"
    )
    edges = stage(canonical_edges.filter("node > other").distinct())
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        centres = stage(_find_centres(symmetric_edges))
        if centres.filter("centre < node AND degree > 1").isEmpty():
            return centres.selectExpr("node", "centre AS component")
        edges = stage(_small_star(_large_star(symmetric_edges, centres)))


def _find_centres(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.expr("min(least(node, other)) AS centre"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return lookup_join(edges.filter("other > node"), centres, ["node"]).selectExpr(
        "other AS node", "centre AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_centres = lookup_join(edges, _find_centres(edges), ["node"])
    return edges_with_centres.selectExpr(
        "if(other = centre, node, other) AS node", "centre AS other"
    ).distinct()
