"""Connected components of undirected graphs, with one graph per group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.operators.groups import (
    MAX_ROWS_PER_TASK,
    index_nodes,
    solve_per_group,
)
from coursemetrics.operators.joins import lookup_join
from coursemetrics.storage.workspace import Stage


def connected_components(
    edges: DataFrame, keys: Sequence[str], max_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the ``(keys, source, target)`` edges with the smallest node ID in its ``component``.

    Node IDs must be strings, and edges must not be self-loops.
    """
    keys = list(keys)
    result_schema = "node string, component string"
    return solve_per_group(
        edges,
        keys,
        partial(_solve_local, keys),
        partial(_solve_distributed, keys),
        result_schema,
        max_rows,
    )


def _solve_local(keys: list[str], edges: pd.DataFrame) -> pd.DataFrame:
    """Run union-find: link each root to its smallest neighbouring root and compress paths until no edge spans two trees."""
    nodes, source, target = index_nodes(edges, keys)
    parent = np.arange(len(nodes))
    while (parent[source] != parent[target]).any():
        roots = parent[source], parent[target]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return nodes.assign(component=nodes["node"].to_numpy()[parent])


def _solve_distributed(keys: list[str], edges: DataFrame, stage: Stage) -> DataFrame:
    """Alternate the large-star and small-star steps until every component is a star.

    See Kiveris et al. (2014), "Connected components in MapReduce and beyond". Edges always point
    from the ``high`` to the ``low`` node.
    """
    node_keys = [*keys, "node"]
    high_keys = [*keys, "high"]
    edges = edges.selectExpr(
        *keys, "greatest(source, target) AS high", "least(source, target) AS low"
    ).distinct()
    while True:
        adjacency = edges.selectExpr(
            *keys, "stack(2, high, low, low, high) AS (node, other)"
        )
        nodes = stage(
            adjacency.groupBy(*node_keys).agg(
                F.expr("min(least(node, other)) AS low"), F.count("*").alias("degree")
            )
        )
        if nodes.where("low < node AND degree > 1").isEmpty():
            return nodes.selectExpr(*node_keys, "low AS component")
        large_star = stage(
            adjacency.where("other > node")
            .join(nodes, node_keys)
            .selectExpr(*keys, "other AS high", "low")
        )
        min_neighbours = large_star.groupBy(*high_keys).agg(
            F.min("low").alias("lowest")
        )
        small_star = lookup_join(large_star, min_neighbours, high_keys).selectExpr(
            *keys, "if(low = lowest, high, low) AS high", "lowest AS low"
        )
        edges = stage(small_star.distinct())
