"""Root, depth and subtree size of every node in a forest, computed by pointer doubling.

At jump distance R, each node stores its ancestor ``top`` R levels up (or its root, if closer), the ``depth``
below that ancestor, and the ``size`` of its subtree down to R - 1 levels. Each iteration doubles R, so the
number of iterations is logarithmic in the tree height. Nodes in or below a cycle never resolve to a root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.operators.groups import MAX_ROWS_PER_TASK, solve_per_group
from coursemetrics.storage.workspace import Stage, stage_and_observe


def tree_positions(
    nodes: DataFrame, keys: Sequence[str], max_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute ``root``, ``depth`` and ``descendants`` for each ``(keys, node, parent)`` row.

    Ids must be non-null bigints. A node is a root if it is its own parent or its parent is not in its
    group. All three columns are null for nodes without a root.
    """
    keys = list(keys)
    schema = "node bigint, top bigint, rooted boolean, depth bigint, size bigint"
    positions = solve_per_group(
        nodes,
        keys,
        partial(_solve_local, keys),
        partial(_solve_distributed, keys),
        schema,
        max_rows,
    )
    return positions.selectExpr(
        *keys,
        "node",
        "if(rooted, top, NULL) AS root",
        "if(rooted, int(depth), NULL) AS depth",
        "if(rooted, size - 1, NULL) AS descendants",
    )


def _solve_local(keys: list[str], nodes: pd.DataFrame) -> pd.DataFrame:
    node_idx = np.arange(len(nodes))
    index = pd.MultiIndex.from_frame(nodes[[*keys, "node"]])
    parent_idx = index.get_indexer(pd.MultiIndex.from_frame(nodes[[*keys, "parent"]]))
    ancestor_idx = np.where(parent_idx < 0, node_idx, parent_idx)
    is_root = ancestor_idx == node_idx
    depth = (~is_root).astype(np.int64)
    size = np.ones(len(nodes), np.int64)
    jump = 1
    while (is_root[ancestor_idx] & (depth == jump)).any():
        is_full_jump = depth == jump
        size = size + np.bincount(
            ancestor_idx[is_full_jump], size[is_full_jump], len(nodes)
        ).astype(np.int64)
        ancestor_idx, depth, jump = (
            ancestor_idx[ancestor_idx],
            depth + depth[ancestor_idx],
            2 * jump,
        )
    return nodes[[*keys, "node"]].assign(
        top=nodes["node"].to_numpy()[ancestor_idx],
        rooted=is_root[ancestor_idx],
        depth=depth,
        size=size,
    )


def _solve_distributed(keys: list[str], nodes: DataFrame, stage: Stage) -> DataFrame:
    parent_lookup = nodes.selectExpr(*keys, "node AS parent", "true AS present")
    edges = stage(
        nodes.join(parent_lookup, [*keys, "parent"], "left").selectExpr(
            *keys, "node", "if(present, parent, node) AS top"
        )
    )
    root_flags = edges.selectExpr(*keys, "node AS top", "node = top AS rooted")
    state = edges.join(root_flags, [*keys, "top"]).selectExpr(
        "*", "bigint(node != top) AS depth", "1L AS size"
    )
    jump = 1
    while True:
        is_full_jump = F.col("depth") == jump
        state, active_count = stage_and_observe(
            stage, state, F.count_if(F.col("rooted") & is_full_jump)
        )
        if not active_count:
            return state
        size_increments = (
            state.where(is_full_jump)
            .groupBy(*keys, F.col("top").alias("node"))
            .agg(F.sum("size").alias("gain"))
        )
        ancestors = state.selectExpr(
            *keys, "node AS top", "struct(top, rooted, depth) AS up"
        )
        updated_nodes = (
            state.where("NOT rooted")
            .join(ancestors, [*keys, "top"])
            .selectExpr(
                *keys,
                "node",
                "up.top",
                "up.rooted",
                "depth + up.depth AS depth",
                "size",
            )
        )
        state = (
            updated_nodes.unionByName(state.where("rooted"))
            .join(size_increments, [*keys, "node"], "left")
            .selectExpr(
                *keys,
                "node",
                "top",
                "rooted",
                "depth",
                "size + zeroifnull(gain) AS size",
            )
        )
        jump *= 2
