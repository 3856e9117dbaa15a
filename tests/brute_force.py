"""Brute-force reference implementations of the library's distributed algorithms."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd


def tree_positions(parents: dict[int, int]) -> list[tuple]:
    """Return (node, root, depth, descendant count) for each node by traversing its ancestors."""
    paths_to_root = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        if parents[path[-1]] not in path[:-1]:
            paths_to_root[node] = path
    descendant_counts = Counter(
        ancestor for path in paths_to_root.values() for ancestor in path[1:]
    )
    positions = {
        node: (path[-1], len(path) - 1, descendant_counts[node])
        for node, path in paths_to_root.items()
    }
    return [(node, *positions.get(node, [None] * 3)) for node in parents]


def pagerank(edges: dict[tuple[str, str], int], damping: float) -> list[tuple]:
    """Return (node, weighted out-degree, weighted in-degree, rank) by solving the fixed-point equation."""
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges.get((source, target), 0) for target in nodes] for source in nodes]
    )
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transitions = transitions / transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return list(
        zip(
            nodes,
            weights.sum(axis=1).tolist(),
            weights.sum(axis=0).tolist(),
            ranks.tolist(),
        )
    )


def similar_pairs(sets: dict[int, set], threshold: float) -> list[tuple]:
    pairs = itertools.combinations(sorted(sets), 2)
    scored = [
        (
            a,
            b,
            len(sets[a]),
            len(sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in pairs
    ]
    return [pair for pair in scored if pair[-1] >= threshold]


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive example scores higher than a negative one."""
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )
