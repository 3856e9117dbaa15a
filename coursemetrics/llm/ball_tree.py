"""Exact maximum inner-product search over sparse non-negative integer vectors, using a ball tree.

Each node is a ball around the centroid of its rows, so a row's score is at most the centroid's score plus the
query norm times the radius. See Ram and Gray (2012), "Maximum inner-product search using cone trees".
Sparsity tightens this bound in two ways: only query terms that occur in the node contribute, and each
term has its own radius, which is usually much smaller than the radius of the ball.

Centroids are rounded to integers before radii are computed, so their scores are exact. Floating-point results
are padded by more than their rounding error and rounded up, so a bound never underestimates a score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from coursemetrics.llm.keys import KeyIndex
from coursemetrics.llm.ragged import positions_in_runs, expand_ranges
from coursemetrics.llm.searching import TopKAccumulator

LEAF_ROWS = 8

# Number of highest-bound nodes expanded per query in each step. A step processes all queries as one batch.
_NODES_PER_STEP = 16

# Exceeds the relative error of summing 2**31 doubles.
_TOLERANCE = 2.0**-20

_ROOT = 1


class SparseVectors(NamedTuple):
    """Vectors in CSR format: vector ``n`` is the slice ``offsets[n]:offsets[n + 1]`` of ``terms`` and ``values``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class BallTree:
    """A balanced ball tree over ``vectors``. The children of node ``n`` are ``2n`` and ``2n + 1``.

    A *cell* is a (node, term) pair where the term occurs in at least one of the node's rows.
    """

    def __init__(
        self, vectors: SparseVectors, ids: np.ndarray, leaf_rows: int = LEAF_ROWS
    ):
        depth = ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()
        self._first_leaf = _ROOT << depth
        self._radii = np.zeros(2 * self._first_leaf)
        by_term = np.argsort(
            vectors.terms.astype(np.min_scalar_type(vectors.terms.max(initial=0))),
            kind="stable",
        )
        rows = np.repeat(np.arange(len(ids)), np.diff(vectors.offsets))[by_term]
        terms = vectors.terms[by_term]
        values = vectors.values[by_term].astype(np.int64)
        nodes = np.full(len(ids), _ROOT, np.min_scalar_type(len(self._radii)))
        sq_norms = np.bincount(rows, values.astype(float) ** 2, len(ids))

        cells = []
        for remaining in range(depth, -1, -1):
            by_node = np.argsort(nodes[rows], kind="stable")
            rows = rows[by_node]
            terms = terms[by_node]
            values = values[by_node]
            level = _Level(nodes, sq_norms, rows, terms, values)
            centroids = (
                np.add.reduceat(values, level.starts)
                // np.bincount(nodes)[level.keys >> 32]
            )
            cells.append(
                (
                    level.keys,
                    centroids,
                    np.maximum.reduceat(values, level.starts) - centroids,
                )
            )
            distances = level.distances(centroids)
            np.maximum.at(self._radii, nodes, distances)
            nodes = level.children(distances) if remaining else nodes

        keys, self._centroids, self._term_radii = map(np.concatenate, zip(*cells))
        self._cells = KeyIndex(keys)
        self._first_leaf_cell = len(keys) - len(level.keys)
        by_leaf = np.argsort(nodes, kind="stable")
        self._ids, self._leaf_starts = ids[by_leaf], np.searchsorted(
            nodes[by_leaf], range(len(self._radii) + 1)
        )
        self._postings = SparseVectors(
            np.append(level.starts, len(rows)), np.argsort(by_leaf)[rows], values
        )

    def search(self, queries: SparseVectors, top_k: TopKAccumulator) -> int:
        """Pass ``top_k`` every row that could rank in a query's top k, and return the number of pairs scored."""
        query_idx = np.arange(len(queries.offsets) - 1)
        nodes = np.full_like(query_idx, _ROOT)
        frontier = np.stack([query_idx, nodes, self.bounds(queries, query_idx, nodes)])
        num_scored = 0
        while (frontier := frontier[:, frontier[2] >= top_k.floors[frontier[0]]]).size:
            frontier = frontier[:, np.lexsort([-frontier[2], frontier[0]])]
            is_top = positions_in_runs(frontier[0]) < _NODES_PER_STEP
            is_leaf = frontier[1] >= self._first_leaf
            candidates = self._scores(queries, *frontier[:2, is_top & is_leaf])
            top_k.offer(*candidates)
            num_scored += len(candidates[0])

            query_idx, parents = np.repeat(frontier[:2, is_top & ~is_leaf], 2, axis=1)
            nodes = 2 * parents + np.arange(len(parents)) % 2
            frontier = np.concatenate(
                [
                    frontier[:, ~is_top],
                    [query_idx, nodes, self.bounds(queries, query_idx, nodes)],
                ],
                1,
            )
        return num_scored

    def bounds(
        self, queries: SparseVectors, query_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return, for each (query, node) pair, an upper bound on the score of any row in the node's subtree."""
        pairs, weights, cells = self._shared_cells(queries, query_idx, nodes)
        norms = np.sqrt(np.bincount(pairs, weights.astype(float) ** 2, len(nodes)))
        ball_slack = np.ceil(
            np.minimum(norms * self._radii[nodes] * (1 + _TOLERANCE), 2.0**62)
        ).astype(np.int64)
        term_slack = _sum_by_group(pairs, weights * self._term_radii[cells], len(nodes))
        return _sum_by_group(
            pairs, weights * self._centroids[cells], len(nodes)
        ) + np.minimum(ball_slack, term_slack)

    def ids_below(self, node: int) -> np.ndarray:
        num_leaves = self._first_leaf >> node.bit_length() - 1
        return self._ids[
            self._leaf_starts[node * num_leaves] : self._leaf_starts[
                (node + 1) * num_leaves
            ]
        ]

    def _scores(
        self, queries: SparseVectors, query_idx: np.ndarray, leaves: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return, for each (query, leaf) pair, the query index, exact score and id of every row in the leaf."""
        positions, row_pairs = expand_ranges(
            self._leaf_starts[leaves], self._leaf_starts[leaves + 1]
        )
        shifts = (
            np.searchsorted(row_pairs, np.arange(len(leaves)))
            - self._leaf_starts[leaves]
        )
        pairs, weights, cells = self._shared_cells(queries, query_idx, leaves)
        offsets, rows, values = self._postings
        entries, hits = expand_ranges(
            offsets[cells - self._first_leaf_cell],
            offsets[cells - self._first_leaf_cell + 1],
        )
        scores = _sum_by_group(
            shifts[pairs][hits] + rows[entries],
            weights[hits] * values[entries],
            len(positions),
        )
        return query_idx[row_pairs], scores, self._ids[positions]

    def _shared_cells(
        self, queries: SparseVectors, query_idx: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the pair index, query weight and cell index of each term that a query shares with its node."""
        entries, pairs = expand_ranges(
            queries.offsets[query_idx], queries.offsets[query_idx + 1]
        )
        cells = self._cells.find(nodes[pairs] << 32 | queries.terms[entries])
        shared = np.flatnonzero(cells != self._cells.absent)
        return pairs[shared], queries.values[entries[shared]], cells[shared]


class _Level:
    """All nodes at one depth, built from row entries sorted by node and term. A *point* has one value per cell."""

    def __init__(
        self,
        nodes: np.ndarray,
        sq_norms: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        values: np.ndarray,
    ):
        self._nodes = nodes
        self._squares = sq_norms
        self._rows = rows
        self._values = values.astype(float)
        keys = nodes[rows].astype(np.int64) << 32 | terms
        is_cell_start = np.diff(keys, prepend=0) != 0
        self.starts = np.flatnonzero(is_cell_start)
        self._cells = np.cumsum(is_cell_start) - 1
        self.keys = keys[self.starts]

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Return an upper bound on each row's distance from its node's ``point``."""
        point_sq_norms = np.bincount(
            self.keys >> 32, point.astype(float) ** 2, int(self._nodes.max()) + 1
        )[self._nodes]
        return np.sqrt(
            (self._squares + point_sq_norms) * (1 + _TOLERANCE)
            - 2 * self._products(point)
        )

    def children(self, distances: np.ndarray) -> np.ndarray:
        """Assign each row to a child node, splitting at the median along the line between two distant pivot rows."""
        first_pivot = self._farthest(distances)
        second_pivot = self._farthest(self.distances(first_pivot))
        order = np.lexsort([self._products(second_pivot - first_pivot), self._nodes])
        is_right_child = (
            2 * positions_in_runs(self._nodes[order])
            >= np.bincount(self._nodes)[self._nodes[order]]
        )
        return 2 * self._nodes + is_right_child[np.argsort(order)]

    def _farthest(self, distances: np.ndarray) -> np.ndarray:
        order = np.lexsort([-distances, self._nodes])
        pivot_entries = np.flatnonzero(
            (positions_in_runs(self._nodes[order]) == 0)[np.argsort(order)][self._rows]
        )
        return np.bincount(
            self._cells[pivot_entries], self._values[pivot_entries], len(self.keys)
        )

    def _products(self, point: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * point[self._cells], len(self._nodes)
        )


def _sum_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum ``values`` by group in integer arithmetic; ``bincount`` would convert them to floats."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, groups, values)
    return sums
