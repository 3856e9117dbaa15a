"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf i stores ``rank * width + i`` for the pair starting at symbol i, and each internal node stores the
minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates
three leaves, and each update propagates to the root in logarithmic time.
"""

from __future__ import annotations

from array import array

import numpy as np

from coursemetrics.llm.keys import KeyIndex

# Pieces up to this length are merged in vectorised batches (forests), with the leaf count capped to fit the CPU cache.
_FOREST_WIDTH = 64
_FOREST_LEAVES = 1 << 16

_TOMBSTONE = -1


class MergeTable:
    """Lookup from token pair to merge rank, built from ``(left, right, merged)`` rows in rank order."""

    def __init__(self, merges: np.ndarray):
        pair_keys = _pair_key(merges[:, 0], merges[:, 1])
        self._index = KeyIndex(pair_keys)
        self.no_rank = self._index.absent
        self.merged = merges[:, 2]
        self.rank_of = dict(zip(pair_keys.tolist(), range(len(merges))))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._index.find(_pair_key(left, right))


def merge_pieces(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges within each piece concatenated in ``symbols`` and return the tokens and new piece lengths."""
    tokens = symbols.astype(np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    width = 2
    while width <= _FOREST_WIDTH:
        length_bucket = np.flatnonzero((lengths > width // 2) & (lengths <= width))
        for batch_start in range(0, len(length_bucket), _FOREST_LEAVES // width):
            batch = length_bucket[batch_start : batch_start + _FOREST_LEAVES // width]
            token_mask = np.arange(width + 1) < lengths[batch, None]
            positions = (starts[batch, None] + np.arange(width + 1))[token_mask]
            padded = np.full(token_mask.shape, _TOMBSTONE)
            padded[token_mask] = tokens[positions]
            tokens[positions] = _merge_forest(padded, table)[token_mask]
        width *= 2
    for start, end in zip(
        starts[lengths > _FOREST_WIDTH], ends[lengths > _FOREST_WIDTH]
    ):
        tokens[start:end] = _merge_tree(tokens[start:end], table)
    remaining = np.flatnonzero(tokens != _TOMBSTONE)
    return tokens[remaining], np.diff(np.searchsorted(remaining, ends), prepend=0)


def _merge_tree(piece: np.ndarray, table: MergeTable) -> array:
    """Apply merges to one long piece. Each merge overwrites the left token and tombstones the right one."""
    length = len(piece)
    width = 1 << (length - 1).bit_length()
    row = np.pad(piece, (0, width + 1 - length), constant_values=_TOMBSTONE)
    tree = memoryview(_build_trees(row[None], table)[0])
    tokens = array("i", row[: length + 1].astype(np.int32).tobytes())
    prev_pos = array("i", range(-1, length))
    next_pos = array("i", range(1, length + 2))

    def get_leaf_value(pos: int) -> int:
        return (
            table.rank_of.get(
                _pair_key(tokens[pos], tokens[next_pos[pos]]), table.no_rank
            )
            * width
            + pos
        )

    while tree[1] < table.no_rank * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        tokens[left], tokens[right] = int(table.merged[rank]), _TOMBSTONE
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (right, left, max(prev_pos[left], 0)):
            node, min_value = width + pos, get_leaf_value(pos)
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])
    return tokens[:length]


def _merge_forest(padded: np.ndarray, table: MergeTable) -> np.ndarray:
    """Vectorised ``_merge_tree`` for a batch of short pieces, one per row, each padded with at least one tombstone."""
    n_pieces = padded.shape[0]
    width = padded.shape[1] - 1
    depth = width.bit_length() - 1
    columns = np.arange(width + 1)
    prev_pos = np.tile(np.maximum(columns - 1, 0), n_pieces)
    next_pos = np.tile(columns + 1, n_pieces)
    forest = _build_trees(padded, table)

    tokens = padded.ravel()
    nodes = forest.ravel()
    active = np.arange(n_pieces)
    while len(active := active[forest[active, 1] < table.no_rank * width]):
        row_start = active * (width + 1)
        tree_start = active * 2 * width
        root = nodes[tree_start + 1]
        left = root & (width - 1)
        right = next_pos[row_start + left]
        previous = prev_pos[row_start + left]
        following = next_pos[row_start + right]
        tokens[row_start + left], tokens[row_start + right] = (
            table.merged[root >> depth],
            _TOMBSTONE,
        )
        next_pos[row_start + left], prev_pos[row_start + following] = following, left
        for pos, rank in (
            (right, table.no_rank),
            (
                left,
                table.ranks(tokens[row_start + left], tokens[row_start + following]),
            ),
            (
                previous,
                table.ranks(
                    tokens[row_start + previous],
                    tokens[row_start + next_pos[row_start + previous]],
                ),
            ),
        ):
            node, min_value = width + pos, rank * width + pos
            for _ in range(depth):
                slot = tree_start + node
                nodes[slot] = min_value
                node = node >> 1
                min_value = np.minimum(min_value, nodes[slot ^ 1])
            nodes[tree_start + 1] = min_value
    return padded


def _build_trees(padded: np.ndarray, table: MergeTable) -> np.ndarray:
    """Build a segment tree for each padded piece, stored as a row in which node n has children 2n and 2n + 1."""
    n_pieces = padded.shape[0]
    width = padded.shape[1] - 1
    forest = np.zeros((n_pieces, 2 * width), np.int64)
    for start in range(0, width, _FOREST_LEAVES):
        end = min(start + _FOREST_LEAVES, width)
        ranks = table.ranks(
            padded[:, start:end].ravel(), padded[:, start + 1 : end + 1].ravel()
        )
        forest[:, width + start : width + end] = ranks.reshape(
            n_pieces, -1
        ) * width + np.arange(start, end)
    for level in reversed(range(width.bit_length() - 1)):
        children = forest[:, 2 << level : 4 << level]
        forest[:, 1 << level : 2 << level] = np.minimum(
            children[:, ::2], children[:, 1::2]
        )
    return forest


def _pair_key(left, right):
    """Pack two token ids into one key. If either is a tombstone, the key is negative and so has no rank."""
    return left << 32 | right
