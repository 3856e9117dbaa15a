"""Batched byte-level BPE encoding that replays a ranked vocabulary's merges in training order.

All pieces share one linked list of tokens. An inverted index maps each merge to the positions of the token
pairs it applies to. Merges are applied in rank order, each at all its positions, and only the two pairs
adjacent to a merged token are looked up again. Cost scales with the number of merges, not with piece length.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coursemetrics.llm.keys import KeyIndex, distinct_keys
from coursemetrics.llm.ragged import (
    flatten_bytes,
    build_list_array,
    lengths_to_offsets,
    positions_in_runs,
)

_NONE = -1


@dataclass(frozen=True)
class MergeRanks:
    """A byte-level BPE vocabulary in which a token's rank is also its id.

    ``spellings`` holds each token's bytes and ``byte_ids`` each byte's token id. ``pairs`` holds every token
    pair that concatenates to another token, and ``merged`` the id of that token.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> MergeRanks:
        """Read a tiktoken rank file on the driver; the ranks are shipped to executors with their tasks."""
        with open(path, "rb") as file:
            return cls.of(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, file))
                }
            )

    @classmethod
    def of(cls, vocab: Mapping[bytes, int]) -> MergeRanks:
        if any(bytes([byte]) not in vocab for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = [
            (vocab[token[:split]] << 32 | vocab[token[split:]], rank)
            for token, rank in vocab.items()
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        ]
        token_by_rank = {rank: token for token, rank in vocab.items()}
        token_bytes = pa.array(
            [token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        byte_ids = np.array([vocab[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            token_bytes, byte_ids, *np.array(merges, np.int64).reshape(-1, 2).T.copy()
        )


def replay_merges(pieces: pa.Array, ranks: MergeRanks) -> pa.ListArray:
    """Encode non-empty ``pieces`` as lists of token ids. Pieces already in the vocabulary skip merging."""
    data, offsets = flatten_bytes(pieces)
    vocab_ids = pc.index_in(pieces, ranks.spellings).fill_null(_NONE).to_numpy()
    in_vocab = np.repeat(vocab_ids != _NONE, np.diff(offsets))
    # Append a sentinel position with no token, which both ends of every piece link to.
    tokens = np.append(np.where(in_vocab, _NONE, ranks.byte_ids[data]), _NONE).astype(
        np.int32
    )
    tokens[offsets[:-1][vocab_ids != _NONE]] = vocab_ids[vocab_ids != _NONE]
    next_pos, prev_pos = (
        np.arange(step, len(tokens) + step, dtype=np.int32) for step in (1, -1)
    )
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[-1] = len(data)

    index = _PairIndex(ranks, len(tokens))
    index.enter(np.arange(len(tokens), dtype=np.int32), tokens, tokens[next_pos])
    for rank, left_pos in index.in_rank_order():
        # When occurrences overlap, as in "aaa", merge every other one, starting from the left.
        run_ids = np.cumsum(np.append(True, next_pos[left_pos[:-1]] != left_pos[1:]))
        left_pos = (
            left_pos
            if run_ids[-1] == len(left_pos)
            else left_pos[positions_in_runs(run_ids) % 2 == 0]
        )
        right_pos = next_pos[left_pos]
        tokens[left_pos], tokens[right_pos] = rank, _NONE
        next_pos[left_pos], prev_pos[next_pos[right_pos]] = (
            next_pos[right_pos],
            left_pos,
        )
        changed_pos = np.concatenate([prev_pos[left_pos], left_pos])
        index.withdraw(right_pos)
        index.enter(changed_pos, tokens[changed_pos], tokens[next_pos[changed_pos]])
    return build_list_array(
        tokens[tokens != _NONE], np.diff(lengths_to_offsets(tokens != _NONE)[offsets])
    )


class _PairIndex:
    """Inverted index from each pending merge to the start positions of its token pairs.

    Uses lazy deletion: an entry invalidated by an adjacent merge stays in its list and is skipped when popped.
    """

    def __init__(self, ranks: MergeRanks, size: int):
        self._pairs = KeyIndex(ranks.pairs)
        self._merged = np.append(ranks.merged, _NONE).astype(np.int32)
        self._due = np.full(size, _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []

    def enter(
        self, positions: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> None:
        pair_ranks = self._due[positions] = self._merged[
            self._pairs.find(left_ids.astype(np.int64) << 32 | right_ids)
        ]
        order = np.argsort(pair_ranks)
        pair_ranks = pair_ranks[order]
        positions = positions[order]
        starts = np.flatnonzero(
            pair_ranks != np.append(_NONE, pair_ranks[:-1])
        ).tolist()
        for rank, start, end in zip(
            pair_ranks[starts].tolist(), starts, [*starts[1:], len(pair_ranks)]
        ):
            if rank not in self._positions:
                heapq.heappush(self._waiting, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def withdraw(self, positions: np.ndarray) -> None:
        self._due[positions] = _NONE

    def in_rank_order(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the rank of each applicable merge and the sorted positions of its pairs."""
        last_rank = _NONE
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            candidates = np.concatenate(self._positions.pop(rank))
            if len(
                positions := distinct_keys(candidates[self._due[candidates] == rank])
            ):
                if rank < last_rank:
                    raise ValueError(
                        f"token {rank} ranks before its part {last_rank}; no training gives such ranks"
                    )
                last_rank = rank
                yield rank, positions
