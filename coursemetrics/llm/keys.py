"""Vectorised operations on 64-bit keys: task-local lookups and corpus-wide counts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.frames import use_small_batches
from coursemetrics.llm.sequences import HASH_MULTIPLIER

# A task counts keys in blocks of this size, and flushes its partial counts at this many distinct keys.
_BLOCK_KEYS = 1 << 21

# Bloom filter size: bits per key, capped at 32 MB in total.
_SIEVE_BITS_PER_KEY, _MAX_SIEVE_BITS = 16, 1 << 28


class KeyIndex:
    """A linear-probing hash table that maps distinct keys to their indices, with vectorised lookups.

    Earlier keys need fewer probes, so put the most frequent keys first.
    """

    def __init__(self, keys: np.ndarray):
        self.absent = len(keys)
        self._keys = np.append(keys.view(np.uint64), np.uint64(0))
        self._bits = len(keys).bit_length() + 2
        self._places = np.full((1 << self._bits) + len(keys), self.absent, np.int32)
        pending = np.arange(len(keys))[::-1]
        slots = self._slots(self._keys[pending])
        while len(pending):
            is_free = self._places[slots] == self.absent
            self._places[slots[is_free]] = pending[is_free]
            collided = self._places[slots] != pending
            pending = pending[collided]
            slots = slots[collided] + 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or ``absent`` if it is not found."""
        keys = keys.view(np.uint64)
        slots = self._slots(keys)
        indices = self._places[slots].astype(np.int64)
        pending = np.flatnonzero(
            (indices != self.absent) & (self._keys[indices] != keys)
        )
        while len(pending):
            slots[pending] += 1
            candidates = indices[pending] = self._places[slots[pending]]
            pending = pending[
                (candidates != self.absent) & (self._keys[candidates] != keys[pending])
            ]
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * HASH_MULTIPLIER >> np.uint64(64 - self._bits)).view(np.int64)


def count_keys(
    df: DataFrame, extract_keys: Callable[..., Iterable[np.ndarray]]
) -> DataFrame:
    """Return ``(key, count)`` across all key arrays that ``extract_keys`` yields from each row's values.

    Tasks pre-aggregate their counts, so a frequent key costs one shuffled row per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        keys = counts = empty = np.empty(0, np.int64)
        for block in _iter_key_blocks(
            array.view(np.int64) for row in rows for array in extract_keys(*row)
        ):
            block_keys, block_counts = np.unique(block, return_counts=True)
            keys, inverse = np.unique(
                np.concatenate([keys, block_keys]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, block_counts])
            ).astype(np.int64)
            if len(keys) >= _BLOCK_KEYS:
                yield pa.record_batch({"key": keys, "count": counts})
                keys = counts = empty
        yield pa.record_batch({"key": keys, "count": counts})

    use_small_batches(df.sparkSession)
    return (
        df.mapInArrow(count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Pre-filter wide rows before a join, keeping those whose ``key`` is in ``keys_df`` plus a few false positives.

    Uses a Bloom filter of bounded size. If there are enough keys to saturate it, ``df`` is returned unfiltered.
    """
    num_keys = keys_df.count()
    if num_keys > _MAX_SIEVE_BITS:
        return df
    bitset = np.zeros(
        min(num_keys * _SIEVE_BITS_PER_KEY, _MAX_SIEVE_BITS) // 64 + 1, np.int64
    )
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * len(bitset))).alias("bit")
    word_mask = F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS ones")
    nonzero_words = (
        keys_df.select(bit_index)
        .groupBy(F.expr("int(bit DIV 64) AS word"))
        .agg(word_mask)
        .toArrow()
    )
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["ones"].to_numpy()

    def might_contain(bit_indices: pa.Array) -> pa.Array:
        return pa.array(
            bitset[bit_indices.to_numpy() // 64] >> bit_indices.to_numpy() % 64 & 1 == 1
        )

    return df.filter(F.arrow_udf(might_contain, "boolean")(bit_index))


def distinct_keys(keys: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``keys``. Several times faster than ``numpy.unique`` on the keys of a single text."""
    sorted_keys = np.sort(keys, axis=None)
    return np.concatenate(
        [sorted_keys[:1], sorted_keys[1:][sorted_keys[1:] != sorted_keys[:-1]]]
    )


def _iter_key_blocks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        size += len(array)
        if size >= _BLOCK_KEYS:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)
