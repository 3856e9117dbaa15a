"""Find the exact byte boundaries of repeated substrings.

A *block* represents all windows that contain the same ``middle``, a hashed substring at ``start``.
These windows differ in how many of the ``before`` and ``after`` context bytes they include. Two blocks
with the same middle share a window if the context bytes inside that window match.

Blocks are range-partitioned and sorted by middle, then compared batch by batch. Regardless of skew,
only the first and last middle of a batch can span other batches. Their windows are deduplicated
within each batch, hash-partitioned into buckets (the ``lane`` column) and compared in a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.sequences import HASH_MULTIPLIER
from coursemetrics.session import shuffle_partitions
from coursemetrics.storage.workspace import Stage

_BATCH_BLOCKS = 4096
_WINDOWS_PER_BUCKET = 4_000_000

_WITNESS_MARKER = -1
_MATCH_MARKER = -1
_PACKED_WINDOWS_SCHEMA = "lane long, keys array<long>, strings array<long>, firsts array<long>, lasts array<long>"


def find_repeated_windows(blocks: DataFrame, flank: int, stage: Stage) -> DataFrame:
    """Return ``(string, first, last)`` ranges of start offsets for windows that also occur in another block.

    ``before`` and ``after`` hold ``flank`` bytes, or fewer at text boundaries. A block with a null
    ``string`` is a witness: other blocks can match it, but its own windows are not reported.
    """
    num_buckets = max(
        shuffle_partitions(blocks.sparkSession),
        blocks.count() * (flank + 1) // _WINDOWS_PER_BUCKET,
    )
    sort_keys = ["middle", F.xxhash64("string", "start")]
    padded = blocks.selectExpr(
        "middle",
        f"ifnull(string, {_WITNESS_MARKER}) AS string",
        "start",
        f"lpad(before, {flank}, X'00') || rpad(after, {flank}, X'00') AS around",
        f"{flank} - length(before) AS first",
        "length(after) AS last",
    )
    sorted_blocks = padded.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    packed_windows = stage(
        sorted_blocks.mapInArrow(
            partial(_compare_batches, flank, num_buckets), _PACKED_WINDOWS_SCHEMA
        )
    )
    cross_batch_matches = (
        packed_windows.filter(f"lane != {_MATCH_MARKER}")
        .groupBy("lane")
        .applyInArrow(_compare_bucket, _PACKED_WINDOWS_SCHEMA)
    )
    matches = packed_windows.filter(f"lane = {_MATCH_MARKER}").union(
        cross_batch_matches
    )
    return matches.selectExpr(
        "inline(arrays_zip(strings, firsts, lasts)) AS (string, first, last)"
    )


def _compare_batches(
    flank: int, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_table, bucket_table = np.random.default_rng(0).integers(
        0, 2**64, (2, 2 * flank, 256), np.uint64
    )
    for batch in (
        full_batch.slice(i, _BATCH_BLOCKS)
        for full_batch in batches
        for i in range(0, len(full_batch), _BATCH_BLOCKS)
    ):
        _, group_ids, group_sizes = np.unique(
            batch["middle"].to_numpy(), return_inverse=True, return_counts=True
        )
        has_non_witness = (
            np.bincount(group_ids, batch["string"].to_numpy() != _WITNESS_MARKER) > 0
        )
        boundary_rows = (group_ids == group_ids[0]) | (group_ids == group_ids[-1])
        is_candidate = boundary_rows | (has_non_witness & (group_sizes > 1))[group_ids]
        batch = batch.filter(is_candidate)
        boundary_rows = np.flatnonzero(boundary_rows[is_candidate])
        string_ids = batch["string"].to_numpy()
        base_offsets = batch["start"].to_numpy() - flank

        keys = _hash_windows(batch, key_table)
        in_bounds = _in_bounds_mask(batch, flank)
        has_earlier, has_later = _find_duplicate_keys(keys)
        is_repeated = (has_earlier | has_later) & in_bounds
        run_edges = np.diff(
            is_repeated & (string_ids != _WITNESS_MARKER),
            axis=0,
            prepend=False,
            append=False,
        )
        rows, shifts = (indices.reshape(-1, 2).T for indices in np.nonzero(run_edges.T))
        yield _pack_windows(
            None,
            None,
            string_ids[rows[0]],
            base_offsets[rows[0]] + shifts[0],
            base_offsets[rows[0]] + shifts[1] - 1,
        )

        shifts, boundary_indices = np.nonzero(
            (in_bounds & ~has_earlier)[:, boundary_rows]
        )
        bucket_hashes = _hash_windows(batch.take(boundary_rows), bucket_table)[
            shifts, boundary_indices
        ] >> np.uint64(1)
        rows = boundary_rows[boundary_indices]
        starts = base_offsets[boundary_rows[boundary_indices]] + shifts
        pending_ids = np.where(
            is_repeated[shifts, rows], _WITNESS_MARKER, string_ids[rows]
        )
        yield _pack_windows(
            bucket_hashes.view(np.int64) % lanes,
            keys[shifts, rows].view(np.int64),
            pending_ids,
            starts,
            starts,
        )


def _compare_bucket(parcels: pa.Table) -> pa.Table:
    keys, string_ids, starts = (
        pc.list_flatten(parcels[name]).to_numpy()
        for name in ("keys", "strings", "firsts")
    )
    is_match = np.logical_or(*_find_duplicate_keys(keys)) & (
        string_ids != _WITNESS_MARKER
    )
    return pa.Table.from_batches(
        [
            _pack_windows(
                None, None, string_ids[is_match], starts[is_match], starts[is_match]
            )
        ]
    )


def _hash_windows(blocks: pa.RecordBatch, table: np.ndarray) -> np.ndarray:
    """Hash the window at each shift of each block, combining its middle with a tabulation hash of its context bytes.

    Bytes outside the text are padding. A window that includes padding hashes differently from any complete window.
    """
    flank = len(table) // 2
    context_bytes = (
        np.frombuffer(b"".join(blocks["around"].to_pylist()), np.uint8)
        .reshape(len(blocks), 2 * flank)
        .T
    )
    prefix_sums = np.zeros((2 * flank + 1, len(blocks)), np.uint64)
    for position in range(2 * flank):
        prefix_sums[position + 1] = (
            prefix_sums[position] + table[position][context_bytes[position]]
        )
    middle_hashes = blocks["middle"].to_numpy().view(np.uint64) * HASH_MULTIPLIER
    return (
        prefix_sums[flank:]
        - prefix_sums[: flank + 1]
        + middle_hashes
        + _in_bounds_mask(blocks, flank)
    )


def _in_bounds_mask(blocks: pa.RecordBatch, flank: int) -> np.ndarray:
    shifts = np.arange(flank + 1)[:, None]
    return (blocks["first"].to_numpy() <= shifts) & (
        shifts <= blocks["last"].to_numpy()
    )


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two duplicate masks along the last axis: all but the first occurrence of each key, and all but the last.

    The order among equal keys is unspecified.
    """
    order = np.argsort(keys)
    sorted_keys = np.take_along_axis(keys, order, -1)
    adjacent_equal = sorted_keys[..., 1:] == sorted_keys[..., :-1]
    has_earlier, has_later = np.zeros((2, *keys.shape), bool)
    np.put_along_axis(has_earlier, order[..., 1:], adjacent_equal, -1)
    np.put_along_axis(has_later, order[..., :-1], adjacent_equal, -1)
    return has_earlier, has_later


def _pack_windows(
    lanes: np.ndarray | None, keys: np.ndarray | None, *windows: np.ndarray
) -> pa.RecordBatch:
    """Pack windows into one row of arrays per bucket, since a row per window would cost more than the comparison."""
    if lanes is None:
        lanes = keys = np.full(len(windows[0]), _MATCH_MARKER)
    order = np.argsort(lanes, kind="stable")
    bucket_ids, bucket_starts = np.unique(lanes[order], return_index=True)
    offsets = pa.array(np.append(bucket_starts, len(lanes)), pa.int32())
    list_arrays = (
        pa.ListArray.from_arrays(offsets, pa.array(values[order], pa.int64()))
        for values in (keys, *windows)
    )
    return pa.record_batch(
        [pa.array(bucket_ids, pa.int64()), *list_arrays],
        ["lane", "keys", "strings", "firsts", "lasts"],
    )
