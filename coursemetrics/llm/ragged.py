"""Ragged arrays: variable-length lists stored as a flat values array plus offsets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def concat_into_lists(
    parts: pa.ListArray, counts: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Concatenate consecutive ``parts``, using ``counts[i]`` of them for output list ``i``."""
    return pa.ListArray.from_arrays(
        parts.offsets.take(lengths_to_offsets(counts)), parts.values
    )


def list_lengths(list_array: pa.ListArray) -> np.ndarray:
    return list_array.value_lengths().fill_null(0).to_numpy()


def list_parent_indices(list_array: pa.ListArray) -> np.ndarray:
    """Return the index of the list that contains each flattened value."""
    return np.repeat(np.arange(len(list_array)), list_lengths(list_array))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all integers in the ``[start, end)`` ranges, and the index of the range each belongs to."""
    range_indices = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(ends - starts)[:-1])[range_indices],
        range_indices,
    )


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position within its run of equal keys. ``keys`` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_varints(list_array: pa.ListArray) -> pa.Array:
    """Encode each list of integers in [0, 2**31) as varints: seven data bits per byte plus a high continuation bit."""
    values = list_array.flatten().to_numpy().astype(np.int32)
    offsets = lengths_to_offsets(
        1 + sum((values >= 1 << bits).view(np.int8) for bits in range(7, 31, 7))
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values & 0x7F
        pending = np.flatnonzero(values > 0x7F)
        data[positions[pending]] |= 0x80
        values, positions = values[pending] >> 7, positions[pending] + 1
    return build_binary_array(
        data, offsets[lengths_to_offsets(list_lengths(list_array))]
    )


def from_varints(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(packed)
    ends = np.flatnonzero(data <= 0x7F)
    values = data[ends].astype(np.int32)
    byte_lengths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, byte_lengths.max(initial=0)):
        pending = np.flatnonzero(byte_lengths > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[ends[pending] - offset_from_end] & 0x7F
        )
    return build_list_array(values, np.diff(np.searchsorted(ends, offsets)))
