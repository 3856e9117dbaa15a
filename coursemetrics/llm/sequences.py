"""Task-local utilities for hashing and comparing the bytes and words of a text."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import xxhash

# Long texts are processed in slices of about this size to bound the size of intermediate arrays.
SLICE_BYTES = 1 << 20

# Fibonacci hashing constant (2**64 / golden ratio). Multiplying by it spreads any change into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Table for ``bytes.translate``: lower-cases A-Z and replaces non-alphanumeric ASCII with spaces.
ALPHANUMERIC = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_WHITE_SPACE = re.compile(rb"\s")


def word_hashes(data: bytes) -> np.ndarray:
    """Split ``data`` on ASCII whitespace and return a 64-bit hash of each word."""
    slice_hashes, start = [], 0
    while True:
        separator = _WHITE_SPACE.search(data, start + SLICE_BYTES)
        words = data[start : separator.start() if separator else None].split()
        slice_hashes.append(
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        )
        if not separator:
            return np.concatenate(slice_hashes)
        start = separator.end()


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each shingle of ``size`` consecutive word hashes. Shorter input gives one shingle; empty input, none."""
    size = max(min(size, len(words)), 1)
    hashes = words[: len(words) - size + 1]
    for offset in range(1, size):
        hashes = (hashes ^ hashes >> np.uint64(29)) * HASH_MULTIPLIER + words[
            offset : offset + len(hashes)
        ]
    return hashes


def byte_windows(data: bytes, width: int) -> np.ndarray:
    """Encode each sliding window of ``width`` bytes (at most eight) as a big-endian integer."""
    count = max(len(data) - width + 1, 0)
    return np.ndarray(count, ">u8", data + bytes(8), strides=1) >> np.uint64(
        64 - 8 * width
    )


def overlapping_slices(data: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, slice)`` pairs that overlap so each window of ``width`` bytes lies in exactly one slice."""
    for offset in range(0, len(data) - width + 1, SLICE_BYTES):
        yield offset, data[offset : offset + SLICE_BYTES + width - 1]


def lcs_length(first: Sequence[Hashable], second: Sequence[Hashable]) -> int:
    """Return the length of the longest common subsequence, using the bit-parallel method of Hyyrö (2004)."""
    position_masks: dict[Hashable, int] = {}
    for index, item in enumerate(first):
        position_masks[item] = position_masks.get(item, 0) | 1 << index
    unmatched = full_mask = (1 << len(first)) - 1
    for item in second:
        matched = unmatched & position_masks.get(item, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(first) - unmatched.bit_count()
