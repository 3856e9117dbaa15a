"""Context-triggered piecewise hashing (fuzzy hashing): short fingerprints that stay similar when a text is edited.

A rolling hash splits the text into chunks at boundaries that depend only on the last few bytes, and each
chunk is hashed to one character. See Kornblum (2006), "Identifying almost identical files using context
triggered piecewise hashing".
"""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.frames import make_batched_udf
from coursemetrics.llm.sequences import (
    HASH_MULTIPLIER,
    byte_windows,
    lcs_length,
    overlapping_slices,
)

SIGNATURE_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)
ROLLING_WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3

# The block size targets 50-100% of the usual chunk count, and is adjusted if the count falls outside these limits.
FEWEST_PIECES = 16
USUAL_PIECES = 64
MOST_PIECES = 160

# Unrelated signatures share a fifth of their characters by chance, but rarely a substring this long.
MIN_COMMON_SUBSTRING = 4


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or overwrite the ``fingerprint`` column, computed over each full text. All rows are preserved."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Return ``block:fine:coarse``: the block size and the full text's signatures at that size and twice that size.

    Identical texts have identical fingerprints. Null and empty texts yield ``3::``.
    """
    return make_batched_udf(fingerprint_of, "string")(
        F.coalesce(text.cast("string"), F.lit("")).cast("binary")
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the edit-distance similarity of two fingerprints, from 0 to 1, at their shared block sizes.

    The result is 1 for identical fingerprints, 0 if they share no block size, and null if either is null.
    """
    return make_batched_udf(likeness_of, "double")(first, second)


def fingerprint_of(data: bytes) -> str:
    block_size = MIN_BLOCK_SIZE
    while block_size * USUAL_PIECES < len(data):
        block_size *= 2
    boundaries, hashes = _find_trigger_points(data, block_size)
    while len(boundaries) < FEWEST_PIECES and block_size > MIN_BLOCK_SIZE:
        block_size //= 2
        boundaries, hashes = _find_trigger_points(data, block_size)
    while True:
        is_coarse = hashes < 2**64 // (2 * block_size)
        if len(boundaries) <= MOST_PIECES:
            return f"{block_size}:{_compute_signature(data, boundaries, block_size)}:{_compute_signature(data, boundaries[is_coarse], 2 * block_size)}"
        block_size = 2 * block_size
        boundaries = boundaries[is_coarse]
        hashes = hashes[is_coarse]


def likeness_of(first: str | None, second: str | None) -> float | None:
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    first_sigs = _parse_signatures(first)
    second_sigs = _parse_signatures(second)
    return max(
        (
            _signature_similarity(first_sigs[size], second_sigs[size])
            for size in first_sigs
            if size in second_sigs
        ),
        default=0.0,
    )


def _find_trigger_points(data: bytes, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values where the rolling hash is below the threshold, one per ``block_size`` on average."""
    boundaries = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    for offset, segment in overlapping_slices(
        bytes(ROLLING_WINDOW_BYTES - 1) + data, ROLLING_WINDOW_BYTES
    ):
        rolling_hashes = ~byte_windows(segment, ROLLING_WINDOW_BYTES) * HASH_MULTIPLIER
        trigger_indices = np.flatnonzero(rolling_hashes < 2**64 // block_size)
        boundaries.append(trigger_indices + offset + 1)
        hashes.append(rolling_hashes[trigger_indices])
    return np.concatenate(boundaries), np.concatenate(hashes)


def _compute_signature(data: bytes, boundaries: np.ndarray, block_size: int) -> str:
    chunks = [
        data[start:end]
        for start, end in pairwise([0, *boundaries.tolist(), len(data)])
        if start < end
    ]
    return "".join(
        [
            SIGNATURE_ALPHABET[
                xxhash.xxh3_64_intdigest(chunk, block_size) % len(SIGNATURE_ALPHABET)
            ]
            for chunk in chunks
        ]
    )


def _parse_signatures(text: str) -> dict[int, str]:
    block_size, fine, coarse = text.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(first: str, second: str) -> float:
    """Return one minus the normalised edit distance, counting a substitution as a deletion plus an insertion."""
    min_match_length = min(MIN_COMMON_SUBSTRING, max(len(first), len(second)) // 4 + 1)
    if not any(
        first[start : start + min_match_length] in second
        for start in range(len(first) - min_match_length + 1)
    ):
        return 0.0
    total_length = len(first) + len(second)
    distance = total_length - 2 * lcs_length(first, second)
    return 1 - distance / total_length
