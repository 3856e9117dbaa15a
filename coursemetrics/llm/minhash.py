"""Shingling, MinHash signatures, LSH banding and similar-pair search within a bounded batch of texts.

See Broder (1997), "On the resemblance and containment of documents".
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from coursemetrics.llm.keys import distinct_keys
from coursemetrics.llm.ragged import expand_ranges
from coursemetrics.llm.sequences import shingle_hashes, word_hashes

_SHINGLE_BATCH_SIZE = 256

# A pair passes the signature filter if its agreement is at most this many standard deviations below the threshold.
_SIGNATURE_TOLERANCE = 5.5


class MinHash:
    """MinHash LSH over shingles of ``shingle_words`` words. Texts match at a Jaccard similarity >= ``threshold``.

    A pair with similarity s collides in none of the ``bands`` with probability ``(1 - s ** band_rows) ** bands``:
    with the defaults, 3 in a million at 0.8 and 7 in a billion at 0.85. Lower thresholds need fewer rows per band.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        bands: int = 32,
        band_rows: int = 5,
        seed: int = 0,
    ):
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        self.bands = bands
        n_hashes = bands * band_rows
        self.min_agreement = n_hashes * threshold - _SIGNATURE_TOLERANCE * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        coefficients = np.random.default_rng(seed).integers(
            0, 2**64, (3, n_hashes), np.uint64
        )
        self._factors, self._offsets, self._band_factors = coefficients

    def shingles(self, data: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles, after lowercasing A-Z."""
        return distinct_keys(
            shingle_hashes(word_hashes(data.lower()), self.shingle_words)
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature using multiply-add-shift hashes, which are universal on 32-bit keys."""
        keys = shingles[:, None] >> np.uint64(32)
        min_hashes = np.full(len(self._factors), 2**64 - 1, np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashes = keys[start : start + _SHINGLE_BATCH_SIZE] * self._factors
            hashes += self._offsets
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes >> np.uint64(32)).astype(np.uint32)

    def sketch(self, data: bytes) -> tuple[int, np.ndarray]:
        """Return a text's shingle count and its LSH bucket in each band. A text with no words has no buckets."""
        shingles = self.shingles(data)
        buckets = (
            (self.signature(shingles) * self._band_factors)
            .reshape(self.bands, -1)
            .sum(axis=1)
        )
        return (
            len(shingles),
            buckets.view(np.int64)[: self.bands if len(shingles) else 0],
        )

    def evidence(self, data: bytes) -> tuple[bytes, bytes]:
        """Return a text's signature and shingles, serialised for ``spanning_links``."""
        shingles = self.shingles(data)
        return self.signature(shingles).tobytes(), shingles.tobytes()

    def spanning_links(
        self,
        signatures: Sequence[bytes],
        shingles: Sequence[bytes],
        components: np.ndarray,
        is_probe: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges, as index pairs, that connect each probe text to all of its matches.

        Texts already connected, by ``components`` or by an earlier edge, are not compared, so a cluster of
        near duplicates costs about one exact comparison per text. Pages that share a template can be false
        positives of the signature filter; once there are as many false positives as texts, an index of
        shingle differences prunes the rest.
        """
        min_hashes = np.frombuffer(b"".join(signatures), np.uint32).reshape(
            len(signatures), -1
        )
        shingle_sets = [np.frombuffer(packed, np.uint64) for packed in shingles]
        components = components.copy()
        unvisited = np.ones(len(shingle_sets), bool)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        false_positives = 0
        diff_index = None
        for probe in np.flatnonzero(is_probe):
            unvisited[probe] = False
            others = np.flatnonzero(unvisited & (components != components[probe]))
            if false_positives >= len(shingle_sets):
                diff_index = diff_index or _ShingleDiffIndex(shingle_sets)
                others = others[
                    self._is_close(
                        sizes[probe] + sizes[others],
                        diff_index.distances(probe)[others],
                    )
                ]
            for other in others[
                (min_hashes[others] == min_hashes[probe]).sum(axis=1)
                >= self.min_agreement
            ]:
                if components[other] == components[probe]:
                    continue
                if self.confirms(shingle_sets[probe], shingle_sets[other]):
                    components[components == components[other]] = components[probe]
                    yield probe, other
                else:
                    false_positives += 1

    def confirms(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        combined = np.concatenate([first, second])
        combined.sort(kind="stable")
        return self._is_close(
            len(combined),
            len(combined) - 2 * int(np.count_nonzero(combined[1:] == combined[:-1])),
        )

    def _is_close(
        self, total_size: np.ndarray | int, diff_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold, given the summed sizes of two sets and their symmetric difference size."""
        return (total_size - diff_size) * self.threshold.denominator >= (
            total_size + diff_size
        ) * self.threshold.numerator


class _ShingleDiffIndex:
    """Inverted index of each set's symmetric difference from the shingles found in a majority of the sets.

    Two sets differ exactly where their diffs differ, so a shared template adds no comparison cost.
    """

    def __init__(self, shingle_sets: Sequence[np.ndarray]):
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        majority = shingles[2 * counts > len(shingle_sets)]
        self._own = [
            np.setxor1d(shingle_set, majority, assume_unique=True)
            for shingle_set in shingle_sets
        ]
        self._sizes = np.array([len(diff) for diff in self._own])
        all_diffs = np.concatenate(self._own)
        order = np.argsort(all_diffs)
        self._shingles, self._owners = (
            all_diffs[order],
            np.repeat(np.arange(len(shingle_sets)), self._sizes)[order],
        )

    def distances(self, index: int) -> np.ndarray:
        """Return the size of the symmetric difference between each set and the set at ``index``."""
        postings, _ = expand_ranges(
            *(
                np.searchsorted(self._shingles, self._own[index], side)
                for side in ("left", "right")
            )
        )
        return (
            self._sizes
            + self._sizes[index]
            - 2 * np.bincount(self._owners[postings], minlength=len(self._sizes))
        )
