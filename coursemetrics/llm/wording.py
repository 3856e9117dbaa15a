"""Text quality features from sparse hashed n-gram counts over the corpus.

The n-grams are words and byte trigrams, each hashed to one of 2**18 slots. A slot has two weights: a rarity flag,
set if its corpus count is no higher than expected by chance, which needs no labels; and the log-count ratio of
good to bad examples, as in Wang and Manning (2012), "Baselines and bigrams".
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.frames import use_small_batches
from coursemetrics.llm.sequences import (
    ALPHANUMERIC,
    HASH_MULTIPLIER,
    overlapping_slices,
)

_SLOT_BITS = 18
SLOTS = 1 << _SLOT_BITS

# Count table indices: 0-3 for each fold's bad and good examples, then the full corpus and the randomised baseline.
_CORPUS, _CHANCE = 4, 5
_TRIPLES, _WORDS = range(2)
_SHAPE = (_CHANCE + 1, 2, SLOTS)


@dataclass(frozen=True)
class NgramModel:
    """Slot weights by n-gram type: rarity flags (``strange``) and per-fold log-count ratios (``leanings``).

    Each text is scored with the ratios from the other of the two folds to prevent label leakage.
    """

    strange: np.ndarray
    leanings: np.ndarray

    def features(self, data: bytes) -> np.ndarray:
        """Return the rare fraction and mean log-count ratio for trigrams and words, shrunk towards 0 for short texts."""
        log_ratios = self.leanings[1 - _assign_fold(data)]
        sums = np.zeros((2, 2))
        counts = np.array([[20], [4]])
        for ngram_type, slots in _hash_ngrams(data):
            sums[ngram_type] += (
                np.count_nonzero(self.strange[ngram_type].take(slots)),
                log_ratios[ngram_type].take(slots).sum(),
            )
            counts[ngram_type] += len(slots)
        return (sums / counts).ravel()


def train_ngram_model(texts: DataFrame) -> NgramModel:
    """Train a model on all ``(data, label)`` rows, where the label is 1 (good), 0 (bad) or null (unlabelled).

    Only the per-slot counts are collected to the driver.
    """
    use_small_batches(texts.sparkSession)
    counts_df = (
        texts.mapInArrow(_count_ngrams, "cell int, count long")
        .groupBy("cell")
        .agg(F.sum("count").cast("float"))
    )
    counts = np.zeros(_SHAPE, np.float32)
    for flat_indices, sums in (
        batch.columns for batch in counts_df.toArrow().to_batches()
    ):
        np.put(counts, flat_indices.to_numpy(), sums.to_numpy())
    counts[_CHANCE, _WORDS] = 1 + counts[_CORPUS, _WORDS].mean()

    bad = counts[0:_CORPUS:2]
    good = counts[1:_CORPUS:2]
    good_prior = (good.sum(axis=-1, keepdims=True) + 1) / (
        (good + bad).sum(axis=-1, keepdims=True) + 2
    )
    good_prior = np.clip(good_prior, 0.001, 0.999)
    # Smooth with pseudocounts proportional to the class priors, so rare n-grams get a log-count ratio near 0.
    for class_counts, prior in ((good, good_prior), (bad, 1 - good_prior)):
        class_counts /= prior
        class_counts += 8
        np.log(class_counts, out=class_counts)
    return NgramModel(counts[_CORPUS] <= counts[_CHANCE], good - bad)


def randomise_letters(data: bytes) -> bytes:
    """Replace each letter a-z with a random one, seeded by the text so the result is deterministic."""
    chars = np.frombuffer(data, np.uint8)
    random_letters = np.random.default_rng(xxhash.xxh3_64_intdigest(data)).integers(
        ord("a"), ord("z") + 1, len(data), np.uint8
    )
    return np.where(
        (chars >= ord("a")) & (chars <= ord("z")), random_letters, chars
    ).tobytes()


def _assign_fold(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) % 2


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SHAPE, np.int64)
    for batch in batches:
        texts_by_table = defaultdict(list, {_CORPUS: batch["data"].to_pylist()})
        for data, label in zip(texts_by_table[_CORPUS], batch["label"].to_pylist()):
            if label is not None:
                texts_by_table[2 * _assign_fold(data) + label].append(data)
        concatenated = {
            table: b" ".join(texts) for table, texts in texts_by_table.items()
        }
        for table, data in (
            concatenated | {_CHANCE: randomise_letters(concatenated[_CORPUS])}
        ).items():
            for ngram_type, slots in _hash_ngrams(data, with_words=table != _CHANCE):
                np.add.at(counts[table, ngram_type], slots, 1)
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": flat_indices.astype(np.int32), "count": counts.take(flat_indices)}
    )


def _hash_ngrams(
    data: bytes, with_words: bool = True
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(ngram_type, slots)`` for a text. Words are hashed by their first eight bytes and their length."""
    for _, chunk in overlapping_slices(b" " + data.translate(ALPHANUMERIC) + b" ", 3):
        windows = np.ndarray(len(chunk), "<u8", chunk + bytes(8), strides=1)
        yield _TRIPLES, _slots(windows[:-2] & np.uint64(0xFFFFFF))
        if with_words:
            is_word_byte = np.frombuffer(b" " + chunk + b" ", np.uint8) != ord(" ")
            starts, ends = (
                np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T
            )
            excess_bits = (8 * np.maximum(8 - (ends - starts), 0)).view(np.uint64)
            yield _WORDS, _slots(
                (windows[starts] << excess_bits >> excess_bits) * HASH_MULTIPLIER
                + (ends - starts).view(np.uint64)
            )


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys * HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
