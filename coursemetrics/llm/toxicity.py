"""Toxicity detection with multiple-instance learning: train on document labels, score sentences.

A document is toxic if any of its sentences is, so its score is the noisy-OR of the sentence scores.
Training on that objective identifies the words that explain the labels, regardless of how much non-toxic
text surrounds them, and the same model then locates the offending sentences. See Viola, Platt and
Zhang (2005), "Multiple instance boosting for object detection".

The noisy-OR is leaky: low-scoring sentences are excluded, and one small leak probability per document
covers unmodelled causes. This keeps the score of a non-toxic text from growing with its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.examples import sample_labels
from coursemetrics.llm.frames import (
    make_batched_udf,
    lean_staging,
    text_bytes,
    with_struct_fields,
)
from coursemetrics.llm.keys import KeyIndex, count_keys, distinct_keys
from coursemetrics.llm.regression import fit_noisy_or, sigmoid
from coursemetrics.llm.sequences import (
    ALPHANUMERIC,
    HASH_MULTIPLIER,
    byte_windows,
    shingle_hashes,
    word_hashes,
)

# Prefix lengths in bytes, used as approximate stems. A word's features are the word itself and these prefixes.
STEM_BYTES = (4, 6)

# A feature reaches this log-likelihood ratio by chance about once in a million, so a higher one suggests a real effect.
_STRONG_EVIDENCE = 12

# Sentences scoring below this threshold are excluded from the noisy-OR.
MIN_EVIDENCE = 0.1

_SENTENCE_END = re.compile(rb"[.!?]\s|\n")
_RESULT_SCHEMA = "struct<score: double, offending: array<struct<start: long, sentence: string, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: the log odds are ``bias`` plus the weights of the sentence's features.

    ``cues`` indexes the known features; unknown features map to the last weight, which is 0.
    ``leak`` is the fraction of toxic documents among those with no sentence reaching ``MIN_EVIDENCE``.
    """

    cues: KeyIndex
    weights: np.ndarray
    bias: float
    leak: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_occurrences: int = 2_000_000,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` and ``(doc_id, label)`` rows, where 1 means toxic.

    Uses at most ``max_examples`` labelled documents, counting near-duplicates once. Spark counts their
    features and selects all those associated with toxic documents. Only occurrences of the selected
    features are collected for fitting, and documents are downsampled if these exceed ``max_occurrences``.
    Without toxic examples, every score is near 0.
    """
    with lean_staging(docs.sparkSession) as stage:
        texts = docs.select("doc_id", text_bytes().alias("data"))
        labelled = texts.join(
            sample_labels(docs, labels, max_examples, stage), "doc_id"
        )
        deduplicated = labelled.groupBy(
            make_batched_udf(_min_shingle_hash, "long")("data"), "label"
        ).agg(F.min("data").alias("data"))
        examples = stage(
            deduplicated.selectExpr("data", "label", "xxhash64(data, label) AS draw")
        )
        features, llr = _select_toxic_features(examples)

        bag_udf = make_batched_udf(
            partial(_build_bag, KeyIndex(features)),
            "struct<size: int, rows: array<int>, cues: array<int>>",
        )
        bags = stage(with_struct_fields(examples, bag_udf("data")).drop("data"))
        downsample_factor = (
            bags.agg(F.sum(F.size("cues"))).first()[0] or 0
        ) // max_occurrences + 1
        sample = (
            bags.filter(f"size > 0 AND pmod(draw, {downsample_factor}) = 0")
            .orderBy("draw")
            .limit(max_examples)
            .toArrow()
        )
    doc_indices = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["cues"]).to_numpy()
    )
    occurrences = (
        doc_indices,
        pc.list_flatten(sample["rows"]).to_numpy(),
        pc.list_flatten(sample["cues"]).to_numpy(),
    )
    support = sigmoid(llr - _STRONG_EVIDENCE)
    is_toxic = sample["label"].to_numpy()
    weights, bias = fit_noisy_or(
        is_toxic, sample["size"].to_numpy(), occurrences, support
    )
    leak = _estimate_leak(is_toxic, occurrences, weights, bias)
    return ToxicityModel(
        KeyIndex(features[weights > 0]),
        np.append(weights[weights > 0], 0.0),
        bias,
        leak,
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, min_sentence_score: float = 0.5
) -> DataFrame:
    """Add each document's toxicity probability (``score``) and its ``offending`` sentences.

    ``offending`` lists ``(start, sentence, score)`` for sentences scoring at least ``min_sentence_score``,
    where ``start`` is a zero-based character offset. A sentence ends at a line break, or at ``.``, ``!``
    or ``?`` followed by whitespace.

    Scores depend only on the text and ignore ASCII case. Null texts and texts without words score 0.
    Any other text with no sentence reaching ``MIN_EVIDENCE`` scores the model's leak probability regardless
    of length, and a single toxic sentence is not diluted by a long text. Each row is scored independently
    on all its sentences. Existing ``score`` and ``offending`` columns are overwritten.
    """
    return with_struct_fields(
        docs,
        make_batched_udf(
            partial(_score_text, model, min_sentence_score), _RESULT_SCHEMA
        )(text_bytes()),
    )


def _select_toxic_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the features associated with toxic documents and their log-likelihood ratios.

    A feature must occur in at least two toxic documents, and at twice its rate in clean documents or more.
    """
    num_toxic, num_clean = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    toxic_prior = (num_toxic + 1) / (num_toxic + num_clean + 2)
    counts = count_keys(examples.select("data", "label"), _encode_labelled_features)
    feature_counts = counts.groupBy(F.shiftrightunsigned("key", 1).alias("cue")).agg(
        F.expr("sum(count * (key & 1)) AS toxic"),
        F.expr("sum(count * (1 - (key & 1))) AS clean"),
    )
    llr = F.expr(f"""toxic * ln(toxic / (toxic + clean) / {toxic_prior}D)
        + clean * ln(greatest(clean, 1) / (toxic + clean) / {1 - toxic_prior}D)""")
    toxic_features = feature_counts.filter(
        f"toxic >= 2 AND toxic * {num_clean} >= 2 * clean * {num_toxic}"
    )
    selected = (
        toxic_features.select("cue", llr.alias("evidence")).toArrow().sort_by("cue")
    )
    return selected["cue"].to_numpy(), selected["evidence"].to_numpy()


def _estimate_leak(
    is_toxic: np.ndarray,
    occurrences: tuple[np.ndarray, ...],
    weights: np.ndarray,
    bias: float,
) -> float:
    doc_indices, sentence_ids, feature_indices = occurrences
    sentence_keys, inverse = np.unique(
        doc_indices << 32 | sentence_ids, return_inverse=True
    )
    has_evidence = (
        sigmoid(
            np.bincount(inverse, weights[feature_indices], len(sentence_keys)) + bias
        )
        >= MIN_EVIDENCE
    )
    unexplained_labels = np.delete(is_toxic, sentence_keys[has_evidence] >> 32)
    return float(unexplained_labels.sum() + 0.1) / (len(unexplained_labels) + 100)


def _min_shingle_hash(data: bytes) -> int:
    """Return a MinHash that near-duplicate texts usually share.

    Counting near-duplicates separately would make all of their words look predictive.
    """
    return int(
        shingle_hashes(word_hashes(data), 16).view(np.int64).min(initial=2**63 - 1)
    )


def _extract_sentence_features(
    data: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sentence boundaries as byte offsets, feature hashes, and the sentence index of each feature."""
    normalised = data.translate(ALPHANUMERIC)
    is_word_byte = np.frombuffer(b" " + normalised + b" ", np.uint8) != ord(" ")
    starts, ends = (
        np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T
    )
    bounds = np.array(
        [0, *(match.end() for match in _SENTENCE_END.finditer(data)), len(data)]
    )
    word_sentence_ids = np.searchsorted(bounds, starts, "right") - 1
    prefixes = byte_windows(normalised + bytes(7), 8)[starts]
    features = [word_hashes(normalised)]
    sentence_ids = [word_sentence_ids]
    for stem_length in STEM_BYTES:
        exceeds_stem = ends - starts > stem_length
        features.append(
            (prefixes[exceeds_stem] >> np.uint64(64 - 8 * stem_length))
            * HASH_MULTIPLIER
        )
        sentence_ids.append(word_sentence_ids[exceeds_stem])
    return (
        bounds,
        np.concatenate(features) >> np.uint64(1),
        np.concatenate(sentence_ids),
    )


def _encode_labelled_features(data: bytes, label: int) -> Iterator[np.ndarray]:
    """Pack each distinct 63-bit feature hash into a key with the label in the lowest bit."""
    yield distinct_keys(_extract_sentence_features(data)[1]) << np.uint64(
        1
    ) | np.uint64(label)


def _build_bag(index: KeyIndex, data: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    _, features, sentence_ids = _extract_sentence_features(data)
    feature_indices = index.find(features)
    is_known = feature_indices != index.absent
    return (
        np.count_nonzero(np.bincount(sentence_ids)),
        sentence_ids[is_known].astype(np.int32),
        feature_indices[is_known].astype(np.int32),
    )


def _score_text(
    model: ToxicityModel, min_sentence_score: float, data: bytes
) -> tuple[float, list[tuple]]:
    bounds, features, sentence_ids = _extract_sentence_features(data)
    nonempty_ids = np.flatnonzero(np.bincount(sentence_ids))
    logits = (
        np.bincount(sentence_ids, model.weights[model.cues.find(features)])[
            nonempty_ids
        ]
        + model.bias
    )
    scores = sigmoid(logits)
    offending, char_offset, byte_offset = [], 0, 0
    for i in np.flatnonzero(scores >= min_sentence_score):
        start, end = bounds[nonempty_ids[i] : nonempty_ids[i] + 2]
        char_offset = char_offset + len(
            data[byte_offset:start].decode(errors="replace")
        )
        byte_offset = start
        offending.append(
            (char_offset, data[start:end].decode(errors="replace").rstrip(), scores[i])
        )
    clean_prob = (1 - model.leak) * np.prod(1 - scores[scores >= MIN_EVIDENCE])
    return 1 - clean_prob if len(nonempty_ids) else 0.0, offending
