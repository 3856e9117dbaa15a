"""A semi-supervised quality classifier that uses co-training to learn from few labels.

One logistic model uses content features and the other uses page metadata. In each round, each model
pseudo-labels its most confident documents from the full corpus, and the other trains on them. Both are
calibrated on held-out true labels, so an uninformative view contributes little to the score.
See Blum and Mitchell (1998), "Combining labeled and unlabeled data with co-training".

Labelled negatives rarely include gibberish, so the content view also uses scrambled positives as synthetic negatives.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.llm.examples import sample_labels
from coursemetrics.llm.frames import (
    make_batched_udf,
    lean_staging,
    text_bytes,
    with_struct_fields,
)
from coursemetrics.llm.keys import distinct_keys
from coursemetrics.llm.ragged import flatten_bytes
from coursemetrics.llm.regression import fit_calibrated, sigmoid
from coursemetrics.llm.sequences import shingle_hashes, word_hashes
from coursemetrics.llm.wording import NgramModel, train_ngram_model, randomise_letters
from coursemetrics.storage.workspace import Stage, materialise

VIEWS = ("content", "metadata")

# ASCII character classes whose relative frequencies are used as content features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    ".,;:",
    "!?",
    "#*$%&",
    "|",
    "<>{}[]\\^~=_",
    "@/+-",
)
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    float,
)

_WORD_SLOTS, _METADATA_SLOTS = 32, 96

# About one in this many positive examples gets a scrambled copy.
_SCRAMBLE_INTERVAL = 4

_LETTER_OR_DIGIT = re.compile(r"[^\W_]")

_PREDICTION_SCHEMA = "struct<content_score: double, metadata_score: double, score: double, kept: boolean>"


@dataclass(frozen=True)
class QualityModel:
    """A co-trained model: calibrated weights (bias last) and pseudo-label counts per view, and ``prior`` log odds."""

    metadata_columns: tuple[str, ...]
    wording: NgramModel
    weights: dict[str, np.ndarray]
    prior: float
    pseudo_labels: dict[str, int]


def train_quality_model(docs: DataFrame, labels: DataFrame, **options) -> QualityModel:
    """Train a model for ``with_quality``, forwarding ``options`` to ``co_train``."""
    with lean_staging(docs.sparkSession) as stage:
        return co_train(docs, labels, stage, **options)[0]


def co_train_and_score(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5, **options
) -> DataFrame:
    """Train on ``docs`` and return each row's ``doc_id`` with the four ``with_quality`` columns.

    Scoring reuses the features computed during training to avoid reading the texts again.
    """
    with lean_staging(docs.sparkSession) as stage:
        model, features = co_train(docs, labels, stage, **options)
        score_udf = make_batched_udf(
            partial(_score_views, model.weights, model.prior, threshold),
            _PREDICTION_SCHEMA,
        )
        return materialise(with_struct_fields(features, score_udf(*VIEWS)).drop(*VIEWS))


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    stage: Stage,
    metadata_columns: Sequence[str] = ("source", "lang"),
    max_examples: int = 20_000,
    rounds: int = 3,
    labels_per_round: int = 1_000,
    min_confidence: float = 0.95,
) -> tuple[QualityModel, DataFrame]:
    """Co-train on ``docs`` and ``(doc_id, label)`` (1 = good). Return the model and each row's id and staged views.

    Training uses at most ``max_examples`` labelled documents. Each round adds about ``labels_per_round``
    pseudo-labels per view, capped at half the number of true labels. Pseudo-labels are drawn from all
    remaining documents, preserve the class proportions, and must reach ``min_confidence``.
    With no labels, every text containing a word scores 0.5; with a single class, each is assigned to that class.
    """
    columns = tuple(metadata_columns)
    pages = docs.select(
        "doc_id", text_bytes().alias("data"), _metadata(columns).alias("values")
    )
    pages = pages.join(
        sample_labels(docs, labels, max_examples, stage), "doc_id", "left"
    )
    ngram_model = train_ngram_model(pages.select("data", "label"))
    featurise_udf = make_batched_udf(
        partial(_featurise_document, ngram_model),
        "struct<content: binary, metadata: binary, scrambled: binary>",
    )
    featurised = pages.withColumn("views", featurise_udf("data", "values", "label"))
    staged_features = stage(
        featurised.selectExpr(
            "doc_id", "xxhash64(doc_id, data, `values`) AS draw", "label", "views.*"
        )
    )
    training_rows = staged_features.drop("doc_id").filter("content IS NOT NULL")
    examples = (
        training_rows.filter("label IS NOT NULL")
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    positive_rate = (sum(examples["label"].to_pylist()) + 1) / (len(examples) + 2)

    pseudo_labels = dict.fromkeys(VIEWS, examples.slice(0, 0))
    weights = _fit_views(ngram_model, examples, pseudo_labels)
    for round_index in range(rounds):
        quota = (round_index + 1) * min(labels_per_round, len(examples) // 2)
        class_quotas = {
            1: round(quota * positive_rate),
            0: round(quota * (1 - positive_rate)),
        }
        pseudo_labels = _exchange_pseudo_labels(
            training_rows.filter("label IS NULL"),
            weights,
            _logit(positive_rate),
            class_quotas,
            min_confidence,
        )
        weights = _fit_views(ngram_model, examples, pseudo_labels)
    pseudo_label_counts = {view: len(pseudo_labels[view]) for view in VIEWS}
    return QualityModel(
        columns, ngram_model, weights, _logit(positive_rate), pseudo_label_counts
    ), staged_features.select("doc_id", *VIEWS)


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``content_score``, ``metadata_score``, their combined ``score`` and ``kept`` (score >= threshold).

    Each score is the probability that the document is good. The views are assumed conditionally independent
    given the class, so their log-likelihood ratios add. Each row is scored independently on its full text,
    without a shuffle, so duplicate rows get equal scores and empty input gives empty output. A text with no
    letter or digit (including a null, empty or blank one) gets a content score and a combined score of 0.
    Null metadata is treated as an ordinary value. Existing columns with these four names are overwritten.
    """
    score_udf = make_batched_udf(
        partial(_score_document, model, threshold), _PREDICTION_SCHEMA
    )
    return with_struct_fields(
        docs, score_udf(text_bytes(), _metadata(model.metadata_columns))
    )


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    weights: dict[str, np.ndarray],
    prior: float,
    class_quotas: dict[int, int],
    min_confidence: float,
) -> dict[str, pa.Table]:
    """Select pseudo-labelled documents for each view from the other view's most confident predictions.

    Documents on which the views confidently disagree are skipped, or the views would just swap predictions.
    Labels that contradict the combined prediction are also skipped: a view that mostly reproduces the ``prior``
    would mask low-quality documents. Documents are bucketed by confidence, and only that histogram is sorted.
    Each selected bucket holds at least one document, so the quotas bound the number of buckets.
    """
    margins = {
        f"{view}_margin": make_batched_udf(partial(_margin, weights[view]), "double")(
            view
        )
        for view in VIEWS
    }
    min_margin = _logit(min_confidence)
    non_conflicting = unlabelled.withColumns(margins).filter(
        (F.greatest(*margins) < min_margin) | (F.least(*margins) > -min_margin)
    )
    candidates = non_conflicting.withColumn(
        "verdict", F.expr("content_margin + metadata_margin") - prior
    ).selectExpr(
        *VIEWS,
        "draw",
        "verdict",
        "stack(2, 'metadata', content_margin, 'content', metadata_margin) AS (pupil, margin)",
    )
    bucketed = candidates.filter(
        (F.abs("margin") >= min_margin) & F.expr("margin * verdict > 0")
    ).selectExpr("*", "int(margin > 0) AS label", "floor(4 * abs(margin)) AS level")
    n_more_confident = F.sum("count").over(
        Window.partitionBy("pupil", "label").orderBy(F.desc("level"))
    ) - F.col("count")
    remaining_quota = (
        F.when(F.col("label") == 1, class_quotas[1]).otherwise(class_quotas[0])
        - n_more_confident
    )
    buckets = (
        bucketed.groupBy("pupil", "label", "level")
        .count()
        .withColumn("room", remaining_quota)
        .filter("room > 0")
    )
    sampled = bucketed.join(F.broadcast(buckets), ["pupil", "label", "level"]).filter(
        "pmod(draw, count) < room"
    )
    pseudo_labels = (
        sampled.orderBy("draw", "pupil")
        .limit(len(VIEWS) * sum(class_quotas.values()))
        .toArrow()
    )
    return {view: pseudo_labels.filter(pc.field("pupil") == view) for view in VIEWS}


def _fit_views(
    wording: NgramModel, examples: pa.Table, pseudo_labels: dict[str, pa.Table]
) -> dict[str, np.ndarray]:
    def to_training_arrays(
        table: pa.Table, view: str, n_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        features = np.frombuffer(
            b"".join(flatten_bytes(chunk)[0] for chunk in table[view].chunks),
            np.float32,
        )
        return features.reshape(-1, n_features), table["label"].to_numpy()

    feature_dims = {
        view: len(np.frombuffer(packed, np.float32))
        for view, packed in zip(VIEWS, _build_feature_views(wording, b"", []))
    }
    scrambled = examples["scrambled"].drop_null()
    synthetic_negatives = pa.table(
        {"content": scrambled, "label": np.zeros(len(scrambled), np.int32)}
    )
    pseudo_labels = pseudo_labels | {
        "content": pa.concat_tables(
            [pseudo_labels["content"], synthetic_negatives], promote_options="default"
        )
    }
    return {
        view: fit_calibrated(
            *to_training_arrays(examples, view, n_features),
            *to_training_arrays(pseudo_labels[view], view, n_features),
        )
        for view, n_features in feature_dims.items()
    }


def _score_document(
    model: QualityModel, threshold: float, data: bytes, values: list[str | None]
) -> tuple:
    return _score_views(
        model.weights,
        model.prior,
        threshold,
        *_featurise_document(model.wording, data, values, None)[:2],
    )


def _score_views(
    weights: dict[str, np.ndarray], prior: float, threshold: float, *views: bytes | None
) -> tuple:
    content_margin, metadata_margin = (
        _margin(weights[view], packed) if packed else -math.inf
        for view, packed in zip(VIEWS, views)
    )
    scores = sigmoid(
        np.array(
            [content_margin, metadata_margin, content_margin + metadata_margin - prior]
        )
    ).tolist()
    return *scores, scores[-1] >= threshold


def _margin(weights: np.ndarray, packed: bytes) -> float:
    return float(np.frombuffer(packed, np.float32) @ weights[:-1] + weights[-1])


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _metadata(columns: Sequence[str]) -> Column:
    return F.array(*(F.col(column).cast("string") for column in columns)).cast(
        "array<string>"
    )


def _has_words(data: bytes) -> bool:
    return bool(_LETTER_OR_DIGIT.search(data.decode(errors="replace")))


def _featurise_document(
    wording: NgramModel, data: bytes, values: list[str | None], label: int | None
) -> tuple:
    """Return both views, plus scrambled content features for some positives. Content is None if there are no words."""
    content, metadata = _build_feature_views(wording, data, values)
    if not _has_words(data):
        return None, metadata, None
    should_scramble = (
        label == 1 and xxhash.xxh32_intdigest(data) % _SCRAMBLE_INTERVAL == 0
    )
    return (
        content,
        metadata,
        (
            _build_feature_views(wording, randomise_letters(data), values)[0]
            if should_scramble
            else None
        ),
    )


def _build_feature_views(
    wording: NgramModel, data: bytes, values: list[str | None]
) -> tuple[bytes, bytes]:
    content = np.append(_extract_content_features(data), wording.features(data))
    metadata = _extract_metadata_features(values, len(data), data.count(b"\n") + 1)
    return content.astype(np.float32).tobytes(), metadata.astype(np.float32).tobytes()


def _extract_content_features(data: bytes) -> np.ndarray:
    """Compute the relative frequencies of character classes, repeated words and shingles, and hashed words.

    Denominators are smoothed with a small constant so that short texts do not produce extreme values.
    """
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(data, np.uint8), minlength=256
    )
    words = word_hashes(data.lower())
    shingles = shingle_hashes(words, 4)
    repeat_counts = [
        np.count_nonzero(words[1:] == words[:-1]),
        np.count_nonzero(words[2:] == words[:-2]),
        len(words) - len(distinct_keys(words)),
        len(shingles) - len(distinct_keys(shingles)),
    ]
    bag_of_words = np.bincount(
        (words % np.uint64(_WORD_SLOTS)).view(np.int64), minlength=_WORD_SLOTS
    )
    return np.concatenate(
        [
            np.sqrt(class_counts / (len(data) + 20)),
            np.append(repeat_counts, bag_of_words) / (len(words) + 4),
        ]
    )


def _extract_metadata_features(
    values: list[str | None], n_bytes: int, n_lines: int
) -> np.ndarray:
    """Feature-hash each metadata value and the log2 buckets of the page's byte and line counts."""
    features = np.zeros(_METADATA_SLOTS)
    for field_index, value in enumerate(
        [*values, n_bytes.bit_length(), n_lines.bit_length()]
    ):
        digest = xxhash.xxh3_64_intdigest(repr(value).encode(), field_index)
        # Two slots per value make full collisions rare. Indicators are weighted lower than frequency features.
        features[[digest % _METADATA_SLOTS, (digest >> 32) % _METADATA_SLOTS]] += 0.1
    return features
