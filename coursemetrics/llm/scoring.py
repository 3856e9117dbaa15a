"""Score texts with count-based language models that are too large to broadcast.

A model converts a text into events, such as words or bytes in context, and sums their log
probabilities. The small set of frequent events that covers most of any text is broadcast for map-side
lookup. Rare events are joined against the full model, so every event gets its exact probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.frames import (
    make_batched_udf,
    lean_staging,
    text_bytes,
    unique_column_name,
    join_lookup,
)
from coursemetrics.llm.keys import KeyIndex, count_keys
from coursemetrics.llm.sequences import word_hashes
from coursemetrics.storage.workspace import Stage, materialise

# An event is frequent if it accounts for at least 1/N of the training events, so at most N events qualify.
MAX_FREQUENT_EVENTS = 1 << 22

EventExtractor = Callable[[bytes], Iterable[np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A count-based language model with base-10 log probabilities.

    ``events`` yields the event keys of a text, and ``total`` is the number of training events.
    ``seen`` holds ``(key, count, log_probability)`` for each distinct training event, and ``unseen``
    maps any other ``(key)`` to ``(key, log_probability)``.
    """

    events: EventExtractor
    total: int
    seen: DataFrame
    unseen: Callable[[DataFrame], DataFrame]


def train_unigrams(
    docs: DataFrame, smoothing: float = 0.5, stage: Stage = materialise
) -> LanguageModel:
    """Train a unigram model on ``docs`` with additive smoothing and a single out-of-vocabulary bucket.

    A text's events are its words, split on ASCII whitespace with A-Z lower-cased, plus an end-of-text
    marker, so a null or empty text has one event. Words are identified by a 64-bit hash.
    """
    counts = stage(count_keys(docs.select(text_bytes()), _unigram_events))
    total, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    smoothed_total = total + smoothing * (vocab_size + 1)
    seen = counts.withColumn(
        "log_probability", F.log10((F.col("count") + smoothing) / smoothed_total)
    )
    oov_log_prob = F.lit(math.log10(smoothing / smoothed_total))
    return LanguageModel(
        _unigram_events,
        total,
        seen,
        lambda keys: keys.withColumn("log_probability", oov_log_prob),
    )


def score_texts(
    docs: DataFrame,
    models: Mapping[str, LanguageModel],
    max_frequent: int = MAX_FREQUENT_EVENTS,
) -> DataFrame:
    """Add a ``(n_events, n_seen, log_probability)`` struct column for each named model and drop ``text``.

    ``n_seen`` counts the events that occurred in training. Texts are read once, in full, and never shuffled.
    Null texts are scored as empty. All rows are preserved, and existing columns named after a model are replaced.
    ``max_frequent`` limits how many events are collected and broadcast, and does not affect the result.
    """
    row_id_col = unique_column_name(docs, "row_number")
    with lean_staging(docs.sparkSession) as stage:
        scores = {
            name: _frequent_score_column(model, max_frequent)
            for name, model in models.items()
        }
        scored = partial_scores = stage(
            docs.withColumns(scores)
            .drop("text")
            .withColumn(row_id_col, F.monotonically_increasing_id())
        )
        for name, model in models.items():
            rare = partial_scores.select(
                F.col(row_id_col).alias("row"),
                F.explode(F.col(name)["rare"]).alias("key"),
            )
            scored = join_lookup(
                scored,
                F.col(row_id_col),
                stage(_score_rare_events(rare, model)),
                "row",
                partial(_combine_scores, name),
            )
        return materialise(scored.drop(row_id_col))


def _unigram_events(data: bytes) -> Iterator[np.ndarray]:
    yield np.append(word_hashes(data.lower()), np.uint64(0))


def _frequent_score_column(model: LanguageModel, max_frequent: int) -> Column:
    frequent = model.seen.filter(
        F.col("count") >= math.ceil(model.total / max_frequent)
    )
    table = frequent.toArrow().sort_by([("count", "descending")])
    lookups = KeyIndex(table["key"].to_numpy()), np.append(
        table["log_probability"].to_numpy(), 0.0
    )
    score_fn = partial(_score_frequent, model.events, *lookups)
    return make_batched_udf(
        score_fn, "struct<n_events: long, log_probability: double, rare: array<long>>"
    )(text_bytes())


def _score_frequent(
    events: EventExtractor, index: KeyIndex, log_probabilities: np.ndarray, data: bytes
) -> tuple:
    num_events, total_log_prob, rare = 0, 0.0, []
    for keys in events(data):
        positions = index.find(keys)
        num_events += len(keys)
        total_log_prob += log_probabilities[positions].sum()
        rare.append(keys[positions == index.absent])
    return num_events, total_log_prob, np.concatenate(rare).view(np.int64)


def _score_rare_events(rare: DataFrame, model: LanguageModel) -> DataFrame:
    unseen = model.unseen(
        rare.select("key").distinct().join(model.seen, "key", "left_anti")
    )
    scored_events = rare.join(
        model.seen.unionByName(unseen, allowMissingColumns=True), "key"
    )
    return scored_events.groupBy("row").agg(
        F.count_if(F.isnull("count")).alias("n_unseen"),
        F.sum("log_probability").alias("log_probability"),
    )


def _combine_scores(name: str, rare: Column) -> dict[str, Column]:
    num_events = F.col(name)["n_events"]
    num_seen = num_events - F.coalesce(rare["n_unseen"], F.lit(0))
    total_log_prob = F.col(name)["log_probability"] + F.coalesce(
        rare["log_probability"], F.lit(0.0)
    )
    return {
        name: F.struct(
            num_events.alias("n_events"),
            num_seen.alias("n_seen"),
            total_log_prob.alias("log_probability"),
        )
    }
