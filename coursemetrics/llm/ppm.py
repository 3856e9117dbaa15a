"""Prediction by partial matching (PPM): a byte-level language model trained on a full corpus.

Each byte is predicted from the longest context that preceded it in training. Every longer context
first contributes an escape probability, and the bytes it would have predicted are excluded from the shorter
contexts. See Cleary and Witten (1984), "Data compression using adaptive coding and partial string
matching". Escapes follow method D of Howard (1993), which discounts each distinct byte's count by 0.5.

The context trie is stored as two DataFrames, so it can grow to any size. A node is an ``order`` and a ``context``
of that many bytes; its parent drops the oldest byte. An edge counts how often a ``symbol`` follows a node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.llm.frames import text_bytes
from coursemetrics.llm.keys import count_keys
from coursemetrics.llm.scoring import LanguageModel
from coursemetrics.llm.sequences import byte_windows, overlapping_slices
from coursemetrics.operators.joins import lookup_join
from coursemetrics.storage.workspace import Stage, materialise

# This byte never occurs in UTF-8, so it is safe to use as start padding and as the end-of-text marker.
BOUNDARY = b"\xff"
ALPHABET_SIZE = 256

_NODE_KEY = ["order", "context"]
_EDGE_KEY = [*_NODE_KEY, "symbol"]


def train_ppm(
    docs: DataFrame, order: int = 4, stage: Stage = materialise
) -> LanguageModel:
    """Train a PPM model for ``score_texts`` on every byte of ``docs``, with contexts of up to ``order`` bytes.

    A text's events are its UTF-8 bytes plus an end marker, so a null or empty text has one event. Duplicate
    rows are counted each time they occur. If ``docs`` is empty, every event has probability 1/256.
    """
    if not 0 <= order <= 7:
        raise ValueError(
            "a context and its byte must fit in 64 bits, so the order lies between 0 and 7"
        )
    extract_events = partial(_iter_byte_ngrams, order)
    ngram_counts = count_keys(docs.select(text_bytes()), extract_events)
    edges = stage(
        _expand_context_paths(ngram_counts, order)
        .groupBy(*_EDGE_KEY)
        .agg(F.sum("count").alias("count"))
    )
    nodes = stage(_nodes(edges))
    seen_ngrams = lookup_join(
        edges.filter(F.col("order") == order), nodes, _NODE_KEY
    ).selectExpr(
        "shiftleft(context, 8) | symbol AS key",
        "count",
        "log10((count - 0.5D) / total) AS log_probability",
    )
    root = nodes.filter("order = 0").first()
    return LanguageModel(
        extract_events,
        root.total if root else 0,
        stage(seen_ngrams),
        partial(_compute_backoff, edges, nodes, order),
    )


def bits_per_byte(score: Column) -> Column:
    """Convert a ``score_texts`` result to bits per event. Lower values mean the text is closer to the training data."""
    return -score["log_probability"] / math.log10(2) / score["n_events"]


def _iter_byte_ngrams(order: int, data: bytes) -> Iterator[np.ndarray]:
    for _, chunk in overlapping_slices(BOUNDARY * order + data + BOUNDARY, order + 1):
        yield byte_windows(chunk, order + 1)


def _expand_context_paths(events: DataFrame, order: int) -> DataFrame:
    """Explode each event's ``key`` into one edge per node on the path from its full context to the root."""
    exploded = events.withColumn("order", F.explode(F.lit(list(range(order + 1)))))
    return exploded.withColumns(
        {
            "context": _last_bytes("shiftrightunsigned(key, 8)"),
            "symbol": F.expr("key & 255"),
        }
    )


def _last_bytes(packed_expr: str) -> Column:
    return F.expr(f"{packed_expr} & (shiftleft(1L, 8 * order) - 1)")


def _nodes(edges: DataFrame) -> DataFrame:
    """Aggregate each node's ``total`` count, distinct bytes (``kinds``) and the parent count an escape ``excludes``."""
    child_edges = edges.selectExpr(
        "struct(order, context) AS node",
        "order - 1 AS order",
        "context",
        "symbol",
        "count",
    )
    parent_edges = edges.withColumnRenamed("count", "parent_count")
    joined = lookup_join(
        child_edges.withColumn("context", _last_bytes("context")),
        parent_edges,
        _EDGE_KEY,
        "left",
    )
    return joined.groupBy("node.order", "node.context").agg(
        F.sum("count").alias("total"),
        F.count("*").alias("kinds"),
        F.sum("parent_count").alias("excludes"),
    )


def _compute_backoff(
    edges: DataFrame, nodes: DataFrame, order: int, events: DataFrame
) -> DataFrame:
    """Score each event by backing off to the first node that has seen its byte, or uniformly over the unseen bytes.

    A node's symbols are a superset of its children's, so exclusions depend only on the previous node.
    """
    path = lookup_join(
        lookup_join(_expand_context_paths(events, order), edges, _EDGE_KEY, "left"),
        nodes,
        _NODE_KEY,
        "left",
    ).fillna(0)
    backoff_window = Window.partitionBy("key").orderBy(F.desc("order"))
    steps = path.withColumns(
        {
            "open_total": F.col("total") - F.lag("excludes", 1, 0).over(backoff_window),
            "open_kinds": F.col("kinds") - F.lag("kinds", 1, 0).over(backoff_window),
            "reached": F.lag("count", 1, 0).over(backoff_window) == 0,
        }
    )
    escape_expr = "if(open_kinds > 0, 0.5D * open_kinds / open_total, 1)"
    probability_expr = f"if(count > 0, (count - 0.5D) / open_total, {escape_expr} / if(order = 0, {ALPHABET_SIZE} - kinds, 1))"
    return (
        steps.filter("reached")
        .groupBy("key")
        .agg(F.expr(f"sum(log10({probability_expr})) AS log_probability"))
    )
