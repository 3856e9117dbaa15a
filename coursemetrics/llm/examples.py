"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.storage.workspace import Stage, stage_and_observe


def sample_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int, stage: Stage
) -> DataFrame:
    """Hash-sample up to ``max_examples`` ``(doc_id, label)`` rows for ids in ``docs``, with a broadcast hint.

    Labels are 0 or 1. Null labels and ids are ignored. Conflicts are resolved by majority vote, and ties are dropped.
    """
    votes_df = labels.groupBy("doc_id").agg(
        F.avg((F.col("label").cast("double") > 0).cast("int")).alias("share")
    )
    majority_df = votes_df.filter("share != 0.5").selectExpr(
        "doc_id", "cast(share > 0.5 AS int) AS label"
    )
    matched_df, count = stage_and_observe(
        stage,
        majority_df.join(docs.select("doc_id").distinct(), "doc_id"),
        F.count("*"),
    )
    # Pre-filter so that each task does not send a full sample to the single task that selects the lowest hashes.
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    candidates_df = matched_df.filter(sample_key * count <= 2 * max_examples + 100)
    return F.broadcast(
        stage(candidates_df.orderBy(sample_key, "doc_id").limit(max_examples))
    )
