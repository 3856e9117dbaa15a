"""Shared utilities for exact search: size-bounded query blocks and per-task top-k selection."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.ragged import positions_in_runs
from coursemetrics.operators.ranking import top_per_key
from coursemetrics.storage.workspace import Stage, stage_and_observe

TOP_K_SCHEMA = "list long, score long, id long"

_MERGE_BUCKETS = 64


def iter_query_blocks(
    queries: DataFrame, size: Column, limit: int, stage: Stage
) -> Iterator[pa.Table]:
    """Yield all ``queries`` in blocks, assigning each query a unique ID in ``number``.

    A block's total size is less than ``limit`` plus the size of one row, so it can be broadcast.
    """
    queries_with_ids = queries.withColumns(
        {"number": F.monotonically_increasing_id(), "size": size}
    )
    queries_with_ids, total_size = stage_and_observe(
        stage, queries_with_ids, F.sum("size")
    )
    num_partitions = -(-(total_size or 0) // limit)
    partitioned = queries_with_ids.withColumn(
        "part", F.pmod(F.xxhash64("number"), F.lit(max(num_partitions, 1)))
    )
    partitioned = (
        stage(partitioned.repartition("part"), partition_by=["part"])
        if num_partitions > 1
        else partitioned
    )
    for partition_id in range(num_partitions):
        rows = partitioned.filter(F.col("part") == partition_id).toArrow()
        block_ids = (np.cumsum(rows["size"].to_numpy()) - 1) // limit
        yield from (
            rows.filter(block_ids == block_id) for block_id in np.unique(block_ids)
        )


def merge_top_k(candidates: DataFrame, keys: Sequence[str], top: int) -> DataFrame:
    """Return the ``top`` rows per key with their ``rank``, ordered by descending ``score``, then ascending ``id``.

    Every task contributes its local top-k rows, so they are merged in two stages rather than in a single task.
    """
    order = [F.desc("score"), "id"]
    salted = candidates.withColumn(
        "lane", F.pmod(F.xxhash64("id"), F.lit(_MERGE_BUCKETS))
    )
    return top_per_key(
        top_per_key(salted, [*keys, "lane"], order, top).drop("lane", "place"),
        keys,
        order,
        top,
        "rank",
    )


class TopKAccumulator:
    """Track the ``top`` rows of each result list, ordered by descending score, then ascending ID.

    ``floors`` holds each list's score threshold. Rows that score below it are discarded.
    """

    def __init__(self, min_scores: np.ndarray, top: int):
        self.floors = min_scores.astype(np.int64)
        self._top = top
        self._rows = np.empty((3, 0), np.int64)

    def offer(self, list_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        is_candidate = scores >= self.floors[list_ids]
        if not is_candidate.any():
            return
        rows = np.concatenate(
            [
                self._rows,
                [list_ids[is_candidate], scores[is_candidate], ids[is_candidate]],
            ],
            axis=1,
        )
        rows = rows[:, np.lexsort([rows[2], ~rows[1], rows[0]])]
        ranks = positions_in_runs(rows[0])
        self._rows, kth_rows = (
            rows[:, ranks < self._top],
            rows[:, ranks == self._top - 1],
        )
        self.floors[kth_rows[0]] = kth_rows[1]

    def batch(self) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.ascontiguousarray(self._rows)), ["list", "score", "id"]
        )
