"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Anchor-row scores are encoded in composite keys ordered by anchor, descending score and id. A single shuffle
partitions the keys by anchor and sorts them (secondary sort). A streaming pass then opens a score window for each
positive, emits the negatives within it and closes it when full. Only open windows are held in memory.

Anchors are scored map-side against all rows, in bounded blocks. Each task emits only its local top-k rows per
window, since no other row can be in the global top-k. This is exact, but tasks need the windows in advance, so an
earlier pass finds the positives. Nothing is keyed by label, so frequent labels do not cause skew.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.ragged import list_lengths
from coursemetrics.llm.searching import (
    TOP_K_SCHEMA,
    TopKAccumulator,
    merge_top_k,
    iter_query_blocks,
)
from coursemetrics.operators.joins import union_all
from coursemetrics.session import shuffle_partitions
from coursemetrics.storage.workspace import materialise, staging

# Vector components per block of anchors. A fixed overhead per anchor also bounds the number of anchors.
BLOCK_COMPONENTS = 1 << 21
_ANCHOR_COMPONENTS = 64

_TILE_SCORES = 1 << 20
_LEAST, _GREATEST = -(2**63), 2**63 - 1

# Key layout: anchor number, anchor id, score, negative flag, row id. Positives sort first on tied scores, so a
# window whose upper bound equals its positive's score opens before the tied negatives are read.
_KEY_FORMAT = ">QqQ?Q"
_ANCHOR_BYTES = 16

_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    For each of an anchor's top ``positives``, select the top ``negatives`` scoring between ``min_percent`` and
    ``max_percent`` of that positive's score. The upper bound excludes rows so similar that they are probably
    mislabelled. Each component ``x`` is quantised to ``floor(scale * x)``, so all scores are exact.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError("the percentages must rise, and lie between 0 and 100")

    def window(self, score: int) -> tuple[int, int]:
        """Return the inclusive score range for negatives given a positive's ``score``; empty if ``score`` is below 0."""
        return -(-self.min_percent * score // 100), self.max_percent * score // 100


@dataclass
class _Window:
    positive_id: int
    score: int
    low: int
    high: int
    taken: int = 0


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    mining: MiningConfig | None = None,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Mine training triplets from ``vec_id, embedding, label`` rows.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. A row's score is its
    inner product with the anchor. Rows are ranked by descending score, with ties broken by ascending id.
    Positives have the anchor's label and a different id; negatives have a different label.

    Rows with a null id, label or vector, or a null or non-finite component, are skipped, as are pairs whose score
    overflows a long. Shorter vectors are zero-padded. Duplicate rows, including anchors, are treated
    independently. Other columns are ignored, and empty input gives empty output.
    """
    spark, mining = df.sparkSession, mining or MiningConfig()
    is_valid = "forall(embedding, x -> abs(x) < double('Infinity')) AND label IS NOT NULL AND vec_id IS NOT NULL"
    columns = F.col("vec_id").cast("long"), "label", "embedding"
    valid_df, anchors = df.where(is_valid).select(*columns), df.where(is_anchor).where(
        is_valid
    ).select(*columns)
    with staging(spark) as stage:
        blocks = iter_query_blocks(
            anchors, F.size("embedding") + _ANCHOR_COMPONENTS, block_components, stage
        )
        valid_df = stage(valid_df)
        key_dfs = [stage(_score_pairs(valid_df, block, mining)) for block in blocks]
        if not key_dfs:
            return spark.createDataFrame([], _TRIPLET_SCHEMA)
        keyed_rdd = union_all(key_dfs).rdd.flatMap(
            lambda row: ((bytes(key), None) for key in row[0])
        )
        sorted_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
            shuffle_partitions(spark), _anchor_hash
        )
        return materialise(
            spark.createDataFrame(
                sorted_rdd.keys().mapPartitions(partial(sweep, mining)), _TRIPLET_SCHEMA
            )
        )


def encode_pair_key(
    anchor_number: int, anchor_id: int, score: int, negative: bool, row_id: int
) -> bytes:
    return struct.pack(
        _KEY_FORMAT,
        anchor_number,
        anchor_id,
        _GREATEST - score,
        negative,
        row_id - _LEAST,
    )


def sweep(mining: MiningConfig, keys: Iterable[bytes]) -> Iterator[tuple]:
    """Scan sorted pair keys and yield each triplet as soon as its negative is read."""
    current_anchor, num_positives, windows = None, 0, []
    for key in keys:
        anchor_number, anchor_id, inverted_score, negative, unsigned_id = struct.unpack(
            _KEY_FORMAT, key
        )
        score, row_id = _GREATEST - inverted_score, unsigned_id + _LEAST
        if anchor_number != current_anchor:
            current_anchor, num_positives, windows = anchor_number, 0, []
        if negative:
            windows = [
                window
                for window in windows
                if window.taken < mining.negatives and score >= window.low
            ]
            for window in (window for window in windows if score <= window.high):
                window.taken += 1
                yield anchor_id, window.positive_id, window.taken, row_id, window.score, score
        elif num_positives < mining.positives:
            num_positives += 1
            windows.append(_Window(row_id, score, *mining.window(score)))


def _anchor_hash(key: bytes) -> int:
    return zlib.crc32(key[:_ANCHOR_BYTES])


def _score_pairs(df: DataFrame, anchors: pa.Table, mining: MiningConfig) -> DataFrame:
    """Return ``keys`` arrays for an anchor block's top positives and each task's top negatives per positive."""
    candidates_df = df.mapInArrow(
        partial(_select_top_positives, anchors, mining), TOP_K_SCHEMA
    )
    positives = merge_top_k(candidates_df, ["list"], mining.positives).toArrow()
    anchor_indices = positives["list"].to_numpy()
    ranks = positives["rank"].to_numpy()
    windows = np.full((len(anchors), mining.positives, 2), (_GREATEST, _LEAST))
    windows[anchor_indices, ranks - 1] = np.reshape(
        [mining.window(score) for score in positives["score"].to_pylist()], (-1, 2)
    )
    negative_keys = df.mapInArrow(
        partial(_select_top_negatives, anchors, mining, windows), "keys array<binary>"
    )
    positive_keys = pa.Table.from_batches(
        [_keys(anchors, anchor_indices, positives, negative=False)]
    )
    return negative_keys.union(
        df.sparkSession.createDataFrame(positive_keys, negative_keys.schema)
    )


def _select_top_positives(
    anchors: pa.Table, mining: MiningConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    top_k = TopKAccumulator(np.full(len(anchors), _LEAST + 1), mining.positives)
    anchor_ids = anchors["vec_id"].to_numpy()
    for scores, same_label, ids in _iter_score_tiles(anchors, mining.scale, batches):
        anchor_indices, row_indices = _fast_nonzero(
            same_label & (scores >= top_k.floors[:, None])
        )
        not_self = ids[row_indices] != anchor_ids[anchor_indices]
        top_k.offer(
            anchor_indices[not_self],
            scores[anchor_indices, row_indices][not_self],
            ids[row_indices][not_self],
        )
    yield top_k.batch()


def _select_top_negatives(
    anchors: pa.Table,
    mining: MiningConfig,
    windows: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    top_k = TopKAccumulator(windows[..., 0].ravel(), mining.negatives)
    min_scores = top_k.floors.reshape(windows.shape[:2])
    max_scores = windows[..., 1]
    for scores, same_label, ids in _iter_score_tiles(anchors, mining.scale, batches):
        anchor_indices, row_indices = _fast_nonzero(
            ~same_label & (scores >= min_scores.min(axis=1)[:, None])
        )
        pair_scores = scores[anchor_indices, row_indices]
        hits, window_indices = _fast_nonzero(
            (min_scores[anchor_indices] <= pair_scores[:, None])
            & (pair_scores[:, None] <= max_scores[anchor_indices])
        )
        top_k.offer(
            anchor_indices[hits] * mining.positives + window_indices,
            pair_scores[hits],
            ids[row_indices[hits]],
        )
    # Deduplicate rows selected by several windows. Duplicate input rows stay distinct via their order within a window.
    rows = top_k.batch().to_pandas()
    rows = rows.assign(
        repeat=rows.groupby(list(rows)).cumcount(),
        list=rows["list"] // mining.positives,
    )
    rows = pa.Table.from_pandas(rows.drop_duplicates())
    yield _keys(anchors, rows["list"].to_numpy(), rows, negative=True)


def _keys(
    anchors: pa.Table, anchor_indices: np.ndarray, rows: pa.Table, negative: bool
) -> pa.RecordBatch:
    columns = (
        anchors["number"].take(anchor_indices),
        anchors["vec_id"].take(anchor_indices),
        rows["score"],
        rows["id"],
    )
    pairs = zip(*(column.to_numpy().tolist() for column in columns))
    keys = [
        encode_pair_key(anchor_number, anchor_id, score, negative, row_id)
        for anchor_number, anchor_id, score, row_id in pairs
    ]
    return pa.record_batch({"keys": pa.array([keys], pa.list_(pa.binary()))})


def _iter_score_tiles(
    anchors: pa.Table, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchor-by-row score matrix, same-label mask and row ids for each tile of rows."""
    anchor_vectors = _quantise(anchors["embedding"].combine_chunks(), scale)
    labels = anchors["label"].unique()
    anchor_labels = pc.index_in(anchors["label"], labels).to_numpy()[:, None]
    for batch in batches:
        tile_size = (
            _TILE_SCORES
            // max(len(anchors), list_lengths(batch["embedding"]).max(initial=0))
            + 1
        )
        for tile in (
            batch.slice(start, tile_size) for start in range(0, len(batch), tile_size)
        ):
            same_label = (
                anchor_labels
                == pc.index_in(tile["label"], labels).fill_null(-1).to_numpy()
            )
            yield _products(
                anchor_vectors, _quantise(tile["embedding"], scale)
            ), same_label, tile["vec_id"].to_numpy()


def _quantise(vectors: pa.Array, scale: int) -> np.ndarray:
    lengths = list_lengths(vectors)
    quantised = np.zeros((len(vectors), lengths.max(initial=0)))
    # Clipping is safe: a component beyond the long range overflows the score unless it is multiplied by zero.
    components = np.clip(
        vectors.flatten().to_numpy().astype(float), -(2.0**128), 2.0**128
    )
    quantised[np.arange(quantised.shape[1]) < lengths[:, None]] = np.floor(
        scale * components
    )
    return quantised


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if all partial sums fit and Python integers otherwise."""
    dim = min(anchors.shape[1], rows.shape[1])
    anchors, rows = anchors[:, :dim], rows[:, :dim].T
    if dim * np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) < 2**53:
        return (anchors @ rows).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    scores = to_python_int(anchors) @ to_python_int(rows)
    return np.where(abs(scores) <= _GREATEST, scores, _LEAST).astype(np.int64)


def _fast_nonzero(condition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a matrix's true entries, several times faster than ``numpy.nonzero``."""
    return np.divmod(np.flatnonzero(condition), condition.shape[1])
