"""Build a suffix array over many strings on Spark using the DC3 difference-cover algorithm.

The sample consists of the suffixes at positions 1 and 2 modulo 3. Their leading symbol triples are sorted
and replaced by ranks, and recursively sorting the suffixes of these reduced strings ranks the sample. Any
two suffixes both fall in the sample after a common offset of at most two, so a few symbols and one rank
are enough to compare them. See
Kärkkäinen, Sanders and Burkhardt (2006), "Linear work suffix array construction", and for the
distributed version Kulla and Sanders (2007), "Scalable parallel suffix array construction".
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.session import shuffle_partitions
from coursemetrics.storage.workspace import Stage, stage_and_observe

# Target maximum rows per sort partition, and the number of rows sampled for each partition.
ROWS_PER_PARTITION = 500_000
_SAMPLES_PER_PARTITION = 16

_TRIPLE_COLUMNS = ("symbol", "symbol_1", "symbol_2")

# Sort keys for two suffixes that both fall in the sample at offset 0, 1 or 2.
_KEYS_BY_OFFSET = (("rank_0",), ("symbol", "rank_1"), ("symbol", "symbol_1", "rank_2"))
_COVER_COLUMNS = ("residue", "symbol", "symbol_1", "rank_0", "rank_1", "rank_2")

Columns = dict[str, np.ndarray]

# For each row of the first input, counts the rows of the second that are less than it, and less than or equal to it.
Comparator = Callable[[Columns, Columns], np.ndarray]


def rank_suffixes(symbols: DataFrame, depth: int, stage: Stage) -> DataFrame:
    """Add the suffix ``rank`` and partition ID ``part`` to each ``(string, position, symbol, ...)`` row.

    Symbols are positive longs. A suffix ends at the end of its string or at a gap in the positions.
    Ordering is only guaranteed for suffixes that differ within their first ``depth`` symbols, so the
    recursion has log3(depth) levels regardless of repeat length. Ranks are not consecutive.

    Each partition is a range of the suffix array that fits in one task, and ordering by ``(part, rank)``
    gives the full array. Even a very large run of equal suffixes is spread across many partitions.
    """
    return _rank_level(symbols, 1, depth, stage).select(
        *symbols.columns, "part", "rank"
    )


def _rank_level(symbols: DataFrame, stride: int, depth: int, stage: Stage) -> DataFrame:
    """Rank one recursion level, where each symbol encodes ``stride`` original symbols and keeps their start position."""
    position_window = Window.partitionBy("string", F.col("position") % stride).orderBy(
        "position"
    )

    def lead_or_zero(column: str, offset: int) -> Column:
        is_contiguous = (
            F.lead("position", offset).over(position_window)
            == F.col("position") + offset * stride
        )
        return F.coalesce(
            F.when(is_contiguous, F.lead(column, offset).over(position_window)),
            F.lit(0),
        )

    next_symbols = {
        f"symbol_{offset}": lead_or_zero("symbol", offset) for offset in (1, 2)
    }
    triples = symbols.withColumns(
        {"residue": F.expr(f"position div {stride} % 3"), **next_symbols}
    )
    triples, row_count = stage_and_observe(stage, triples, F.count("*"))

    sample = _sample_sort(
        triples.filter("residue != 0").select("string", "position", *_TRIPLE_COLUMNS),
        row_count,
        _TRIPLE_COLUMNS,
        _compare_by_triple,
    )
    if 3 * stride < depth and row_count:
        sample = _rank_level(
            sample.selectExpr("string", "position", "rank AS symbol"),
            3 * stride,
            depth,
            stage,
        )

    ranks = sample.selectExpr("string", "position", "rank AS rank_0")
    ranked = (
        triples.drop("symbol_2")
        .join(ranks, ["string", "position"], "left")
        .fillna({"rank_0": 0})
    )
    with_cover_ranks = stage(
        ranked.withColumns(
            {f"rank_{offset}": lead_or_zero("rank_0", offset) for offset in (1, 2)}
        )
    )
    return _sample_sort(with_cover_ranks, row_count, _COVER_COLUMNS, _compare_by_cover)


def _compare_by_triple(rows: Columns, others: Columns) -> np.ndarray:
    return _rank_bounds(*_encode_sort_keys(rows, others, _TRIPLE_COLUMNS))


def _compare_by_cover(rows: Columns, others: Columns) -> np.ndarray:
    """Compare sample and non-sample suffixes for the DC3 merge, choosing the sort key for each pair of residues."""
    counts = np.zeros((2, len(rows["residue"])), np.int64)
    keys = [
        _encode_sort_keys(rows, others, key_columns) for key_columns in _KEYS_BY_OFFSET
    ]
    for row_residue, other_residue in product(range(3), repeat=2):
        row_keys, other_keys = keys[
            next(
                offset
                for offset in range(3)
                if (row_residue + offset) % 3 and (other_residue + offset) % 3
            )
        ]
        indices = np.flatnonzero(rows["residue"] == row_residue)
        counts[:, indices] += _rank_bounds(
            row_keys[indices], other_keys[others["residue"] == other_residue]
        )
    return counts


def _sample_sort(
    rows: DataFrame, row_count: int, keys: Sequence[str], comparator: Comparator
) -> DataFrame:
    """Add ``part`` and ``rank`` using a sample sort, since ``orderBy`` cannot vary the sort key per pair of rows.

    Rows equal to a splitter get their own range. That range needs no sorting, so it is hash-partitioned
    into a number of buckets proportional to its share of the sample, and equal rows still get equal ranks.
    A row's partition depends only on that row, so the assignment is deterministic across task retries.
    """
    num_partitions = (
        max(
            min(4 * shuffle_partitions(rows.sparkSession), row_count // 100),
            row_count // ROWS_PER_PARTITION,
        )
        + 1
    )
    hashed = rows.withColumn(
        "part", F.shiftrightunsigned(F.xxhash64("string", "position"), 1)
    )
    sample_interval = max(row_count // (num_partitions * _SAMPLES_PER_PARTITION), 1)
    sample = _to_numpy_columns(
        hashed.filter(F.col("part") % sample_interval == 0).select(*keys).toArrow(),
        keys,
    )
    sample_ranks, sample_ends = comparator(sample, sample)
    splitter_indices = np.argsort(sample_ranks)[::_SAMPLES_PER_PARTITION]
    splitter_indices = splitter_indices[
        np.unique(sample_ranks[splitter_indices], return_index=True)[1]
    ]
    splitters = {key: values[splitter_indices] for key, values in sample.items()}
    bucket_counts = np.append(
        2 * (sample_ends - sample_ranks)[splitter_indices] // _SAMPLES_PER_PARTITION
        + 1,
        1,
    )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower, upper = comparator(_to_numpy_columns(batch, keys), splitters)
            bucket_ids = np.where(
                lower < upper,
                batch["part"].to_numpy() // sample_interval % bucket_counts[lower],
                0,
            )
            yield batch.drop_columns("part").append_column(
                "part", pa.array((lower + upper) << 32 | bucket_ids)
            )

    def rank_partition(partition: pa.Table) -> pa.Table:
        columns = _to_numpy_columns(partition, keys)
        first_rank = (partition["part"][0].as_py() >> 32 << 32) + 1
        return partition.append_column(
            "rank", pa.array(first_rank + comparator(columns, columns)[0])
        )

    partitioned = hashed.mapInArrow(assign_partitions, hashed.schema.toNullable())
    return partitioned.groupBy("part").applyInArrow(
        rank_partition, partitioned.schema.toNullable().add("rank", "long")
    )


def _to_numpy_columns(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> Columns:
    return {key: rows[key].to_numpy() for key in keys}


def _encode_sort_keys(
    rows: Columns, others: Columns, key_columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the ``key_columns`` of both inputs as dense integer codes that preserve sort order."""
    codes = None
    for name in key_columns:
        values = (
            rows[name] if rows is others else np.concatenate([rows[name], others[name]])
        )
        column_codes = np.unique(values, return_inverse=True)[1]
        codes = (
            column_codes
            if codes is None
            else np.unique(
                codes * len(column_codes) + column_codes, return_inverse=True
            )[1]
        )
    return (
        (codes, codes)
        if rows is others
        else tuple(np.split(codes, [len(rows[key_columns[0]])]))
    )


def _rank_bounds(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    cumulative_counts = np.cumsum(
        np.bincount(others + 1, minlength=codes.max(initial=0) + 2)
    )
    return np.stack([cumulative_counts[codes], cumulative_counts[codes + 1]])
