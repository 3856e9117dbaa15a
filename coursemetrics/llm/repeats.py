"""Exact substring deduplication: find and remove long repeated substrings of a corpus using a suffix array.

A byte-level suffix array would shuffle about twenty times the corpus size at every step. This one is
built over phrases of about 60 bytes, and the result is still byte-exact:

1. Split texts into phrases at minimisers, so equal substrings split identically except near their ends.
2. Discard phrases that occur only once, since they cannot be part of a repeat. See Dementiev et al.
   (2008), "Better external memory suffix array construction".
3. Sort the suffixes of the remaining phrases with the difference-cover algorithm.
4. Compare each suffix's bytes with those of its neighbours in the array. If the full prefix and the
   preceding bytes match, mark them as repeated. This covers the interior of every repeat.
5. If only the head of a prefix matches, a repeat may begin or end there. ``repeat_ends`` checks these
   positions exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.llm.frames import (
    make_batched_udf,
    lean_staging,
    text_bytes,
    text_digest,
    join_lookup,
)
from coursemetrics.llm.keys import bloom_prefilter
from coursemetrics.llm.repeat_ends import find_repeated_windows
from coursemetrics.llm.sequences import HASH_MULTIPLIER, byte_windows
from coursemetrics.llm.suffix_array import rank_suffixes
from coursemetrics.operators.joins import lookup_join, semi_join, union_all
from coursemetrics.storage.workspace import Stage, materialise

MIN_BYTES = 400

# Shorter than most 50-word prose passages, but longer than most boilerplate sentences.
PASSAGE_BYTES = 256

# Longer texts are processed in overlapping chunks to bound row and group sizes.
CHUNK_BYTES = 1 << 16

# Number of leading phrases used to sort suffixes; a window holds about seven. Does not affect results.
_DEPTH = 9


@dataclass(frozen=True)
class _PhraseConfig:
    """Splitting parameters that give every ``window``-byte substring a phrase boundary in its first ``reach`` bytes."""

    window: int

    @property
    def seed(self) -> int:
        """Number of bytes hashed to select a phrase boundary."""
        return min(max(self.window // 4, 1), 8)

    @property
    def reach(self) -> int:
        return max((self.window - self.seed) // 3, 1)

    @property
    def head(self) -> int:
        """Minimum number of bytes over which equal windows have the same phrases, from their shared boundary."""
        return self.window - 2 * self.reach - self.seed + 2

    @property
    def middle(self) -> int:
        """Number of bytes after a boundary shared by all windows that start within ``reach`` before it."""
        return self.window - self.reach + 1

    def phrases(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase boundaries and a hashed symbol for each phrase.

        A boundary is the position of the leftmost minimum hash in any ``reach`` consecutive positions.
        """
        hashes = ~byte_windows(data, self.seed) * HASH_MULTIPLIER
        minimisers = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            minimisers = np.minimum(minimisers[:-step], minimisers[step:])
            width = width + step
        boundaries = minimisers[
            np.append(True, minimisers[1:] != minimisers[:-1])
        ].astype(np.int32)
        symbols = [
            xxhash.xxh3_64_intdigest(data[start:end]) >> 1 or 1
            for start, end in pairwise(boundaries.tolist())
        ]
        return boundaries, np.array(symbols, np.int64)


def with_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add a ``spans`` column with the maximal ``[start, end)`` UTF-8 byte ranges covered by repeated substrings.

    A substring is repeated if it has at least ``min_bytes`` bytes and also occurs in another row or
    elsewhere in the same text, including overlaps. Every occurrence is marked, so duplicate rows are
    all marked. Substrings never cross text boundaries. Null, empty and shorter texts have no spans,
    and long texts are searched in full. IDs are ignored, and any existing ``spans`` column is replaced.
    """
    if min_bytes < 2:
        raise ValueError("a repeated string has at least two bytes")
    config = _PhraseConfig(min_bytes)
    chunks = _split_into_chunks(docs, min_bytes, chunk_bytes)
    phrases = make_batched_udf(
        config.phrases, "struct<cuts: array<int>, symbols: array<long>>"
    )("data")
    with lean_staging(docs.sparkSession) as stage:
        parsed = stage(
            chunks.withColumns({"size": F.length("data"), "phrases": phrases}).drop(
                "data"
            )
        )
        distinct_chunks = parsed.groupBy("chunk", "size").agg(
            F.count("*").alias("copies"), F.first("phrases").alias("one")
        )
        chunks_with_ids = distinct_chunks.withColumn(
            "string", F.monotonically_increasing_id()
        )
        strings = stage(
            chunks_with_ids.select("string", "chunk", "size", "copies", "one.*")
        )
        chunk_lookup = strings.select("string", "chunk")

        suffixes = rank_suffixes(_find_repeated_phrases(strings, config), _DEPTH, stage)
        compared = stage(
            _compare_neighbours(
                _with_context_bytes(suffixes, chunk_lookup, chunks, config, stage)
            )
        )
        candidate_blocks = compared.filter("before IS NOT NULL").withColumn(
            "string", F.expr("if(settled, NULL, string)")
        )
        span_dfs = [
            strings.filter("copies > 1").selectExpr(
                "string", "0 AS start", "size AS end"
            ),
            compared.filter("settled").select("string", "extent.*"),
            find_repeated_windows(candidate_blocks, config.reach - 1, stage).selectExpr(
                "string", "int(first) AS start", f"int(last) + {min_bytes} AS end"
            ),
        ]
        # Spans that start less than a window apart overlap, so they can be merged before any shuffle.
        span_bins = union_all(span_dfs).groupBy(
            "string", F.expr(f"start DIV {min_bytes}")
        )
        chunk_spans = _merge_spans(
            span_bins.agg(F.min("start").alias("start"), F.max("end").alias("end")),
            "string",
        )
        chunk_offsets = parsed.select("digest", "offset", "chunk").distinct()
        spans_with_offsets = lookup_join(
            chunk_offsets, chunk_spans.join(chunk_lookup, "string"), ["chunk"]
        )
        spans = _merge_spans(
            spans_with_offsets.selectExpr(
                "digest", "start + offset AS start", "end + offset AS end"
            ),
            "digest",
        )
        spans_by_digest = materialise(
            spans.groupBy("digest").agg(
                F.expr("sort_array(collect_list(struct(start, end))) spans")
            )
        )
    return join_lookup(
        docs,
        text_digest(),
        spans_by_digest,
        "digest",
        lambda row: {"spans": F.coalesce(row["spans"], F.array())},
    )


def remaining_bytes() -> Column:
    """Return the bytes of ``text`` outside its ``spans``. A span boundary may split a multi-byte character."""
    return _concat_outside_spans(lambda data, boundary, direction: boundary).cast(
        "binary"
    )


def remaining_text() -> Column:
    """Return ``text`` without the characters that overlap its ``spans``, or null if the text is null."""

    def align_to_char_boundary(
        data: Column, boundary: Column, direction: int
    ) -> Column:
        positions = [boundary + direction * steps for steps in range(4)]
        return F.coalesce(
            *(
                F.when(~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in positions
            ),
            boundary,
        )

    return F.when(
        F.size("spans") > 0, _concat_outside_spans(align_to_char_boundary)
    ).otherwise(F.col("text"))


def _split_into_chunks(
    docs: DataFrame, window_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Split texts into chunks that overlap by less than a window, so each window lies in exactly one chunk."""
    texts = docs.select(
        text_digest().alias("digest"), text_bytes().alias("data")
    ).filter(F.length("data") >= window_bytes)
    exploded = texts.withColumn(
        "offset",
        F.expr(f"explode(sequence(0, length(data) - {window_bytes}, {chunk_bytes}))"),
    )
    chunks = exploded.withColumn(
        "data", F.expr(f"substring(data, offset + 1, {chunk_bytes + window_bytes - 1})")
    )
    return chunks.withColumn("chunk", F.unhex(F.sha2("data", 256)))


def _find_repeated_phrases(strings: DataFrame, config: _PhraseConfig) -> DataFrame:
    """Return the repeated phrases that form consecutive runs long enough for a repeated substring.

    ``head`` is the number of bytes a suffix is guaranteed to share with a neighbour in the suffix array
    if one of its windows is repeated. It is null if the rest of the run is too short.
    """
    phrases = strings.selectExpr(
        "string", "cuts", "posexplode(symbols) AS (position, symbol)"
    ).selectExpr(
        "string",
        "position",
        "symbol",
        "cuts[position] AS start",
        "cuts[position + 1] AS end",
    )
    repeated = semi_join(
        phrases, phrases.groupBy("symbol").count().filter("count > 1"), ["symbol"]
    )
    position_window = Window.partitionBy("string").orderBy("position")
    run_window = Window.partitionBy("string", "run")
    sorted_prefix_bytes = F.lead("start", _DEPTH).over(position_window) - F.col("start")
    return (
        repeated.withColumns(
            {
                "run": F.col("position") - F.row_number().over(position_window),
                "ordered": sorted_prefix_bytes,
            }
        )
        .withColumns(
            {
                "run_start": F.min("start").over(run_window),
                "run_end": F.max("end").over(run_window),
            }
        )
        .filter(f"run_end - run_start >= {config.head}")
        .withColumn(
            "head",
            F.expr(
                f"if(run_end - start >= {config.head}, least(ordered, {config.head}), NULL)"
            ),
        )
        .select("string", "position", "symbol", "start", "head")
    )


def _with_context_bytes(
    suffixes: DataFrame,
    chunk_lookup: DataFrame,
    chunks: DataFrame,
    config: _PhraseConfig,
    stage: Stage,
) -> DataFrame:
    """Build a block of windows for each suffix: a ``middle`` hash of ``[start, end)`` and the surrounding bytes."""
    suffix_list = F.expr("collect_list(struct(part, rank, start, head)) AS suffixes")
    suffixes_by_chunk = stage(
        suffixes.filter("head IS NOT NULL")
        .groupBy("string")
        .agg(suffix_list)
        .join(chunk_lookup, "string")
    )
    matched_chunks = (
        bloom_prefilter(chunks.select("chunk", "data"), suffixes_by_chunk, "chunk")
        .dropDuplicates(["chunk"])
        .join(suffixes_by_chunk, "chunk")
    )
    flank, middle = config.reach - 1, config.middle
    return (
        matched_chunks.selectExpr("string", "data", "inline(suffixes)")
        .filter(f"start + {middle} <= length(data)")
        .selectExpr(
            "string",
            "part",
            "rank",
            "start",
            f"start + {middle} AS end",
            "xxhash64(substring(data, start + 1, head)) AS head",
            f"xxhash64(substring(data, start + 1, {middle})) AS middle",
            f"substring(data, greatest(start - {flank}, 0) + 1, least(start, {flank})) AS before",
            f"substring(data, start + {middle} + 1, {flank}) AS after",
        )
    )


def _compare_neighbours(blocks: DataFrame) -> DataFrame:
    """Return the suffixes whose head matches a neighbour's, flagged as ``settled`` if the whole block matches.

    The first and last suffix of a partition cannot be compared with both neighbours, so they are always kept.
    In a run of identical blocks, only the first retains its middle hash and context bytes.
    """
    rank_window = Window.partitionBy("part").orderBy("rank", "before")

    def matches_neighbour(value: Column) -> Column:
        return (value == F.lag(value).over(rank_window)) | (
            value == F.lead(value).over(rank_window)
        )

    block = F.struct("middle", "before", "after")
    compared = blocks.withColumns(
        {
            "promising": F.coalesce(matches_neighbour(F.col("head")), F.lit(True)),
            "settled": F.coalesce(matches_neighbour(block), F.lit(False)),
            "follows": block == F.lag(block).over(rank_window),
        }
    )
    return compared.filter("promising").selectExpr(
        "string",
        "start",
        "settled",
        "struct(start - length(before) AS start, end + length(after) AS end) AS extent",
        *(
            f"if(follows, NULL, {name}) AS {name}"
            for name in ("middle", "before", "after")
        ),
    )


def _merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent spans for each ``key``."""
    start_window = Window.partitionBy(key).orderBy("start")
    previous_max_end = F.max("end").over(
        start_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("apart", F.col("start") > previous_max_end).withColumn(
        "run", F.count_if("apart").over(start_window)
    )
    return (
        runs.groupBy(key, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _concat_outside_spans(
    adjust_boundary: Callable[[Column, Column, int], Column],
) -> Column:
    """Concatenate the segments of ``text`` outside its ``spans``, applying ``adjust_boundary`` to both ends of each."""

    def concat_segments(data: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            start = adjust_boundary(data, start, 1)
            end = adjust_boundary(data, end, -1)
            return F.substring(data, start + 1, end - start).cast("string")

        boundaries = F.array_prepend(F.col("spans.end"), 0), F.array_append(
            F.col("spans.start"), F.length(data)
        )
        return F.concat_ws("", F.zip_with(*boundaries, extract_segment))

    # Pass the bytes as a lambda argument to avoid copying them for every span.
    return F.transform(F.array(text_bytes()), concat_segments)[0]
