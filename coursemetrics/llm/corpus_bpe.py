"""Corpus-level byte-level BPE that encodes each distinct piece (pre-token) only once.

1. Count pieces across all texts. Each task pre-aggregates its counts, so frequent pieces do not cause skew.
2. Apply the vocabulary's merges to each partition of distinct pieces. The result is the corpus *lexicon*.
3. Broadcast a bounded number of the most frequent entries, and look up the rest with a join.
4. Before the join, compress each text to about a third of its size by storing the 1-based index of each common
   piece, or 0 for a rare one. After the join, concatenate the token ids of its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.bpe import ids_to_bytes
from coursemetrics.llm.frames import (
    lean_staging,
    text_digest,
    unique_column_name,
    use_small_batches,
    join_lookup,
)
from coursemetrics.llm.merge_replay import MergeRanks, replay_merges
from coursemetrics.llm.pieces import pretokenise, valid_utf8_bytes
from coursemetrics.llm.ragged import (
    build_binary_array,
    from_varints,
    concat_into_lists,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    to_varints,
)
from coursemetrics.operators.joins import lookup_join
from coursemetrics.storage.workspace import Stage, materialise

# Limits on the number of broadcast pieces and the size of each in bytes. Neither affects the results.
MAX_COMMON_PIECES = 1 << 19
_COMMON_BYTES = 32

# A task flushes its partial counts once it has buffered this many distinct pieces.
_COUNT_BUFFER_PIECES = 1 << 19
_REPLAY_BYTES = 1 << 20


def with_corpus_token_ids(
    docs: DataFrame, ranks: MergeRanks, max_common_pieces: int = MAX_COMMON_PIECES
) -> DataFrame:
    """Add tiktoken-compatible token ``ids`` and their count, ``n_tokens``, to ``docs``.

    Null and empty texts have no tokens, long texts are not truncated, and special tokens are encoded as
    ordinary text. Ties between pairs merge leftmost first. All rows are preserved, duplicate rows get the same
    result, and empty input gives empty output. Document ids are not used. Existing ``ids`` and ``n_tokens``
    columns are overwritten. The text column is shuffled only if it is selected from the result.
    """
    spark = docs.sparkSession
    with lean_staging(spark) as stage:
        lexicon = stage(build_lexicon(docs, ranks))
        is_common = _top_frequency_condition(lexicon, max_common_pieces)
        common_table = (
            lexicon.filter(is_common).toArrow().sort_by([("count", "descending")])
        )
        common_lexicon = spark.sparkContext.broadcast(
            common_table.select(["piece", "ids"])
        )
        rare_ids_df = materialise(
            _lookup_rare_token_ids(
                docs, lexicon.filter(~is_common), common_lexicon, stage
            )
        )

    @F.arrow_udf("binary")
    def encode_piece_indices(texts: pa.Array) -> pa.Array:
        pieces = pretokenise(texts)
        piece_indices = (
            pc.index_in(pieces.values, common_lexicon.value["piece"])
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        return to_varints(build_list_array(piece_indices, list_lengths(pieces)))

    @F.arrow_udf("array<int>")
    def assemble_token_ids(encoded_indices: pa.Array, rare_ids: pa.Array) -> pa.Array:
        piece_indices = from_varints(encoded_indices)
        positions = piece_indices.values.to_numpy() - 1
        positions[positions < 0] = len(common_lexicon.value) + np.arange(
            np.count_nonzero(positions < 0)
        )
        chunks = [
            chunk.cast(pa.list_(pa.int32()))
            for chunk in (*common_lexicon.value["ids"].chunks, rare_ids.flatten())
        ]
        return concat_into_lists(
            pa.concat_arrays(chunks).take(positions), list_lengths(piece_indices)
        )

    indices_col = unique_column_name(docs, "outline")
    indexed_df = docs.withColumn(indices_col, encode_piece_indices(valid_utf8_bytes()))
    encoded_df = join_lookup(
        indexed_df,
        text_digest(),
        rare_ids_df,
        "digest",
        lambda match: {"ids": assemble_token_ids(indices_col, match["rare_ids"])},
    )
    return encoded_df.drop(indices_col).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


def build_lexicon(docs: DataFrame, ranks: MergeRanks) -> DataFrame:
    """Return each distinct ``piece`` in the corpus with its ``count`` and token ``ids``."""
    use_small_batches(docs.sparkSession)
    partial_counts = docs.select(valid_utf8_bytes()).mapInArrow(
        _count_pieces, "piece binary, count long"
    )
    counts = partial_counts.groupBy("piece").agg(F.sum("count").alias("count"))
    return counts.mapInArrow(
        partial(_replay_shard, ranks), "piece binary, count long, ids array<int>"
    )


def decode_bytes(ids: Column, ranks: MergeRanks) -> Column:
    """Decode ``ids`` to bytes, possibly with partial characters. Null lists, null ids and unknown ids yield no bytes."""
    token_bytes = ranks.spellings

    def decode(id_lists: pa.Array) -> pa.Array:
        return ids_to_bytes(id_lists, token_bytes).fill_null(b"")

    return F.arrow_udf(decode, "binary")(ids)


def pack_token_ids(ids: Column) -> Column:
    """Pack ``ids`` as little-endian uint32, the format training jobs read. A null list yields empty bytes."""

    def pack(id_lists: pa.Array) -> pa.Array:
        return build_binary_array(
            id_lists.flatten().to_numpy().astype("<u4"),
            4 * lengths_to_offsets(list_lengths(id_lists)),
        )

    return F.arrow_udf(pack, "binary")(ids)


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Table] = []
    for batch in batches:
        batch_counts = pa.table(
            pc.value_counts(pretokenise(batch[0]).values).flatten(), ["piece", "count"]
        )
        totals = (
            pa.concat_tables([*buffer, batch_counts])
            .group_by("piece", use_threads=False)
            .aggregate([("count", "sum")])
        )
        buffer = [totals.rename_columns({"count_sum": "count"})]
        if (
            len(totals) >= _COUNT_BUFFER_PIECES
            or totals.nbytes >= _COUNT_BUFFER_PIECES * _COMMON_BYTES
        ):
            yield from buffer.pop().to_batches()
    for table in buffer:
        yield from table.to_batches()


def _replay_shard(
    ranks: MergeRanks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's pieces. Batches are buffered because a replay costs one step per merge at any input size."""

    def encode_batches(buffered_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        entries = pa.concat_batches(buffered_batches)
        return entries.append_column("ids", replay_merges(entries["piece"], ranks))

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered["piece"].nbytes for buffered in buffer) >= _REPLAY_BYTES:
            yield encode_batches(buffer)
            buffer = []
    if buffer:
        yield encode_batches(buffer)


def _top_frequency_condition(lexicon: DataFrame, limit: int) -> Column:
    """Build a filter for at most ``limit`` frequent, short pieces, using a count histogram of a few hundred buckets."""
    bucket = F.expr("floor(8 * log2(count))")
    is_short = F.length("piece") <= _COMMON_BYTES
    histogram = (
        lexicon.filter(is_short)
        .groupBy(bucket.alias("level"))
        .count()
        .toArrow()
        .sort_by([("level", "descending")])
    )
    top_buckets = histogram["level"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    return (
        is_short & (bucket >= int(top_buckets[-1]))
        if len(top_buckets)
        else F.lit(False)
    )


def _lookup_rare_token_ids(
    docs: DataFrame, rare_lexicon: DataFrame, common_lexicon: Broadcast, stage: Stage
) -> DataFrame:
    """Return each distinct text's ``digest`` and the ordered token ids of its pieces not in ``common_lexicon``."""

    @F.arrow_udf("array<binary>")
    def extract_rare_pieces(texts: pa.Array) -> pa.Array:
        pieces = pretokenise(texts)
        is_rare = ~pc.is_in(pieces.values, common_lexicon.value["piece"]).to_numpy(
            zero_copy_only=False
        )
        return build_list_array(
            pieces.values.filter(is_rare),
            np.diff(np.searchsorted(np.flatnonzero(is_rare), pieces.offsets)),
        )

    pieces_df = docs.select(
        text_digest().alias("digest"),
        extract_rare_pieces(valid_utf8_bytes()).alias("pieces"),
    )
    numbered_df = stage(
        pieces_df.dropDuplicates(["digest"]).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    # A digest is larger than a piece, so keep it only on each text's first piece to reduce shuffle size.
    exploded_df = numbered_df.selectExpr(
        "number", "digest", "posexplode(pieces) AS (place, piece)"
    )
    joined_df = lookup_join(
        exploded_df.withColumn("digest", F.expr("if(place = 0, digest, NULL)")),
        rare_lexicon,
        ["piece"],
    )
    ordered_ids = F.expr("sort_array(collect_list(struct(place, ids))).ids AS rare_ids")
    return (
        joined_df.groupBy("number")
        .agg(F.max("digest").alias("digest"), ordered_ids)
        .drop("number")
    )
