"""Exact BM25 ranking of a corpus for many queries, using integer arithmetic.

A score is the inner product of a query's term weights and a document's saturated term frequencies. Queries are
processed in bounded blocks. For each block, documents are reduced map-side to the block's terms, and Spark computes
the corpus statistics. Each task then indexes its documents in ball trees and runs a best-first search. Only each
task's top-k documents are shuffled, so neither frequent terms nor heavily duplicated documents cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.ball_tree import BallTree, SparseVectors
from coursemetrics.llm.frames import text_bytes, use_small_batches
from coursemetrics.llm.ragged import (
    build_binary_array,
    flatten_bytes,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    list_parent_indices,
)
from coursemetrics.llm.searching import (
    TOP_K_SCHEMA,
    TopKAccumulator,
    merge_top_k,
    iter_query_blocks,
)
from coursemetrics.llm.sequences import ALPHANUMERIC
from coursemetrics.operators.joins import union_all
from coursemetrics.storage.workspace import (
    Stage,
    materialise,
    stage_and_observe,
    staging,
)

# Bytes of query text per block. A fixed overhead per query also bounds the number of queries.
BLOCK_BYTES = 1 << 20
_QUERY_BYTES = 256

_TREE_ROWS = 2048
_VECTOR_SCHEMA = "doc_id long, n long, terms array<int>, counts array<int>"
_CASE_FOLD_TABLE = np.frombuffer(ALPHANUMERIC, np.uint8)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term frequency saturation (k1, in tenths) and document length normalisation (b, in percent)."""

    k1_tenths: int = 20
    b_percent: int = 50

    def weight(self, num_docs: int) -> Column:
        """Return a term's inverse document frequency in thousandths, computed from the ``df`` column."""
        return F.expr(f"floor(1000 * ln({2 * num_docs + 2}D / (2 * df + 1)))")

    def damping(self, num_docs: int, total_terms: int) -> Column:
        """Return the half-saturation term frequency, in thousandths, for a document of ``n`` terms."""
        length_norm = f"{self.b_percent} * cast(n AS decimal(18)) * {num_docs} DIV {max(total_terms, 1)}"
        return F.expr(f"{self.k1_tenths} * (100 - {self.b_percent} + {length_norm})")


def search(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 50,
    bm25: Bm25Params | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``top`` documents scoring above 0 for each ``(query_id, text)`` as ``query_id, rank, doc_id, score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each distinct query
    term counts once. Null and empty texts have no terms, so they never match and are excluded from the document
    count. Long texts are not truncated. Ties are broken by ascending ``doc_id``. Duplicate rows in either input
    are treated independently. Documents with a null id contribute to the corpus statistics but are not
    returned. Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    doc_texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("data"))
    query_texts = queries.select("query_id", text_bytes().alias("data"))
    results = [
        query_texts.limit(0).selectExpr(
            "query_id", "0 AS rank", "0L AS doc_id", "0L AS score"
        )
    ]
    with staging(spark) as stage:
        for block in iter_query_blocks(
            query_texts, F.length("data") + _QUERY_BYTES, block_bytes, stage
        ):
            with staging(spark) as stage_block:
                results.append(
                    materialise(
                        _search_block(
                            doc_texts, block, top, bm25 or Bm25Params(), stage_block
                        )
                    )
                )
    return union_all(results)


def split_terms(texts: pa.Array) -> pa.ListArray:
    """Split each text into terms, preserving order and duplicates."""
    data, offsets = flatten_bytes(texts)
    folded = _CASE_FOLD_TABLE[data]
    in_term = folded != ord(" ")
    continues_term = np.concatenate([[False], in_term[1:] & in_term[:-1], [False]])[
        : len(data) + 1
    ]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:]) + 1
    return build_list_array(
        build_binary_array(folded[in_term], lengths_to_offsets(ends - starts)),
        np.diff(np.searchsorted(starts, offsets)),
    )


def _search_block(
    doc_texts: DataFrame, block: pa.Table, top: int, bm25: Bm25Params, stage: Stage
) -> DataFrame:
    query_terms = split_terms(block["data"].combine_chunks())
    vocabulary = query_terms.values.unique()
    corpus_stats = F.expr("struct(count_if(n > 0), zeroifnull(sum(n)))")
    term_counts = doc_texts.mapInArrow(
        partial(_count_terms, vocabulary), _VECTOR_SCHEMA
    )
    doc_vectors, (num_docs, total_terms) = stage_and_observe(
        stage, term_counts, corpus_stats
    )

    doc_frequencies = (
        doc_vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )
    idf_table = doc_frequencies.select(
        "term", bm25.weight(num_docs).alias("weight")
    ).toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    queries = _build_count_vectors(query_terms, vocabulary)

    candidates_df = doc_vectors.filter("size(terms) > 0 AND doc_id IS NOT NULL")
    local_top_k_df = candidates_df.withColumn(
        "damping", bm25.damping(num_docs, total_terms)
    ).mapInArrow(
        partial(_search_trees, queries._replace(values=weights[queries.terms]), top),
        TOP_K_SCHEMA,
    )
    query_ids_df = doc_texts.sparkSession.createDataFrame(
        pa.table({"list": range(len(block)), "query_id": block["query_id"]})
    )
    ranked_df = merge_top_k(local_top_k_df, ["list"], top).join(
        F.broadcast(query_ids_df), "list"
    )
    return ranked_df.selectExpr("query_id", "rank", "id AS doc_id", "score")


def _build_count_vectors(
    term_lists: pa.ListArray, vocabulary: pa.Array
) -> SparseVectors:
    """Build a sparse term frequency vector over ``vocabulary`` for each text."""
    term_ids = pc.index_in(term_lists.values, vocabulary).fill_null(-1).to_numpy()
    packed_keys, counts = np.unique(
        (list_parent_indices(term_lists) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    return SparseVectors(
        np.searchsorted(packed_keys >> 32, range(len(term_lists) + 1)),
        packed_keys.astype(np.int32),
        counts,
    )


def _count_terms(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        term_lists = split_terms(batch["data"])
        offsets, terms, counts = _build_count_vectors(term_lists, vocabulary)
        list_columns = {
            "terms": build_list_array(terms, np.diff(offsets)),
            "counts": build_list_array(counts.astype(np.int32), np.diff(offsets)),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n": list_lengths(term_lists).astype(np.int64),
                **list_columns,
            }
        )


def _search_trees(
    queries: SparseVectors, top: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a partition's ball trees with a shared top-k accumulator, so earlier results prune later trees."""
    top_k = TopKAccumulator(np.ones(len(queries.offsets) - 1), top)
    for rows in (
        batch.slice(start, _TREE_ROWS)
        for batch in batches
        for start in range(0, len(batch), _TREE_ROWS)
    ):
        lengths = list_lengths(rows["terms"])
        counts = rows["counts"].flatten().to_numpy().astype(np.int64)
        saturated_tf = (
            10**9
            * counts
            // (1000 * counts + np.repeat(rows["damping"].to_numpy(), lengths))
        )
        vectors = SparseVectors(
            lengths_to_offsets(lengths),
            rows["terms"].flatten().to_numpy(),
            saturated_tf,
        )
        BallTree(vectors, rows["doc_id"].to_numpy()).search(queries, top_k)
    yield top_k.batch()
