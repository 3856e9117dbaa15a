"""Tests for BM25 search, using a brute-force reference that scores every query-document pair."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from coursemetrics.llm import queries, statements
from coursemetrics.llm.ball_tree import BallTree, SparseVectors
from coursemetrics.llm.lexical_search import Bm25Params, search
from coursemetrics.llm.searching import TopKAccumulator
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def reference_bm25_ranking(
    docs: list[tuple],
    query_rows: list[tuple],
    top_k: int,
    k1_tenths: int,
    b_percent: int,
) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                (text or "").encode().lower(),
            )
        )

    doc_term_counts = [(doc_id, count_terms(text)) for doc_id, text in docs]
    n_documents = sum(bool(tf) for _, tf in doc_term_counts)
    n_terms = sum(tf.total() for _, tf in doc_term_counts)
    doc_freq = Counter(term for _, tf in doc_term_counts for term in tf)

    def score(query: Counter, tf: Counter) -> int:
        length_norm = 100 - b_percent + b_percent * tf.total() * n_documents // n_terms
        idf_weights = {
            term: math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            for term in tf & query
        }
        return sum(
            weight * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))
            for term, weight in idf_weights.items()
        )

    rows = []
    for query_id, query in (
        (query_id, count_terms(text)) for query_id, text in query_rows
    ):
        top_hits = sorted(
            (-score(query, tf), doc_id)
            for doc_id, tf in doc_term_counts
            if doc_id is not None
        )[:top_k]
        rows += [
            (query_id, rank, doc_id, -negated_score)
            for rank, (negated_score, doc_id) in enumerate(top_hits, 1)
            if negated_score
        ]
    return rows


def make_queries_df(spark, query_rows: list[tuple]):
    ids, texts = zip(*query_rows) if query_rows else ((), ())
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "query_id")


def to_sparse_vectors(dense: np.ndarray) -> SparseVectors:
    rows, terms = np.nonzero(dense)
    return SparseVectors(
        np.searchsorted(rows, range(len(dense) + 1)), terms, dense[rows, terms]
    )


@pytest.mark.parametrize(
    "top, bm25, block_bytes",
    [(50, Bm25Params(), 1 << 20), (3, Bm25Params(12, 100), 3000)],
)
def test_rankings_match_brute_force(spark, top, bm25, block_bytes):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randint(1, 80), n) for n in range(300)),
        *[generate_text(30, 1)] * 150,
    ]
    texts.append(generate_text(170_000) + " needle")
    ids = rng.sample(range(-1000, 1000), len(texts))
    ids[6], ids[20] = ids[5], None
    query_rows = [(n, generate_text(12, n)) for n in range(8)] + list(
        enumerate(EDGE_CASE_TEXTS, 10)
    )
    query_rows += [
        (1, "Needle, NEEDLE_the"),
        (None, "twice"),
        (30, "unheard"),
        (31, generate_text(400, 5)),
    ]
    actual_df = search(
        make_documents_df(spark, texts, ids).repartition(5),
        make_queries_df(spark, query_rows),
        top,
        bm25,
        block_bytes,
    )
    assert_rows(
        actual_df,
        reference_bm25_ranking(
            list(zip(ids, texts)), query_rows, top, bm25.k1_tenths, bm25.b_percent
        ),
    )


@pytest.mark.parametrize(
    "texts, asked",
    [([], [(1, "a")]), (["a"], []), ([None, "?"], [(1, "a")]), (["a"], [(1, "")])],
)
def test_returns_no_results_when_documents_or_queries_have_no_terms(
    spark, texts, asked
):
    actual_df = search(make_documents_df(spark, texts), make_queries_df(spark, asked))
    assert actual_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert actual_df.isEmpty()


def test_term_in_every_document_has_zero_weight(spark):
    texts = ["all"] * 4500 + ["all but"]
    actual_df = search(
        make_documents_df(spark, texts).coalesce(1),
        make_queries_df(spark, [(1, "all"), (2, "all but")]),
    )
    assert_rows(actual_df.drop("score"), [(2, 1, 4500)])


@pytest.mark.parametrize("rows, greatest", [(1, 5), (9, 2), (100, 3), (257, 10**6)])
def test_row_scores_never_exceed_ancestor_node_bounds(rows, greatest):
    rng = np.random.default_rng(rows)
    # Nearly equal values make the radius tiny relative to the vector norms, which exposes rounding errors.
    points = rng.integers(greatest - 2, greatest + 1, (rows, 12)) * (
        rng.random((rows, 12)) < np.arange(12) / 8
    )
    weights = rng.integers(0, 30_000, (40, 12)) * (rng.random((40, 12)) < 0.7)
    tree = BallTree(to_sparse_vectors(points), np.arange(rows), leaf_rows=2)
    for node in range(1, 2 << ((rows - 1) // 2).bit_length()):
        bounds = tree.bounds(
            to_sparse_vectors(weights), np.arange(40), np.full(40, node)
        )
        assert (bounds >= (weights @ points[tree.ids_below(node)].T).max(axis=1)).all()
    assert sorted(tree.ids_below(1)) == list(range(rows))


def test_ball_tree_search_prunes_off_topic_subtrees():
    rng = np.random.default_rng(0)
    topic_mask = rng.integers(0, 20, (4000, 1)) == np.arange(400) // 20
    points = rng.integers(1, 1000, (4000, 400)) * (
        rng.random((4000, 400)) < np.where(topic_mask, 0.8, 0.01)
    )
    weights = points[:50] // 100
    top_k = TopKAccumulator(np.ones(50), 10)
    n_scored_pairs = BallTree(to_sparse_vectors(points), np.arange(4000)).search(
        to_sparse_vectors(weights), top_k
    )
    expected_ids = np.argsort(-(weights @ points.T), axis=1, kind="stable")[:, :10]
    assert top_k.batch()["id"].to_pylist() == expected_ids.ravel().tolist()
    assert n_scored_pairs < 0.15 * 50 * 4000


def test_benchmark_query_matches_reference_sql(spark, small_data):
    assert_same_table(
        queries.benchmark_matches(spark, small_data),
        run_sql(small_data, statements.BM25_RANKING_SQL),
    )
