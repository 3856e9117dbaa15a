import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from coursemetrics.llm import queries
from coursemetrics.llm.keys import KeyIndex, count_keys
from coursemetrics.llm.ppm import train_ppm
from coursemetrics.llm.scoring import score_texts, train_unigrams
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_input_order,
    junk,
    generate_text,
)


def get_context_byte_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    data = b"\xff" * order + (text or "").encode() + b"\xff"
    return [(data[end - order : end], data[end]) for end in range(order, len(data))]


def reference_ppm(texts: list[str | None], order: int):
    """Return a function that computes P(byte | context) using textbook PPM with symbol exclusion."""
    trie = defaultdict(Counter)
    for context, byte in (
        event for text in texts for event in get_context_byte_pairs(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][byte] += 1

    def probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in trie[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return probability


def tokenise(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def unigram_score(counts: Counter, text: str | None) -> tuple[int, int, float]:
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    token_counts = [counts[token] for token in tokenise(text)]
    return (
        len(token_counts),
        sum(count > 0 for count in token_counts),
        sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts),
    )


def test_scores_match_brute_force_regardless_of_broadcast_limit(spark):
    training_texts = [
        *EDGE_CASE_TEXTS[:4],
        *(generate_text(150, seed % 9) for seed in range(12)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(150),
        generate_text(150, 99),
        junk(1),
        generate_text(700, 5) * 220,
    ]
    training_df = make_documents_df(spark, training_texts)
    models = {
        "ppm": train_ppm(training_df, order=3),
        "unigrams": train_unigrams(training_df),
    }
    probability = reference_ppm(training_texts, 3)
    counts = Counter(token for text in training_texts for token in tokenise(text))
    for context in (b"the", b"zhe", b"zzz"):
        assert sum(probability(context, byte) for byte in range(256)) == pytest.approx(
            1
        )

    for broadcast_limit in (200, 1 << 22):
        for text, row in zip(
            texts,
            collect_in_input_order(
                score_texts(make_documents_df(spark, texts), models, broadcast_limit),
                len(texts),
            ),
        ):
            event_counts = Counter(get_context_byte_pairs(text, 3))
            expected = sum(
                count * math.log10(probability(*event))
                for event, count in event_counts.items()
            )
            assert (
                row["ppm"]["n_events"],
                row["ppm"]["log_probability"],
            ) == pytest.approx((event_counts.total(), expected))
            assert tuple(row["unigrams"].values()) == pytest.approx(
                unigram_score(counts, text)
            )


def test_language_scores_query_trains_on_four_folds_and_holds_out_one(
    spark, small_data
):
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc in docs
        if doc["doc_id"] not in held_out_ids
        for token in tokenise(doc["text"])
    )
    scored_df = queries.language_scores(spark, small_data)
    assert_rows(
        scored_df.select(
            "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
        ),
        [
            (
                d["doc_id"],
                d["doc_id"] in held_out_ids,
                counts.total(),
                *unigram_score(counts, d["text"]),
            )
            for d in docs
        ],
    )
    assert scored_df.filter("held_out").selectExpr("avg(bits_per_byte)").first()[0] < 3


def test_count_keys_merges_partial_counts_from_one_task(spark):
    counts_df = count_keys(
        spark.range(3, numPartitions=1),
        lambda row_id: [np.arange(1_100_000) + 1_000_000 * row_id],
    )
    assert_rows(
        counts_df.groupBy("count").agg({"key": "count"}), [(1, 2_900_000), (2, 200_000)]
    )


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_key_index_finds_only_indexed_keys(count):
    keys = np.append(0, np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 9999))
    assert KeyIndex(keys[:count]).find(keys).tolist() == [
        min(i, count) for i in range(10_000)
    ]
