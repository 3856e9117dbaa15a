"""Tests for BPE encoding by merge replay, using tiktoken as the reference."""

import base64
import hashlib
import os
import random
import struct
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from coursemetrics.llm import corpus_bpe, queries
from coursemetrics.llm.merge_replay import MergeRanks, replay_merges
from coursemetrics.llm.pieces import pretokenise
from coursemetrics.llm.ragged import from_varints, to_varints
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_input_order,
    generate_text,
)
from tests.llm.test_pieces import PATTERN, generate_edge_case_texts

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(
    token_ranks: dict[bytes, int], pattern: str = PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=token_ranks, special_tokens={}
    )


def load_token_ranks(file_name: str) -> dict[bytes, int]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file_name), "rb") as file:
        return {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }


@pytest.fixture(scope="module")
def library():
    return make_tiktoken_encoding(load_token_ranks(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def ranks():
    return queries.read_ranks()


@pytest.mark.parametrize("common_pieces", [0, 40, corpus_bpe.MAX_COMMON_PIECES])
def test_encoding_matches_tiktoken_and_round_trips_on_edge_cases(
    spark, library, ranks, common_pieces
):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(300),
        *(char * count for char in "a= " for count in (2, 3, 65, 5000)),
    ]
    texts += [
        "".join(filter(str.isalpha, generate_text(2000))),
        generate_text(170_000),
        *[generate_text(50)] * 150,
    ]
    encoded_df = corpus_bpe.with_corpus_token_ids(
        make_documents_df(spark, texts, ids=[None, 1] * len(texts)),
        ranks,
        common_pieces,
    )
    rows = collect_in_input_order(
        encoded_df.withColumn("back", corpus_bpe.decode_bytes(F.col("ids"), ranks)),
        len(texts),
    )
    for text, row in zip(texts, rows):
        assert row["ids"] == library.encode_ordinary(text or "")
        assert (row["n_tokens"], row["back"]) == (
            len(row["ids"]),
            (text or "").encode(),
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_produces_no_tokens(spark, ranks, texts):
    rows = collect_in_input_order(
        corpus_bpe.with_corpus_token_ids(make_documents_df(spark, texts), ranks),
        len(texts),
    )
    assert [(row["ids"], row["n_tokens"]) for row in rows] == [([], 0)] * len(texts)


def test_lexicon_contains_distinct_pieces_with_counts(spark, library, ranks):
    texts = [generate_text(200, seed) for seed in range(20)]
    counts = Counter(pretokenise(pa.array(texts)).values.to_pylist())
    expected = [
        (piece, count, library.encode_ordinary(piece.decode()))
        for piece, count in counts.items()
    ]
    assert_rows(
        corpus_bpe.build_lexicon(make_documents_df(spark, texts).repartition(3), ranks),
        expected,
    )


@pytest.mark.parametrize("seed", range(20))
def test_replay_merges_matches_tiktoken_on_small_trained_vocabularies(seed):
    rng = random.Random(seed)
    token_ranks = dict(BYTE_VOCABULARY)
    words = ["".join(rng.choices("aab c", k=rng.randint(1, 60))) for _ in range(200)]
    for _ in range(40):
        encoding = make_tiktoken_encoding(token_ranks, ".+")
        pair_counts = Counter(
            pair
            for token_ids in map(encoding.encode_ordinary, words[:100])
            for pair in zip(token_ids, token_ids[1:])
        )
        token_ranks[
            encoding.decode_bytes(rng.choice(pair_counts.most_common(5))[0])
        ] = len(token_ranks)
    token_ranks[b"no merge leads here"] = len(token_ranks)
    words += ["no merge leads here", "no merge leads here!"]
    actual = replay_merges(pa.array(words, pa.binary()), MergeRanks.of(token_ranks))
    assert actual.to_pylist() == list(
        map(make_tiktoken_encoding(token_ranks, ".+").encode_ordinary, words)
    )


def test_replay_merges_matches_tiktoken_on_multilingual_vocabulary():
    rng = random.Random(0)
    token_ranks = load_token_ranks("byte_bpe_multi_50k.tiktoken")
    tokens = [token.decode(errors="ignore") for token in token_ranks]
    words = list(filter(None, ("".join(rng.choices(tokens, k=3)) for _ in range(5000))))
    actual = replay_merges(pa.array(words, pa.binary()), MergeRanks.of(token_ranks))
    assert actual.to_pylist() == list(
        map(make_tiktoken_encoding(token_ranks, "(?s).+").encode_ordinary, words)
    )


def test_varints_round_trip_values_of_every_width():
    int_lists = [
        [],
        [0],
        [127, 128, 300],
        [],
        [2**bits - offset for bits in range(31) for offset in (0, 1)],
        [2**31 - 1],
    ]
    packed = to_varints(pa.array(int_lists))
    assert (
        packed[2].as_py() == b"\x7f\x80\x01\xac\x02"
        and from_varints(packed[1:]).to_pylist() == int_lists[1:]
    )


def test_rejects_invalid_merge_ranks():
    with pytest.raises(ValueError, match="every byte"):
        MergeRanks.of({b"a": 0})
    with pytest.raises(ValueError, match="ranks before its part"):
        replay_merges(
            pa.array([b"abcd"]),
            MergeRanks.of(BYTE_VOCABULARY | {b"abc": 256, b"ab": 257}),
        )


def test_decode_bytes_keeps_partial_characters_and_skips_invalid_ids(
    spark, library, ranks
):
    truncated_ids = library.encode_ordinary("a🧪")[:-1]
    ids_df = spark.createDataFrame(
        [(truncated_ids,), ([None, -1, 64, 50256],), (None,)], "ids array<int>"
    )
    actual = [
        data
        for (data,) in ids_df.select(
            corpus_bpe.decode_bytes(F.col("ids"), ranks)
        ).collect()
    ]
    assert actual == [library.decode_bytes(truncated_ids), b"a", b""]


def test_corpus_token_digests_match_tiktoken(spark, small_data, library):
    def build_expected_row(doc: dict) -> tuple:
        token_ids = library.encode_ordinary(doc["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), library.decode_bytes(
            token_ids
        )
        return (
            doc["doc_id"],
            len(token_ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    assert_rows(
        queries.corpus_token_digests(spark, small_data),
        [build_expected_row(doc) for doc in docs],
    )
