import hashlib
import os
import random
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursemetrics.llm import bpe, queries
from coursemetrics.llm.merge_trees import MergeTable, merge_pieces
from tests.comparing import assert_rows, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_input_order,
    generate_text,
)
from tests.llm.test_pieces import generate_code_point_texts


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return queries.read_vocabulary()


def test_edge_case_texts_match_reference_encoding_and_round_trip(
    spark, library, vocabulary
):
    rng = random.Random(0)
    fragments = [
        *"ae's 1\n\t!.é練🧪 \x85\x1ć²٣",
        "  ",
        "'ll",
        "'T",
        "the",
        "<|endoftext|>",
        "<|end",
        "aaaa",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(500)),
    ]
    texts += [char * count for char in "a= " for count in (2, 3, 63, 64, 65, 129, 5000)]
    texts += [
        "".join(filter(str.isalpha, generate_text(2000))),
        generate_text(170_000).replace(". ", ".  \n "),
    ]
    encoded_df = bpe.with_token_ids(make_documents_df(spark, texts), vocabulary)
    rows = collect_in_input_order(
        encoded_df.withColumn("back", bpe.decode_text(F.col("ids"), vocabulary)),
        len(texts),
    )
    for text, row in zip(texts, rows):
        assert row["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert (row["n_tokens"], row["back"]) == (len(row["ids"]), text or "")


def test_all_code_points_match_reference_encoding(spark, library, vocabulary):
    texts = generate_code_point_texts()
    actual = (
        bpe.with_token_ids(make_documents_df(spark, texts).repartition(8), vocabulary)
        .select("doc_id", "ids")
        .toArrow()
    )
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    for ids, encoding in zip(actual.sort_by("doc_id")["ids"], expected, strict=True):
        assert ids.values.to_numpy().tolist() == encoding.ids


def test_round_trip_uses_single_arrow_eval_and_matches_reference_ids(
    spark, library, vocabulary
):
    texts = [
        None,
        "",
        "a🧪 <|endoftext|>it's",
        "long text " * 150_000,
        "",
        "twice",
        "twice",
        "ends here " * 120_000,
    ]
    docs_df = (
        make_documents_df(spark, texts).withColumn("ids", F.lit("clashes")).coalesce(1)
    )
    encoded_df = bpe.with_round_trip(docs_df, vocabulary)
    actual = encoded_df.toArrow().sort_by("doc_id")
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert actual["ids"].to_pylist() == expected
    assert actual["n_tokens"].to_pylist() == list(map(len, expected))
    assert all(actual["round_trip"].to_pylist())
    assert get_query_plan(encoded_df).count(") ArrowEvalPython") == 1
    assert bpe.with_round_trip(docs_df.limit(0), vocabulary).isEmpty()


def test_round_trip_is_false_when_decoded_text_differs(spark, vocabulary):
    # Truncate the vocabulary so that only single-byte tokens can be decoded.
    truncated_vocabulary = replace(vocabulary, spellings=vocabulary.spellings[:256])
    encoded_df = bpe.with_round_trip(
        make_documents_df(spark, ["a", "the"]), truncated_vocabulary
    )
    assert_rows(encoded_df.select("text", "round_trip"), [("a", True), ("the", False)])


def test_invalid_ids_match_reference_decoding(spark, library, vocabulary):
    partial_char_ids = library.encode("a🧪").ids[:-1]
    id_lists = [[], [50256, 64], partial_char_ids, [64, 99_999, 65]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, [None, -1, 64], None]], "ids array<int>"
    )
    actual = [
        text
        for (text,) in ids_df.select(
            bpe.decode_text(F.col("ids"), vocabulary)
        ).collect()
    ]
    assert actual == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "a",
        None,
    ]


def test_merge_pieces_merges_leftmost_lowest_rank_pair_first():
    rng = random.Random(1)
    pairs = rng.sample([(left, right) for left in range(8) for right in range(8)], 40)
    merges = {pair: rng.randrange(8) for pair in pairs}

    def merge_brute_force(tokens: list[int]) -> list[int]:
        while candidates := [
            (pairs.index(pair), pos)
            for pos, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in merges
        ]:
            rank, pos = min(candidates)
            tokens = [*tokens[:pos], merges[pairs[rank]], *tokens[pos + 2 :]]
        return tokens

    pieces = [
        rng.choices(range(4), k=length) for length in range(1, 140) for _ in range(3)
    ]
    merge_table = MergeTable(np.array([(*pair, merges[pair]) for pair in pairs]))
    tokens, lengths = merge_pieces(
        np.concatenate(pieces), np.array([len(piece) for piece in pieces]), merge_table
    )
    assert [
        part.tolist() for part in np.split(tokens, np.cumsum(lengths)[:-1])
    ] == list(map(merge_brute_force, pieces))


def test_token_digests_match_reference_checksums(spark, small_data, library):
    def build_expected_row(doc: dict) -> tuple:
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    assert_rows(
        queries.token_digests(spark, small_data),
        [build_expected_row(doc) for doc in docs],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
