from itertools import pairwise
from statistics import mean

import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursemetrics.llm import sequences
from coursemetrics.llm.fingerprints import (
    SIGNATURE_ALPHABET,
    MOST_PIECES,
    fingerprint_of,
    fingerprint_similarity,
    likeness_of,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_input_order,
    generate_text,
)


def alike(first: str, second: str) -> float:
    return likeness_of(fingerprint_of(first.encode()), fingerprint_of(second.encode()))


def reference_fingerprint(data: bytes) -> str:
    def find_boundaries(block_size: int) -> list[int]:
        window, boundaries = 0, []
        for offset, byte in enumerate(data, 1):
            window = (window << 8 | byte) % 256**7
            if ~window * 0x9E3779B97F4A7C15 % 2**64 < 2**64 // block_size:
                boundaries.append(offset)
        return boundaries

    def compute_signature(block_size: int) -> str:
        chunks = (
            data[start:end]
            for start, end in pairwise(
                sorted({0, *find_boundaries(block_size), len(data)})
            )
        )
        return "".join(
            SIGNATURE_ALPHABET[xxhash.xxh3_64_intdigest(chunk, block_size) % 64]
            for chunk in chunks
        )

    block_size = next(
        3 << power for power in range(64) if 64 * (3 << power) >= len(data)
    )
    while len(find_boundaries(block_size)) < 16 and block_size > 3:
        block_size //= 2
    while len(find_boundaries(block_size)) > 160:
        block_size *= 2
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(500),
        generate_text(9000),
        *(generate_text(5, seed) * 100 for seed in range(20)),
    ]
    fingerprints_df = with_fingerprints(make_documents_df(spark, texts))
    rows = collect_in_input_order(
        fingerprints_df.withColumn(
            "to_empty", fingerprint_similarity(F.col("fingerprint"), F.lit("3::"))
        ),
        len(texts),
    )
    assert [row["fingerprint"] for row in rows] == [
        reference_fingerprint((text or "").encode()) for text in texts
    ]
    assert [row["to_empty"] for row in rows] == [1.0, 1.0] + [0.0] * (len(texts) - 2)
    assert likeness_of(None, "3::") is None


def test_similarity_reflects_text_overlap():
    pairs = [
        (generate_text(100 + 37 * n, n), generate_text(100 + 37 * n, 1000 + n))
        for n in range(40)
    ]
    small_edit_scores = [
        alike(
            text,
            "A new start. " + text[: len(text) // 2] + "!" + text[len(text) // 2 :],
        )
        for text, _ in pairs
    ]
    half_overlap_scores = [
        alike(text, text[: len(text) // 2] + other[: len(text) // 2])
        for text, other in pairs
    ]
    assert (
        min(small_edit_scores) > 0.75
        and min(half_overlap_scores) > 0.25
        and 0.45 < mean(half_overlap_scores) < 0.7
    )
    assert min(alike(text, text[: len(text) // 2 + 9]) for text, _ in pairs) > 0.3
    assert max(alike(*pair) for pair in pairs) == 0


def test_incompatible_block_sizes_are_not_compared():
    assert likeness_of("3:ABCDEFGH:ABCD", "12:ABCDEFGH:ABCD") == 0
    assert likeness_of("3:zzzz:ABCDEFGH", "6:ABCDEFxy:zzzz") == 0.75


def test_long_text_is_fully_hashed_regardless_of_slice_size(monkeypatch):
    data = generate_text(400_000).encode()
    fingerprint = fingerprint_of(data)
    assert (
        len({fingerprint, fingerprint_of(data + b"!"), fingerprint_of(data[:-50_000])})
        == 3
    )
    monkeypatch.setattr(sequences, "SLICE_BYTES", 1000)
    assert fingerprint_of(data) == fingerprint


def test_fingerprint_length_is_bounded_for_periodic_text():
    for seed in range(50):
        assert (
            len(fingerprint_of(generate_text(5, seed).encode() * 400).split(":")[1])
            <= MOST_PIECES + 1
        )


@settings(database=None, deadline=None)
@given(st.text("abc", max_size=90), st.text("abc", max_size=90))
def test_lcs_length_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for char in first:
        prev_row, row = row, [0]
        for i, other_char in enumerate(second):
            row.append(
                prev_row[i] + 1 if char == other_char else max(prev_row[i + 1], row[-1])
            )
    assert sequences.lcs_length(first, second) == row[-1]
