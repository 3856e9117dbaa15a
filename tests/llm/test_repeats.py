import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from coursemetrics.llm import queries, repeats
from coursemetrics.llm.suffix_array import rank_suffixes
from coursemetrics.storage.workspace import staging
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_input_order,
    generate_text,
)


def reference_repeated_spans(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in encoded_texts
    ]
    counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    spans = []
    for text, hashes in zip(encoded_texts, hashes_per_text):
        mask = bytearray(len(text))
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            mask[start : start + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def test_suffixes_are_sorted_to_given_depth(spark):
    rng = random.Random(0)
    strings = [
        rng.choices([1, 256, 2**63 - 1], [12, 1, 1], k=rng.randint(1, 70))
        for _ in range(40)
    ]
    strings += [[7] * 900, [1, 256] * 40, strings[0], strings[1][2:]]
    # Each pair of strings shares an ID and is separated by a gap in the positions.
    rows, suffixes = [], {}
    for index, symbols in enumerate(strings):
        start = len(strings[index - 1]) + 1 if index % 2 else 0
        for offset, symbol in enumerate(symbols):
            rows.append((index // 2, start + offset, symbol))
            suffixes[index // 2, start + offset] = symbols[offset : offset + 27]
    with staging(spark) as stage:
        ranked = rank_suffixes(
            make_df(spark, "string bigint, position int, symbol bigint", rows),
            27,
            stage,
        ).collect()
    ordered_suffixes = [
        suffixes[row.string, row.position]
        for row in sorted(ranked, key=lambda row: (row.part, row.rank))
    ]
    assert ordered_suffixes == sorted(suffixes.values())
    assert max(Counter(row.part for row in ranked).values()) < 400


@pytest.mark.parametrize("length, chunk_bytes", [(40, 97), (400, repeats.CHUNK_BYTES)])
def test_repeated_spans_match_brute_force(spark, length, chunk_bytes):
    rng = random.Random(length)
    source_text = generate_text(2 * length)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(length // 2, 2 * length)]

    letters = "".join(rng.choices("abcdefghijklmnop", k=3 * length))
    at_threshold = letters[:length]
    below_threshold = letters[length + 1 : 2 * length]
    intra_doc_repeat = letters[2 * length :]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{delimiter}{passage}{delimiter}"
            for delimiter in "<>"
            for passage in (at_threshold, below_threshold)
        ),
        at_threshold,
        f"{intra_doc_repeat}é and è{intra_doc_repeat}è",
        *(
            "z" * length,
            "y" * (length + 1),
            "(" + "ab" * 40 * length + ")",
            generate_text(length, 1),
            generate_text(length, 1),
        ),
        *(
            "".join(
                rng.choices(
                    [
                        sample_excerpt(),
                        sample_excerpt(),
                        generate_text(9, rng.random()),
                    ],
                    k=3,
                )
            )
            for _ in range(12)
        ),
        *("".join(rng.choices("ab", [length // 4, 1], k=3 * length)) for _ in range(8)),
        generate_text(75 * length, 2) + sample_excerpt() + generate_text(length, 2),
    ]
    docs_df = make_documents_df(
        spark, texts, ids=[None if n % 2 else 1 for n in range(len(texts))]
    )
    rows = collect_in_input_order(
        repeats.with_repeated_spans(docs_df, length, chunk_bytes), len(texts)
    )
    assert [
        [tuple(span.values()) for span in row["spans"]] for row in rows
    ] == reference_repeated_spans(texts, length)


def test_high_frequency_passage_has_correct_span_boundaries_per_document(spark):
    rng = random.Random(0)
    passage = generate_text(20)[:30]
    texts = [
        passage.join("".join(rng.choices("abc", k=12)) for _ in range(2))
        for _ in range(6000)
    ]
    rows = collect_in_input_order(
        repeats.with_repeated_spans(make_documents_df(spark, texts), 40), len(texts)
    )
    assert [
        [tuple(span.values()) for span in row["spans"]] for row in rows
    ] == reference_repeated_spans(texts, 40)


def stretches_between(text: str, spans: list[tuple[int, int]]) -> list[bytes]:
    boundaries = [0, *(offset for span in spans for offset in span), None]
    return [
        text.encode()[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def test_repeated_bytes_matches_brute_force_at_both_window_lengths(spark, small_data):
    def remove_spans(texts: list[str], spans: list[list]) -> list[str]:
        remaining_segments = map(stretches_between, texts, spans)
        return [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in remaining_segments
        ]

    ids, texts = (
        pq.read_table(f"{small_data}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    long_spans = reference_repeated_spans(texts, 400)
    first_pass_texts = remove_spans(texts, long_spans)
    cleaned_texts = remove_spans(
        first_pass_texts, reference_repeated_spans(first_pass_texts, 256)
    )
    expected = []
    for doc_id, text, spans, cleaned_text in zip(ids, texts, long_spans, cleaned_texts):
        size = len(text.encode())
        remaining_bytes = b"".join(stretches_between(text, spans))
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                digest,
                size - len(cleaned_text.encode()),
                cleaned_text,
            )
        )
    assert cleaned_texts != first_pass_texts
    assert_rows(queries.repeated_bytes(spark, small_data), expected)


def test_partial_utf8_characters_are_dropped_from_text_but_kept_in_bytes(spark):
    schema = "text string, spans array<struct<start: int, end: int>>"
    input_df = spark.createDataFrame(
        [("aébèc", [(2, 5)]), ("🧪🧪x", [(0, 1), (3, 5)]), (None, [])], schema
    )
    actual_df = input_df.select(repeats.remaining_bytes(), repeats.remaining_text())
    assert_rows(
        actual_df, [(b"a\xc3\xa8c", "ac"), (b"\x9f\xa7\x9f\xa7\xaax", "x"), (b"", None)]
    )
