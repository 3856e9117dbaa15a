import random
import re

import pyarrow.parquet as pq
import pytest

from coursemetrics.llm import queries
from coursemetrics.llm.license_templates import TEMPLATES, LicenseTemplate
from coursemetrics.llm.licenses import with_licenses
from coursemetrics.llm.statements import BASE_LICENSES_SQL
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    collect_in_input_order,
    generate_text,
)


def reference_base_phrases(text: str | None) -> tuple:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = {
        "mit": b"mit license",
        "apache": b"apache license",
        "gpl": b"general public license",
    }
    matches = {
        start: label
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_base_phrase_scan_matches_sql_and_python_references(
    spark, small_data, tmp_path
):
    rng = random.Random(0)
    words = [
        "MIT",
        "mit",
        "MİT",
        "Apache",
        "general public",
        "General",
        "LICENSE",
        "license",
        "licensé",
        "2",
    ]
    separators = [" ", "-", "\n", "_", " "]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(n))
        for n in range(90)
    ]
    pq.write_table(
        make_document_table([*EDGE_CASE_TEXTS, *texts, *["mit license " * 3] * 2]),
        tmp_path / "documents.parquet",
    )
    for data_dir in (small_data, str(tmp_path)):
        expected = run_sql(data_dir, BASE_LICENSES_SQL)
        assert_same_table(
            queries.license_scan(spark, data_dir).select(*expected.column_names),
            expected,
        )
        docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        assert_rows(
            expected,
            [(doc["doc_id"], *reference_base_phrases(doc["text"])) for doc in docs],
        )


def test_template_matching_tolerates_edits_but_rejects_reordered_text(spark):
    words = [f"w{n}" for n in range(40)]
    edited_words = [
        *words[:10],
        "added",
        "words",
        *words[10:20],
        *words[21:30],
        "changed",
        words[31],
        "too",
        *words[33:],
    ]
    cases = [
        (["before", "it", *edited_words, "after"], [(2, 42, 37 / 41)]),
        (words + words, [(0, 39, 1.0), (40, 79, 1.0)]),
        (words[:32], [(0, 31, 0.8)]),
        (words[:31], []),
        (words[20:] + words[:20], []),
        (
            [
                word
                for start in range(0, 40, 8)
                for word in words[start + 4 : start + 8] + words[start : start + 4]
            ],
            [],
        ),
        (["filler"] * 300_000 + words, [(300_000, 300_039, 1.0)]),
    ] * 2
    docs = make_documents_df(
        spark, [" ".join(doc_words) for doc_words, _ in cases], ids=[None, 1] * 7
    )
    rows = collect_in_input_order(
        with_licenses(docs, [LicenseTemplate("terms", "made-up", " ".join(words))]),
        len(cases),
    )
    actual = [
        [
            (span["first_word"], span["last_word"], span["similarity"])
            for span in row["licenses"]
        ]
        for row in rows
    ]
    assert actual == [spans for _, spans in cases]


def test_detects_every_template_without_false_positives_in_prose(spark):
    texts = [
        f"{generate_text(20)}\n{template.text.upper()}\n{generate_text(20, 1)}"
        for template in TEMPLATES
    ]
    rows = collect_in_input_order(
        with_licenses(make_documents_df(spark, [*texts, generate_text(5000), None])),
        len(texts) + 2,
    )
    for template, row in zip(TEMPLATES, rows):
        assert (template.name, 20, 1.0) in [
            (s["template"], s["first_word"], s["similarity"]) for s in row["licenses"]
        ]
    assert rows[-2]["licenses"] == rows[-1]["licenses"] == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        with_licenses(
            make_documents_df(spark, []), [LicenseTemplate("blank", "blank", "...")]
        )
