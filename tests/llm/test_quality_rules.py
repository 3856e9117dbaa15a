import random
from collections import Counter

import pyarrow.parquet as pq

from coursemetrics.llm import queries
from coursemetrics.llm.quality_rules import QualityRule, apply_rules
from coursemetrics.llm.statements import BASE_QUALITY_SQL
from tests.comparing import assert_rows, assert_same_table, get_query_plan, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    collect_in_input_order,
    junk,
    generate_text,
)


def reference_base_metrics(text: str | None) -> tuple:
    encoded = (text or "").encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(b"".join(words).decode()),
        sum(map(encoded.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        len(words),
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_base_metrics_match_sql_and_python_references(spark, small_data, tmp_path):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n", "#\t"], [9, 3, 1, 1, 1], k=n))
        for n in range(80)
    ]
    pq.write_table(
        make_document_table(
            [*EDGE_CASE_TEXTS, *repetitive_texts, *map(junk, range(4))]
        ),
        tmp_path / "documents.parquet",
    )
    for data_dir in (small_data, str(tmp_path)):
        expected = run_sql(data_dir, BASE_QUALITY_SQL)
        assert_same_table(
            queries.quality_verdicts(spark, data_dir).select(*expected.column_names),
            expected,
        )
        docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        assert_rows(
            expected,
            [(doc["doc_id"], *reference_base_metrics(doc["text"])) for doc in docs],
        )


def test_rules_reject_low_quality_text_and_accept_prose(spark):
    lines = [
        generate_text(12, seed).replace("\n", " ").rstrip(".,") for seed in range(8)
    ]
    cases = {
        "symbols": junk(0),
        "shouting": junk(1),
        "repeated_passages": generate_text(30) + " " + generate_text(30),
        "stutter": junk(3),
        "few_stop_words": " ".join(f"item{n}" for n in range(60)),
        "word_length": " ".join(f"{n:020d}" for n in range(30)),
        "repeated_lines": generate_text(40) + "\nmore" * 9,
        "bullet_list": "\n".join(f"  • {line}" for line in lines),
        "teasers": "\r\n".join(f"{line}…" for line in lines),
        "too_short": None,
    }
    *invalid_rows, valid_row = collect_in_input_order(
        apply_rules(make_documents_df(spark, [*cases.values(), generate_text(300)])),
        len(cases) + 1,
    )
    assert [
        rule
        for rule, row in zip(cases, invalid_rows)
        if rule not in row["failed_rules"] or row["kept"]
    ] == []
    assert valid_row["failed_rules"] == [] and valid_row["kept"]


def test_threshold_is_inclusive(spark):
    docs_df = make_documents_df(spark, ["# " * 29 + "w " * 71, "# " * 30 + "w " * 70])
    rows = collect_in_input_order(
        apply_rules(
            docs_df, [QualityRule("symbols", "n_symbols", "n_words", most=0.29)]
        ),
        2,
    )
    assert [row["kept"] for row in rows] == [True, False]


def test_very_long_text_is_not_truncated(spark):
    words = [f"w{n}" for n in range(200_000)]
    row = (
        apply_rules(make_documents_df(spark, [" ".join(words + words[:9])]))
        .select("n_words", "n_repeat_words")
        .first()
    )
    assert tuple(row) == (200_009, 18)


def test_rules_run_in_single_pass_without_python_udfs(spark, small_data):
    plan = get_query_plan(queries.quality_verdicts(spark, small_data))
    assert not any(name in plan for name in ("Exchange", "Python", "Arrow", "Generate"))
    assert plan.count("array_distinct(lambda") == 3
