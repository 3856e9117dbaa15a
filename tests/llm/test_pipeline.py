from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coursemetrics.llm import queries
from coursemetrics.session import map_concurrently
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    junk,
    generate_text,
)

CLEAN, JUNK = range(60), range(60, 92)
PASSAGE = generate_text(90, 500)
INJECTED_TEXTS = {
    100: generate_text(200, 0),
    101: generate_text(200, 1) + " and so on",
    102: f"{generate_text(150, 501)} 1{PASSAGE}1 {generate_text(50, 502)}",
    103: f"{generate_text(150, 503)} 2{PASSAGE}2",
    104: PASSAGE,
}


def write_corpus(folder, texts: list[tuple], labels: list[tuple]) -> str:
    docs_table = make_document_table(
        [text for _, text in texts], [doc_id for doc_id, _ in texts]
    )
    schema = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(docs_table, folder / "documents.parquet")
    pq.write_table(labels_table, folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list[pa.Table]:
    """Return the input table followed by the Parquet output of each stage."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *((n, generate_text(200 if n < 3 else 40 + n * 37 % 200, n)) for n in CLEAN),
        *((n, junk(n)) for n in JUNK),
    ]
    texts += [
        *INJECTED_TEXTS.items(),
        (2, generate_text(200, 2)),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    data_dir = write_corpus(
        folder, texts, [(n, int(n in CLEAN), 0) for n in range(20, 84)]
    )
    paths = [f"{data_dir}/documents.parquet"]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, spark.read.parquet(paths[-1]), data_dir).write.parquet(
            f"{data_dir}/{name}"
        )
        paths.append(f"{data_dir}/{name}")
    return [pq.read_table(path) for path in paths]


def collect_sorted_texts(table: pa.Table) -> list[tuple[int, str]]:
    return sorted(
        (row["doc_id"], row["text"])
        for row in table.to_pylist()
        if row["doc_id"] is not None
    )


def test_intermediate_stages_preserve_schema(results):
    for table in results[1:-1]:
        assert table.schema.equals(results[0].schema)
        for row in table.to_pylist():
            assert len({row[name] for name in PASSTHROUGH_COLUMNS}) == 1
            assert row["n_chars"] in (None, len(row["text"] or ""))


def test_filters_low_quality_documents_then_deduplicates(results):
    assert collect_sorted_texts(results[1]) == [
        row for row in collect_sorted_texts(results[0]) if row[0] not in JUNK
    ]
    assert [doc_id for doc_id, _ in collect_sorted_texts(results[2])] == [
        *CLEAN,
        102,
        103,
        104,
    ]


def test_removes_duplicate_passage_and_preserves_clean_documents(results):
    expected = [
        (doc_id, text.replace(PASSAGE, ""))
        for doc_id, text in collect_sorted_texts(results[2])
        if text != PASSAGE
    ]
    assert collect_sorted_texts(results[3]) == expected


def test_source_mix_matches_weights_and_is_fully_encoded(results):
    before, after = Counter(), Counter()
    for word_counts, table in ((before, results[3]), (after, results[4])):
        for row in table.to_pylist():
            word_counts[row["source"]] += len((row["text"] or "").encode().split())
    weights = {"books": 5 / 8, "web": 2 / 8, None: 1 / 8}
    assert after == pytest.approx(
        {source: weight * before.total() for source, weight in weights.items()}, abs=0.5
    )
    assert Counter(results[5]["doc_id"].to_pylist()) == Counter(
        results[4]["doc_id"].to_pylist()
    )
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) > 0
        for row in results[5].to_pylist()
    )


def test_stages_handle_edge_case_duplicate_and_very_long_texts(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [])
    duplicate_text = generate_text(90, 1)
    long_text = generate_text(170_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        duplicate_text,
        duplicate_text,
        f"{PASSAGE}1 {long_text} 2{PASSAGE}",
    ]
    docs_df = make_documents_df(
        spark, texts, ids=[None] * len(texts), sources=[None] * len(texts)
    )
    stages = dict(corpus_pipeline.STAGES)
    actual = map_concurrently(
        spark, lambda name: stages[name](spark, docs_df, data_dir).toArrow(), stages
    )
    expected = {
        "quality_classifier": texts[3:],
        "minhash_near_dedup": set(texts),
        "suffix_array_dedup": [*EDGE_CASE_TEXTS, f"1 {long_text} 2"],
        "source_mixing": texts[3:],
    }
    assert [
        name
        for name in expected
        if Counter(actual[name]["text"].to_pylist()) != Counter(expected[name])
    ] == []
    encoded = actual["bpe_encoding"].drop("ids").to_pydict()
    assert (
        encoded["round_trip"] == [True] * len(texts)
        and encoded["n_tokens"].count(0) == 2
    )


def test_empty_corpus_returns_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [])
    jobs = [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.license_scan,
        queries.toxicity_scores,
        queries.repeated_bytes,
        queries.quality_verdicts,
        queries.language_scores,
        queries.token_digests,
        queries.near_duplicate_groups,
        queries.source_mix,
        queries.corpus_token_digests,
    ]
    assert not any(
        map_concurrently(
            spark, lambda job: job(spark, data_dir).collect(), jobs
        ).values()
    )
