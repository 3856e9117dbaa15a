"""Tests for the quality and toxicity classifiers on held-out documents."""

import math
import random
import re
import string
import zlib
from statistics import mean

import numpy as np
import pytest
import xxhash

from coursemetrics.llm import queries
from coursemetrics.llm.examples import sample_labels
from coursemetrics.llm.keys import KeyIndex
from coursemetrics.llm.quality_classifier import train_quality_model, with_quality
from coursemetrics.llm.toxicity import (
    MIN_EVIDENCE,
    ToxicityModel,
    train_toxicity_model,
    with_toxicity,
)
from coursemetrics.storage.workspace import materialise
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_input_order,
    junk,
    generate_text,
)

# Synthetic insults used as test data.
INSULTS = ["grobnak", "zwilty", "skrunch"]


def make_labels_df(spark, pairs):
    return make_df(spark, "doc_id bigint, label int", pairs)


def test_sample_labels_excludes_conflicting_null_and_unmatched_labels(spark):
    labels_df = make_labels_df(
        spark,
        [
            (0, 1),
            (0, 1),
            (0, 0),
            (1, 0),
            (1, 1),
            (2, None),
            (3, 0),
            (3, None),
            (None, 1),
            (99, 1),
        ],
    )
    docs = make_documents_df(spark, ["text"] * 6, ids=[0, 0, 1, 2, 3, None])
    assert_rows(sample_labels(docs, labels_df, 10, materialise), [(0, 1), (3, 0)])
    assert sample_labels(docs, labels_df, 1, materialise).count() == 1


def test_quality_model_classifies_held_out_documents_and_rejects_gibberish(
    spark, small_data
):
    docs = queries.read_documents(spark, small_data)
    labels_df = queries.read_labels(spark, small_data, "quality")
    model = train_quality_model(docs, labels_df.filter("doc_id % 2 = 0"))
    rows = (
        with_quality(docs, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert mean(row.kept for row in rows if row.label) > 0.98
    assert mean(row.kept for row in rows if not row.label) < 0.15
    assert mean((row.score - row.label) ** 2 for row in rows) < 0.02

    # Synthetic, deliberately corrupted texts.
    rng = random.Random(0)
    wordless_texts = [None, "", " \n\t", "\x00" * 2000, "\u3000…"]
    good_texts = [row.text for row in rows if row.label and len(row.text) > 100]
    gibberish = [
        re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text)
        for text in good_texts
    ]
    scored_rows = collect_in_input_order(
        with_quality(make_documents_df(spark, wordless_texts + gibberish), model),
        len(wordless_texts + gibberish),
    )
    assert not any(row["kept"] for row in scored_rows) and len(gibberish) > 50
    assert [row["score"] for row in scored_rows[: len(wordless_texts)]] == [0] * len(
        wordless_texts
    )


def test_quality_model_separates_texts_by_vocabulary_alone(spark):
    rng = random.Random(0)
    words = sorted(set(re.findall(r"\w+", generate_text(4000))))
    rng.shuffle(words)
    texts = [" ".join(rng.sample(words[n % 2 :: 2], 60)) for n in range(400)]
    docs = make_documents_df(spark, texts)
    model = train_quality_model(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(200)]), rounds=0
    )
    rows = collect_in_input_order(with_quality(docs, model), len(texts))
    assert [row["kept"] for row in rows[200:]] == [False, True] * 100
    for row in rows:
        odds = math.prod(
            row[view] / (1 - row[view]) for view in ("content_score", "metadata_score")
        )
        assert row["score"] == pytest.approx(odds / (odds + math.exp(model.prior)))


def test_co_training_improves_both_views_on_unlabelled_documents(spark):
    # Only "spam" and "press" are labelled. "farm" has the same kind of junk as "spam"; tag lists occur only in "spam".
    rows = [
        (junk(n), "spam") if n % 2 else (generate_text(60, n), "press")
        for n in range(120)
    ]
    rows += [
        (junk(n), "farm") if n % 2 else (generate_text(60, n), "library")
        for n in range(120, 240)
    ]
    rows += [
        (generate_text(60, n).replace(" ", " @@@"), "spam") for n in range(240, 280)
    ]
    texts, sources = zip(
        *rows, *((text, None) for text in [*EDGE_CASE_TEXTS, generate_text(170_000)])
    )
    docs = make_documents_df(spark, texts, sources=sources)
    labels_df = make_labels_df(spark, [(n, 1 - n % 2) for n in range(120)])

    baseline_model, co_trained_model = (
        train_quality_model(docs, labels_df, rounds=rounds) for rounds in (0, 3)
    )
    assert min(co_trained_model.pseudo_labels.values()) > 0
    before, after = (
        collect_in_input_order(with_quality(docs, model), len(texts))
        for model in (baseline_model, co_trained_model)
    )
    for view, unlabelled_slice in (
        ("metadata_score", slice(121, 240, 2)),
        ("content_score", slice(240, 280)),
    ):
        assert mean(row[view] for row in after[unlabelled_slice]) < min(
            0.1, mean(row[view] for row in before[unlabelled_slice]) / 2
        )
    assert [row["kept"] for row in after[:280]] == [
        source in ("press", "library") for source in sources[:280]
    ]
    assert all(0 <= row["score"] <= 1 for row in after) and after[-1]["kept"]


@pytest.mark.parametrize("given, score", [([], 0.5), ([(3, 1), (4, 1)], 0.75)])
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(spark, given, score):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    rows = collect_in_input_order(
        with_quality(
            docs, train_quality_model(docs, make_labels_df(spark, given), rounds=1)
        ),
        len(EDGE_CASE_TEXTS),
    )
    assert [(row["score"], row["kept"]) for row in rows] == [(0, False)] * 3 + [
        (pytest.approx(score), True)
    ] * 4


def test_toxicity_model_locates_toxic_sentences_from_document_labels(spark):
    rng = random.Random(0)
    texts, injected_sentences = [], {}
    for n in range(300):
        prefix = generate_text(rng.randint(5, 200), n).rstrip(".,") + ".\n"
        if n % 4 == 0:
            injected_sentences[n] = (
                len(prefix),
                f"{generate_text(1, n).rstrip('.,')} the {rng.choice(INSULTS).title()}!",
            )
        texts.append(
            prefix
            + (injected_sentences[n][1] + " " if n in injected_sentences else "")
            + generate_text(30, -n - 1000)
        )
    texts += [
        *EDGE_CASE_TEXTS,
        (long_clean_text := generate_text(500_000)),
        long_clean_text + ".\nsuch grobnaks",
    ]
    docs = make_documents_df(spark, texts)
    model = train_toxicity_model(
        docs,
        make_labels_df(spark, [(n, int(n in injected_sentences)) for n in range(200)]),
    )

    rows = collect_in_input_order(with_toxicity(docs, model), len(texts))
    for n in range(200, len(texts) - 1):
        assert [(s["start"], s["sentence"]) for s in rows[n]["offending"]] == (
            [injected_sentences[n]] if n in injected_sentences else []
        )
        assert (rows[n]["score"] >= 0.5) == (n in injected_sentences)
    assert [row["score"] for row in rows[300:303]] == [0, 0, 0]
    assert [span["sentence"] for span in rows[-1]["offending"]] == ["such grobnaks"]
    assert (
        len(long_clean_text) > 3e6
        and rows[-2]["score"] < 0.05
        and rows[-1]["score"] >= 0.5
    )


def test_toxicity_score_is_leaky_noisy_or_of_sentences_meeting_min_evidence(spark):
    rng = random.Random(0)
    weights = {"bah": 2.0, "ugh": 5.0, "meh": 0.1, "fine": 0.0}
    feature_hashes = np.array(
        [xxhash.xxh3_64_intdigest(word.encode()) >> 1 for word in weights]
    )
    model = ToxicityModel(
        KeyIndex(feature_hashes),
        np.array([*weights.values(), 0.0]),
        bias=-6.0,
        leak=0.02,
    )
    texts = [
        " ".join(rng.choices([*weights, "Ugh", "so.", "so!\n"], k=rng.randint(1, 20)))
        for _ in range(200)
    ]
    for text, row in zip(
        texts,
        collect_in_input_order(
            with_toxicity(make_documents_df(spark, texts), model), len(texts)
        ),
    ):
        sentences = (sentence.lower().split() for sentence in re.split("[.!]", text))
        scores = [
            1 / (1 + math.exp(6 - sum(weights.get(word, 0) for word in words)))
            for words in sentences
        ]
        assert row["score"] == pytest.approx(
            1 - 0.98 * math.prod(1 - s for s in scores if s >= MIN_EVIDENCE)
        )


def test_toxicity_query_classifies_held_out_fold(spark, large_data):
    scored_df = queries.toxicity_scores(spark, large_data)
    rows = scored_df.join(
        queries.read_labels(spark, large_data, "toxic"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert mean(row.predicted for row in rows if row.held_out and row.label) > 0.9
    assert mean(row.predicted for row in rows if row.held_out and not row.label) < 0.01


def test_toxicity_scores_are_low_without_training_labels(spark):
    docs = make_documents_df(spark, [*EDGE_CASE_TEXTS, generate_text(500)])
    scored_df = with_toxicity(
        docs, train_toxicity_model(docs, make_labels_df(spark, []))
    )
    assert (
        max(
            row["score"]
            for row in collect_in_input_order(scored_df, len(EDGE_CASE_TEXTS) + 1)
        )
        < 0.05
    )
