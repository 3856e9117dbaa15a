"""Test that scoring the feature views staged during training matches scoring the texts with the trained model."""

from coursemetrics.llm.quality_classifier import (
    co_train_and_score,
    train_quality_model,
    with_quality,
)
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpus import make_documents_df


def test_co_train_and_score_matches_separate_training_and_scoring(spark):
    # The junk texts are synthetic test data.
    texts = [
        f"a plain sentence on topic {n}" if n % 2 else f"$$$ ### {n} |||"
        for n in range(40)
    ]
    distinct_docs = make_documents_df(
        spark, [*texts, None, "", " \n", "?!", "many words " * 150_000]
    )
    docs = distinct_docs.unionByName(distinct_docs.filter("doc_id < 3")).coalesce(1)
    labels_df = spark.range(30).selectExpr("id AS doc_id", "id % 2 AS label")

    actual_df = co_train_and_score(docs, labels_df, rounds=1)
    expected_df = with_quality(docs, train_quality_model(docs, labels_df, rounds=1))
    assert_rows(actual_df, collect_sorted_rows(expected_df.select(actual_df.columns)))
    assert actual_df.filter("score = 0 AND NOT kept").count() >= 4
    assert co_train_and_score(docs.limit(0), labels_df, rounds=1).isEmpty()
