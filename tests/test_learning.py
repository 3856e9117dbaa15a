"""Tests for model accuracy on held-out data and for temporal data leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemetrics.learning import predictions
from coursemetrics.learning.anomalies import detect_anomalous_attempts
from coursemetrics.learning.recommendations import recommend_practice
from coursemetrics.model import ASSIGNMENT, H5P, KINDS, QUIZ
from coursemetrics.queries import models
from coursemetrics.queries.models import TRAIN_BEFORE
from coursemetrics.storage.store import Store
from tests.brute_force import area_under_curve
from tests.building import make_store_df
from tests.comparing import assert_rows, collect_sorted_rows, run_reference_query

DAY = 86400


@pytest.mark.parametrize(
    ("query", "examples", "least"),
    [
        (models.predict_quiz_pass, "later_first_tries", 0.70),
        (models.predict_late_submission, "later_deadlines", 0.60),
        (models.predict_dropout, "later_starters", 0.60),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(
    spark, large_data, query, examples, least
):
    result = query(spark, large_data).toArrow()
    assert_rows(
        result.select(result.column_names[:-1]),
        collect_sorted_rows(run_reference_query(large_data, examples)),
    )
    labels, probabilities = (column.to_pandas() for column in result.columns[-2:])
    assert probabilities.between(0, 1).all()
    assert area_under_curve(labels, probabilities) >= least


def test_grade_model_beats_mean_baseline_on_holdout_rmse(spark, large_data):
    result = models.predict_assignment_grade(spark, large_data).toArrow()
    submissions = run_reference_query(large_data, "dated_work").to_pandas()
    assert len(result) == (submissions.moment >= TRAIN_BEFORE).sum()
    grades = result.to_pandas()
    assert grades.predicted_grade.between(0, 100).all()
    training_mean = submissions.actual_grade[submissions.moment < TRAIN_BEFORE].mean()
    model_rmse, baseline_rmse = (
        ((grades.actual_grade - predicted) ** 2).mean() ** 0.5
        for predicted in (grades.predicted_grade, training_mean)
    )
    assert model_rmse <= 0.97 * baseline_rmse


@pytest.mark.parametrize(
    ("query", "examples"),
    [
        (models.predict_quiz_pass, "later_first_tries"),
        (models.predict_late_submission, "later_deadlines"),
        (models.predict_assignment_grade, "later_work"),
        (models.predict_dropout, "later_starters"),
    ],
)
def test_models_score_all_edge_case_examples(spark, awkward_data, query, examples):
    result = query(spark, awkward_data).toArrow()
    assert_rows(
        result.select(result.column_names[:-1]),
        collect_sorted_rows(run_reference_query(awkward_data, examples)),
    )
    assert len(result) > 0 and result.columns[-1].to_pandas().between(0, 100).all()


def test_predictions_fall_back_to_defaults_without_training_data(spark):
    facts = {kind: make_store_df(spark, kind, "anon_user", []) for kind in KINDS}
    facts[QUIZ] = make_store_df(
        spark, QUIZ, "anon_user started_unix score_pct", [("a", 10, 80.0)]
    )
    facts[ASSIGNMENT] = make_store_df(
        spark, ASSIGNMENT, "anon_user submitted_unix", [("a", 10)]
    )
    assert_rows(predictions.predict_quiz_pass(facts, 0), [(1, 1, "a", True, 0.5)])
    assert_rows(
        predictions.predict_assignment_grade(facts, 0), [(1, 1, "a", None, 50.0)]
    )


def test_quiz_prediction_has_no_leakage_from_current_or_future_scores(
    spark, small_data
):
    facts = Store(spark, small_data).read_all()
    started_at = TRAIN_BEFORE + 60 * DAY

    def predict_pass_probability(score: float) -> float:
        rows = [
            (1, "a", started_at - DAY, 70.0),
            (2, "a", started_at, score),
            (2, "b", started_at, score),
            (3, "a", started_at + 1, score),
        ]
        attempts_df = facts[QUIZ].unionByName(
            make_store_df(spark, QUIZ, "cmid anon_user started_unix score_pct", rows)
        )
        result = predictions.predict_quiz_pass(
            facts | {QUIZ: attempts_df}, TRAIN_BEFORE
        )
        return result.where("cmid = 2 AND anon_user = 'a'").first().pass_probability

    assert predict_pass_probability(0.0) == pytest.approx(
        predict_pass_probability(100.0)
    )


def test_late_submission_prediction_has_no_leakage_from_same_assignment(
    spark, small_data
):
    due_at = TRAIN_BEFORE + 60 * DAY
    submissions_df = make_store_df(
        spark,
        ASSIGNMENT,
        "anon_user submitted_unix duedate",
        [("early", due_at - 9 * DAY, due_at), ("late", due_at + 1, due_at)],
    )
    facts = Store(spark, small_data).read_all()
    facts[ASSIGNMENT] = facts[ASSIGNMENT].unionByName(submissions_df)
    result = predictions.predict_late_submission(facts, TRAIN_BEFORE)
    early, late = (
        result.where(F.col("anon_user").isin("early", "late"))
        .select("late_probability")
        .collect()
    )
    assert early == late


def test_student_clusters_explain_at_least_half_of_variance(spark, large_data):
    students = (
        models.student_segments(spark, large_data)
        .toArrow()
        .to_pandas()
        .set_index("anon_user")
        .sort_index()
    )
    counts = (
        run_reference_query(large_data, "actions")
        .to_pandas()
        .groupby(["anon_user", "kind"])
        .size()
        .unstack(fill_value=0)
    )
    np.testing.assert_array_equal(
        students.iloc[:, :5], counts[[kind.name for kind in KINDS]]
    )
    features = np.log1p(counts).apply(
        lambda column: (column - column.mean()) / column.std(ddof=0)
    )
    centroids = features.groupby(students.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[np.arange(len(features)), students.segment].sum()
        <= 0.5 * (features**2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) == students.segment).mean() >= 0.9


def test_flags_injected_anomalies_but_not_consistently_fast_student(spark):
    rng = random.Random(0)
    normal_rows = [
        (
            quiz,
            f"s{student}",
            100,
            quiz * rng.uniform(8, 12) / (2 if student == 0 else 1),
            rng.uniform(40, 60),
        )
        for quiz in range(1, 21)
        for student in range(40)
    ]
    anomalous_rows = [(1, "s1", 200, 0.5, 100.0), (2, "s2", 200, 900.0, 50.0)]
    unscorable_rows = [
        (1, None, 300, 0.1, 100.0),
        (1, "s3", 300, -2.9e7, 0.0),
        (1, "s3", 400, 5.0, None),
        (99, "s3", 100, 1.0, 1.0),
    ]
    attempts_df = make_store_df(
        spark,
        QUIZ,
        "cmid anon_user started_unix duration_minutes score_pct",
        normal_rows + anomalous_rows * 2 + unscorable_rows,
    )
    flagged_df = detect_anomalous_attempts(attempts_df).select(
        "cmid", "anon_user", "started_unix", "reason"
    )
    assert_rows(flagged_df, [(1, "s1", 200, "fast_and_high"), (2, "s2", 200, "slow")])


def test_flags_bivariate_outlier_when_score_correlates_with_duration(spark):
    rng = random.Random(0)
    z_scores = [rng.gauss(0, 1) for _ in range(10_000)]
    normal_rows = [
        (f"s{n}", 1, 20 * 1.5**z, 50 + 20 * z + rng.gauss(0, 4))
        for n, z in enumerate(z_scores)
    ]
    # Neither the duration nor the score is an outlier on its own.
    outlier_row = ("odd", 1, 20 * 1.5**-1.5, 80.0)
    attempts_df = make_store_df(
        spark,
        QUIZ,
        "anon_user started_unix duration_minutes score_pct",
        [*normal_rows, outlier_row],
    )
    flagged = dict(
        collect_sorted_rows(
            detect_anomalous_attempts(attempts_df, false_alarm_rate=0.005).select(
                "anon_user", "reason"
            )
        )
    )
    assert flagged.pop("odd") == "fast_and_high" and 30 <= len(flagged) <= 70


def test_recommends_most_effective_unattempted_practice(spark):
    score_after_practice = {10: 90.0, 11: 40.0, 12: 75.0, None: 50.0}
    students = [
        (f"{practice}-{i}", practice)
        for practice in score_after_practice
        for i in range(8)
    ]
    quiz_attempts = [(1, user, 100, 50.0) for user, _ in students] + [
        (2, user, 300, score_after_practice[practice]) for user, practice in students
    ]
    practice_attempts = [
        (practice, user, 200, 70.0) for user, practice in students if practice
    ] + [(13, None, 200, 70.0)]
    columns = "cmid anon_user started_unix score_pct"
    result = recommend_practice(
        make_store_df(spark, QUIZ, columns, quiz_attempts * 2),
        make_store_df(spark, H5P, columns, practice_attempts),
        top=1,
    )
    assert_rows(
        result.select("anon_user", "practice_cmid"),
        [(user, 12 if practice == 10 else 10) for user, practice in students],
    )


@pytest.mark.parametrize(
    "query",
    [
        models.student_segments,
        models.unusual_attempts,
        models.recommend_practice,
        models.predict_dropout,
    ],
)
def test_empty_store_returns_empty_result(spark, empty_data, query):
    assert query(spark, empty_data).count() == 0
