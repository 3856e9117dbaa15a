"""Machine learning queries over the stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from coursemetrics.learning import anomalies, predictions, recommendations, segments
from coursemetrics.model import ASSIGNMENT, H5P, GRADED_KINDS, QUIZ
from coursemetrics.storage.store import Store

# Training cutoff: models are trained on data before this timestamp and score all data from then on.
TRAIN_BEFORE = int(datetime(2025, 2, 1, tzinfo=timezone.utc).timestamp())


def predict_quiz_pass(
    spark: SparkSession, data_dir: str, train_before: int = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability that a student passes a quiz on the first attempt."""
    return predictions.predict_quiz_pass(
        Store(spark, data_dir).read_all(GRADED_KINDS), train_before
    )


def predict_late_submission(
    spark: SparkSession, data_dir: str, train_before: int = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability that a student submits late, as of three days before the deadline."""
    return predictions.predict_late_submission(
        Store(spark, data_dir).read_all([QUIZ, ASSIGNMENT]), train_before
    )


def predict_assignment_grade(
    spark: SparkSession, data_dir: str, train_before: int = TRAIN_BEFORE
) -> DataFrame:
    """Predict each submission's grade from the student's earlier results."""
    return predictions.predict_assignment_grade(
        Store(spark, data_dir).read_all(GRADED_KINDS), train_before
    )


def predict_dropout(
    spark: SparkSession, data_dir: str, train_before: int = TRAIN_BEFORE
) -> DataFrame:
    """Predict each student's dropout probability after the first four weeks of a course."""
    return predictions.predict_dropout(Store(spark, data_dir).read_all(), train_before)


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into five segments by their usage of each activity kind."""
    return segments.cluster_students(Store(spark, data_dir).read_all())


def unusual_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect quiz attempts whose duration and score are anomalous for both the quiz and the student."""
    return anomalies.detect_anomalous_attempts(Store(spark, data_dir).read(QUIZ))


def recommend_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each student, recommend up to three unattempted H5P activities that helped similar students."""
    store = Store(spark, data_dir)
    return recommendations.recommend_practice(store.read(QUIZ), store.read(H5P))
