"""Views of activity rows shared by several analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.functions.measures import parse_grade, is_on_time
from coursemetrics.model import (
    ACTIVITY_KEY,
    ASSIGNMENT,
    KIND_ACTIVITY_KEY,
    GRADED_KINDS,
    LINEAGE_SCHEMA,
    QUIZ,
    Facts,
    Kind,
    column_types,
)
from coursemetrics.operators.columns import conform_columns
from coursemetrics.operators.joins import union_all

STUDENT_ACTIVITY_KEY = [*ACTIVITY_KEY, "anon_user"]
# Deduplication key: rows that match on these columns record the same action.
ACTION_KEY = [*KIND_ACTIVITY_KEY, "anon_user", "time"]


def select_analysis_columns(df: DataFrame, kind: Kind) -> DataFrame:
    """Select the columns required for an activity report, filling missing columns with nulls."""
    measure_cols = ["score_pct", "duration_minutes", "grade", "duedate"]
    required_cols = {
        *STUDENT_ACTIVITY_KEY,
        kind.title_column,
        kind.time_column,
        *measure_cols,
    }
    types = {
        name: sql_type for name, sql_type in kind.types.items() if name in required_cols
    }
    return conform_columns(df, types | column_types(LINEAGE_SCHEMA))


def normalise_measures(df: DataFrame, kind: Kind, *extra_exprs: str) -> DataFrame:
    """Project rows of any activity kind onto a common schema. Measures that do not apply are null.

    ``value`` is the score or grade, ``minutes`` the quiz duration, and ``time`` the timestamp
    of the attempt, submission, post or entry.
    """
    if kind is ASSIGNMENT:
        value, on_time = parse_grade(), is_on_time()
    else:
        value = F.expr("score_pct" if kind in GRADED_KINDS else "double(NULL)")
        on_time = F.expr("boolean(NULL)")
    return df.withColumns({"value": value, "on_time": on_time}).selectExpr(
        f"'{kind.name}' AS kind",
        *STUDENT_ACTIVITY_KEY,
        f"{kind.time_column} AS time",
        "value",
        f"{'duration_minutes' if kind is QUIZ else 'double(NULL)'} AS minutes",
        "on_time",
        *extra_exprs,
    )


def union_measures(facts: Facts) -> DataFrame:
    return union_all(normalise_measures(df, kind) for kind, df in facts.items())


def get_actions(facts: Facts) -> DataFrame:
    """Return rows with a non-null student and a positive timestamp, including duplicates."""
    return union_measures(facts).filter("anon_user IS NOT NULL AND time > 0")


def get_distinct_actions(facts: Facts) -> DataFrame:
    return get_actions(facts).select(*ACTION_KEY).distinct()


def scored_attempts(attempts: DataFrame) -> DataFrame:
    """Return quiz or H5P attempts with a student, start time and score, deduplicated by keeping the highest score."""
    return (
        _filter_scored(attempts)
        .groupBy(*STUDENT_ACTIVITY_KEY, "started_unix")
        .agg(F.max("score_pct").alias("score_pct"))
    )


def get_first_attempts(attempts: DataFrame) -> DataFrame:
    """Return the earliest scored attempt for each student and activity."""
    first_attempt = F.expr(
        "max(struct(-started_unix AS earliness, score_pct)) AS first"
    )
    return (
        _filter_scored(attempts)
        .groupBy(*STUDENT_ACTIVITY_KEY)
        .agg(first_attempt)
        .selectExpr(
            *STUDENT_ACTIVITY_KEY, "-first.earliness AS started_unix", "first.score_pct"
        )
    )


def get_time_score_pairs(attempts: DataFrame) -> DataFrame:
    """Return the duration and score of quiz attempts where both are non-null."""
    valid_attempts = attempts.filter(
        "duration_minutes IS NOT NULL AND score_pct IS NOT NULL"
    )
    return valid_attempts.select(*ACTIVITY_KEY, "duration_minutes", "score_pct")


def _filter_scored(attempts: DataFrame) -> DataFrame:
    return attempts.filter(
        "anon_user IS NOT NULL AND score_pct IS NOT NULL AND started_unix > 0"
    )
