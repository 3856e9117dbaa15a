"""Predict student outcomes from point-in-time features, using only data available at prediction time.

Every model is trained on the examples before ``train_before`` (epoch seconds) and returns the
remaining examples, with the actual outcome alongside the prediction for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.rows import (
    STUDENT_ACTIVITY_KEY,
    get_actions,
    get_first_attempts,
)
from coursemetrics.functions.measures import PASS_MARK, parse_grade
from coursemetrics.functions.times import DAY, HOUR
from coursemetrics.learning.models import predict_value, predict_probability
from coursemetrics.model import (
    ACTIVITY_KEY,
    ASSIGNMENT,
    ENROLMENT_KEY,
    GRADED_KINDS,
    QUIZ,
    Facts,
    Kind,
)
from coursemetrics.operators.joins import lookup_join, union_all
from coursemetrics.operators.ordered import with_historical_sums
from coursemetrics.storage.workspace import materialise

# Number of pseudo-observations used to shrink a student's mean mark towards the pass mark.
_PRIOR_MARKS = 3


def predict_quiz_pass(facts: Facts, train_before: int) -> DataFrame:
    """Predict whether a student passes a quiz on the first attempt, from their past marks and the quiz's history."""
    examples = get_first_attempts(facts[QUIZ]).selectExpr(
        *STUDENT_ACTIVITY_KEY,
        "started_unix AS time",
        f"score_pct >= {PASS_MARK} AS passed",
    )
    examples, features = _with_mark_history(examples, facts, QUIZ, train_before)
    predictions = predict_probability(examples, features, "passed", "pass_probability")
    return predictions.select(*STUDENT_ACTIVITY_KEY, "passed", "pass_probability")


def predict_assignment_grade(facts: Facts, train_before: int) -> DataFrame:
    """Predict each student's grade for a submitted assignment, whether or not it has been marked yet."""
    examples = (
        facts[ASSIGNMENT]
        .filter("anon_user IS NOT NULL AND submitted_unix > 0")
        .groupBy(*STUDENT_ACTIVITY_KEY)
        .agg(
            F.min("submitted_unix").alias("time"),
            F.max(parse_grade()).alias("actual_grade"),
        )
        .withColumn("capped_grade", F.expr("if(actual_grade > 100, 100, actual_grade)"))
    )
    examples, features = _with_mark_history(examples, facts, ASSIGNMENT, train_before)
    predictions = predict_value(
        examples, features, "capped_grade", "estimate", default=PASS_MARK
    )
    return predictions.selectExpr(
        *STUDENT_ACTIVITY_KEY,
        "actual_grade",
        "least(greatest(estimate, 0), 100) AS predicted_grade",
    )


def predict_late_submission(
    facts: Facts, train_before: int, notice_days: int = 3
) -> DataFrame:
    """Predict late submissions ``notice_days`` before the deadline, from a student's quizzes and other assignments."""
    with_deadline = facts[ASSIGNMENT].filter(
        "anon_user IS NOT NULL AND submitted_unix > 0 AND duedate > 0"
    )
    examples = materialise(
        with_deadline.groupBy(*STUDENT_ACTIVITY_KEY).agg(
            F.expr(f"max(duedate) - {notice_days * DAY} AS time"),
            F.expr("min(submitted_unix) > max(duedate) AS is_late"),
            F.expr(f"max(duedate) < {train_before} AS is_earlier"),
        )
    )
    delays = with_deadline.selectExpr(
        *STUDENT_ACTIVITY_KEY,
        "submitted_unix AS time",
        "submitted_unix - duedate AS delay",
    )

    def build_delay_sums(prefix: str) -> dict[str, Column]:
        """Return the delay expressions to sum. Integers let the current assignment's rows be subtracted exactly."""
        return {
            f"{prefix}_n": F.expr("int(delay IS NOT NULL)"),
            f"{prefix}_late": F.expr("int(delay > 0)"),
            f"{prefix}_hours": F.expr(
                f"least(greatest(zeroifnull(delay) DIV {HOUR}, -72), 72)"
            ),
        }

    own_history = materialise(
        with_historical_sums(
            examples, delays, STUDENT_ACTIVITY_KEY, build_delay_sums("own"), DAY
        )
    )
    events = union_all([delays, get_actions({QUIZ: facts[QUIZ]})])
    history = with_historical_sums(
        own_history,
        events,
        ["anon_user"],
        build_delay_sums("all") | _mark_sums("quiz"),
        DAY,
    )
    features = _performance_features("quiz") | {
        "late_share": "(all_late - own_late) / (all_n - own_n + 2)",
        "usual_hours": "(all_hours - own_hours) / (all_n - own_n + 2)",
        "ignorance": "2 / (all_n - own_n + 2)",
    }
    predictions = predict_probability(history, features, "is_late", "late_probability")
    return predictions.select(*STUDENT_ACTIVITY_KEY, "is_late", "late_probability")


def predict_dropout(
    facts: Facts,
    train_before: int,
    observation_days: int = 28,
    retention_days: int = 49,
) -> DataFrame:
    """Predict dropout for the students who were active in a course's first ``observation_days``.

    Dropout means no activity in the course from day ``retention_days`` on. Features are the student's activity
    in the observation window and their marks in any course up to the end of that window. A course starts
    at its first action; courses that have run for less than ``retention_days`` are excluded.
    """
    actions = get_actions(facts)
    courses = (
        actions.groupBy("course_id")
        .agg(F.min("time").alias("start"), F.max("time").alias("end"))
        .filter(f"end - start >= {retention_days * DAY}")
    )
    observation_filter = f"FILTER (WHERE day < {observation_days})"
    examples = materialise(
        lookup_join(actions, courses, ["course_id"])
        .selectExpr(*ENROLMENT_KEY, "start", f"(time - start) DIV {DAY} AS day")
        .groupBy(*ENROLMENT_KEY, "start")
        .agg(
            F.expr(f"max(day) < {retention_days} AS dropped_out"),
            F.expr(f"count(*) {observation_filter} AS seen"),
            F.expr(
                f"count_if(day >= {observation_days // 2}) {observation_filter} AS seen_lately"
            ),
            F.expr(f"max(day) {observation_filter} AS last_day"),
        )
        .filter("seen > 0")
        .selectExpr(
            "*",
            f"start < {train_before} AS is_earlier",
            f"start + {observation_days * DAY} AS time",
        )
    )
    history = with_historical_sums(
        examples,
        actions.filter("value IS NOT NULL"),
        ["anon_user"],
        _mark_sums("marks"),
        DAY,
    )
    features = _performance_features("marks") | {
        "presence": "log1p(seen)",
        "recent_presence": "log1p(seen_lately)",
        "silence": f"{observation_days} - last_day",
    }
    predictions = predict_probability(
        history, features, "dropped_out", "dropout_probability"
    )
    return predictions.select(*ENROLMENT_KEY, "dropped_out", "dropout_probability")


def _with_mark_history(
    examples: DataFrame, facts: Facts, kind: Kind, train_before: int
) -> tuple[DataFrame, dict[str, str]]:
    """Add sums of past marks per student and kind, and per activity; return the examples and feature expressions."""
    marks = get_actions(
        {graded_kind: facts[graded_kind] for graded_kind in GRADED_KINDS}
    ).filter("value IS NOT NULL")
    examples = materialise(
        examples.withColumn("is_earlier", F.col("time") < train_before)
    )
    same_kind_marks = marks.filter(F.col("kind") == kind.name)
    examples = materialise(
        with_historical_sums(
            examples, same_kind_marks, ACTIVITY_KEY, _mark_sums("peers"), HOUR
        )
    )
    sums = {}
    features = _performance_features("peers")
    for graded_kind in GRADED_KINDS:
        sums |= _mark_sums(graded_kind.name, f"kind = '{graded_kind.name}'")
        features |= _performance_features(graded_kind.name)
    return with_historical_sums(examples, marks, ["anon_user"], sums, DAY), features


def _mark_sums(prefix: str, condition: str = "value IS NOT NULL") -> dict[str, Column]:
    """Return the expressions to sum over past marks: their count and their margin over the pass mark."""
    return {
        f"{prefix}_n": F.expr(f"int({condition})"),
        f"{prefix}_lead": F.expr(
            f"if({condition}, least(greatest(value, 0), 100) - {PASS_MARK}, 0)"
        ),
    }


def _performance_features(prefix: str) -> dict[str, str]:
    """Return SQL for the smoothed mean margin and the shrinkage weight, which lets a model learn its own prior."""
    count = f"({prefix}_n + {_PRIOR_MARKS})"
    return {
        f"{prefix}_level": f"{prefix}_lead / {count}",
        f"{prefix}_ignorance": f"{_PRIOR_MARKS} / {count}",
    }
