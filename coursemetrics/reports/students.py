"""Student-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.rows import (
    ACTION_KEY,
    STUDENT_ACTIVITY_KEY,
    get_actions,
    union_measures,
    get_first_attempts,
    scored_attempts,
)
from coursemetrics.functions import bands
from coursemetrics.functions.measures import is_passing
from coursemetrics.functions.rounding import percentage, share_pct
from coursemetrics.functions.times import DAY, period_index
from coursemetrics.model import (
    ASSIGNMENT,
    DATABASE,
    ENROLMENT_KEY,
    FORUM,
    H5P,
    KIND_ACTIVITY_KEY,
    QUIZ,
    Facts,
)
from coursemetrics.operators.distribution import magnitude_band
from coursemetrics.operators.joins import lookup_join, union_all
from coursemetrics.operators.ordered import sessionise, with_preceding_aggregates
from coursemetrics.storage.workspace import materialise

SESSION_GAP_SECONDS = 1800

# Output column name for a student's row count, by activity kind.
ROW_COUNT_COLUMNS = {
    QUIZ: "quiz_attempts",
    ASSIGNMENT: "submissions",
    H5P: "h5p_attempts",
    FORUM: "posts",
    DATABASE: "entries",
}
_MEAN_COLUMNS = {QUIZ: "mean_quiz_pct", H5P: "mean_h5p_pct", ASSIGNMENT: "mean_grade"}


def student_course_profile(facts: Facts) -> DataFrame:
    """Aggregate activity counts, mean scores and timing per student and course, across all five activity kinds."""
    return (
        union_measures(facts)
        .filter("anon_user IS NOT NULL")
        .withColumn("time", F.expr("if(time > 0, time, NULL)"))
        .groupBy(*ENROLMENT_KEY)
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind.name}') AS {name}")
                for kind, name in ROW_COUNT_COLUMNS.items()
            ),
            *(
                F.expr(f"avg(if(kind = '{kind.name}', value, NULL)) AS {name}")
                for kind, name in _MEAN_COLUMNS.items()
            ),
            F.expr("count_if(NOT on_time) AS late_submissions"),
            F.min("time").alias("first_unix"),
            F.max("time").alias("last_unix"),
            F.count_distinct(period_index("time", DAY)).alias("active_days"),
        )
    )


def course_gradebook(facts: Facts) -> DataFrame:
    """Compute each student's course total and class rank from their best marks. Missed work counts as 0."""
    best_marks = (
        union_measures(facts)
        .filter("anon_user IS NOT NULL AND value IS NOT NULL")
        .groupBy(*KIND_ACTIVITY_KEY, "anon_user")
        .agg(F.max("value").alias("mark"))
    )
    activity_counts = best_marks.groupBy("course_id").agg(
        F.count_distinct("kind", "cmid").alias("offered")
    )
    # Materialise because the rank is joined back on a floating-point sum, which must be identical on both sides.
    student_totals = materialise(
        best_marks.groupBy(*ENROLMENT_KEY)
        .agg(F.count("*").alias("marked"), F.sum("mark").alias("total"))
        .withColumn("standing", F.round("total", 6))
    )
    standings = with_preceding_aggregates(
        student_totals.groupBy("course_id", "standing").agg(
            F.count("*").alias("level")
        ),
        ["course_id"],
        ["standing"],
        magnitude_band("standing"),
        {"behind": F.col("level")},
    )
    course_stats = (
        student_totals.groupBy("course_id")
        .agg(F.count("*").alias("class_size"))
        .join(activity_counts, "course_id")
    )
    return lookup_join(
        student_totals,
        lookup_join(standings, course_stats, ["course_id"]),
        ["course_id", "standing"],
    ).select(
        *ENROLMENT_KEY,
        "marked",
        "offered",
        F.expr("total / offered AS total_pct"),
        F.expr("class_size - behind - level + 1 AS class_rank"),
        percentage(F.expr("behind + level"), F.col("class_size")).alias(
            "class_percentile"
        ),
    )


def students_needing_support(
    attempts: DataFrame, submissions: DataFrame, min_signs: int = 2
) -> DataFrame:
    """Return students below at least ``min_signs`` of the findings' pass rate, grade and on-time thresholds."""
    is_quiz = F.col("kind") == QUIZ.name
    thresholds = {
        "pass_rate_pct": bands.MAJORITY_PASS_RATE,
        "mean_grade": bands.MODERATE_GRADE,
        "ontime_pct": bands.ACCEPTABLE_ON_TIME_RATE,
    }
    return (
        union_measures({QUIZ: attempts, ASSIGNMENT: submissions})
        .filter("anon_user IS NOT NULL")
        .groupBy(*ENROLMENT_KEY)
        .agg(
            share_pct(F.when(is_quiz, is_passing("value"))).alias("pass_rate_pct"),
            F.avg(F.when(~is_quiz, F.col("value"))).alias("mean_grade"),
            share_pct(F.col("on_time")).alias("ontime_pct"),
        )
        .withColumn(
            "signs",
            F.expr(
                " + ".join(
                    f"if({name} < {threshold}, 1, 0)"
                    for name, threshold in thresholds.items()
                )
            ),
        )
        .filter(F.col("signs") >= min_signs)
    )


def study_sessions(facts: Facts, max_gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionise each student's actions across all activity kinds and courses."""
    aggregations = [
        F.max("time").alias("end_unix"),
        F.count("*").alias("actions"),
        F.count_distinct("course_id").alias("courses"),
        F.expr(
            " + ".join(f"max(bigint(kind = '{kind.name}'))" for kind in facts)
        ).alias("kinds"),
    ]
    sessions = sessionise(
        get_actions(facts).select(*ACTION_KEY),
        ["anon_user"],
        "time",
        max_gap,
        aggregations,
    )
    return sessions.withColumnRenamed("session_start", "start_unix")


def practice_before_quiz(
    quiz_attempts: DataFrame, h5p_attempts: DataFrame
) -> DataFrame:
    """As-of join each first quiz attempt to the student's latest prior H5P practice in the same course."""
    timeline = union_all(
        [
            get_first_attempts(quiz_attempts).withColumn("is_practice", F.lit(False)),
            scored_attempts(h5p_attempts).withColumn("is_practice", F.lit(True)),
        ]
    )
    # Quiz attempts sort first on ties, so a practice started in the same second does not count as prior.
    with_prior_practice = with_preceding_aggregates(
        timeline,
        ENROLMENT_KEY,
        ["started_unix", "is_practice"],
        period_index("started_unix", DAY),
        sums={"practices_before": F.col("is_practice").cast("int")},
        latest={
            "practice": F.expr(
                "if(is_practice, struct(started_unix, ~cmid AS reversed_cmid, score_pct), NULL)"
            )
        },
    )
    return with_prior_practice.filter("NOT is_practice").selectExpr(
        *STUDENT_ACTIVITY_KEY,
        "started_unix",
        "score_pct",
        "practices_before",
        "~practice.reversed_cmid AS practice_cmid",
        "practice.started_unix AS practice_unix",
        "practice.score_pct AS practice_score_pct",
    )


def fail_streaks(attempts: DataFrame, min_fails: int = 3) -> DataFrame:
    """Find streaks of at least ``min_fails`` consecutive failed quiz attempts per student and course.

    ``attempts`` must have one row per scored attempt. ``alert_unix`` is when the streak reached ``min_fails``.
    """
    # Gaps and islands: a streak's failures and the pass that ends it share the same count of preceding passes.
    numbered_attempts = with_preceding_aggregates(
        attempts.withColumn("passed", is_passing()),
        ENROLMENT_KEY,
        ["started_unix", "cmid"],
        period_index("started_unix", DAY),
        {"place": F.lit(1), "passes_before": F.col("passed").cast("int")},
    )
    # ``place`` is consecutive, so taking the earliest attempt per remainder gives the streak's first ``min_fails``.
    first_start_times_sql = ", ".join(
        f"min(started_unix) FILTER (WHERE place % {min_fails} = {n})"
        for n in range(min_fails)
    )
    return (
        numbered_attempts.groupBy(*ENROLMENT_KEY, "passes_before")
        .agg(
            F.expr("min(started_unix) AS first_unix"),
            F.expr("min_by(cmid, place) AS first_cmid"),
            F.expr(f"array_max(array({first_start_times_sql})) AS alert_unix"),
            F.expr("count_if(NOT passed) AS fails"),
            F.expr("bool_or(passed) AS recovered"),
        )
        .filter(F.col("fails") >= min_fails)
        .drop("passes_before")
    )
