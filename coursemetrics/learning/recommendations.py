"""Recommend interactive practice activities to each student."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.model import ACTIVITY_KEY, ENROLMENT_KEY
from coursemetrics.operators.distribution import magnitude_band
from coursemetrics.operators.joins import lookup_join
from coursemetrics.operators.ordered import with_preceding_aggregates
from coursemetrics.operators.ranking import top_per_key
from coursemetrics.reports.students import practice_before_quiz
from coursemetrics.storage.workspace import materialise

LEVELS = ("behind", "average", "ahead")

# Students who average more than this many points below or above the class mean count as behind or ahead.
_LEVEL_GAP = 7
# Number of pseudo-observations used to shrink an estimate towards its prior.
_PRIOR_WEIGHT = 5


def recommend_practice(
    quiz_attempts: DataFrame, h5p_attempts: DataFrame, top: int = 3
) -> DataFrame:
    """Return, per student and course, the unattempted H5P activities with the highest gain for similar students.

    Students are similar if they are at the same level in the course's quizzes. An activity's gain is the first
    score on the next quiz, minus that quiz's mean and the student's average margin over the class. Per-level
    estimates are shrunk towards the activity's gain across all levels, which is in turn shrunk towards 0.
    Only activities with a positive ``expected_gain`` are recommended. The gains are observational, not causal.
    """
    practice_key = ["course_id", "practice_cmid"]
    cohort_key = ["course_id", "level"]
    first_attempts = materialise(practice_before_quiz(quiz_attempts, h5p_attempts))
    quiz_means = first_attempts.groupBy(*ACTIVITY_KEY).agg(
        F.avg("score_pct").alias("quiz_mean")
    )
    margins = lookup_join(first_attempts, quiz_means, ACTIVITY_KEY).withColumn(
        "lead", F.expr("score_pct - quiz_mean")
    )
    level = F.lit(list(LEVELS))[
        F.expr(f"int(usual >= -{_LEVEL_GAP}) + int(usual > {_LEVEL_GAP})")
    ]
    students = materialise(
        margins.groupBy(*ENROLMENT_KEY)
        .agg(F.avg("lead").alias("usual"))
        .withColumn("level", level)
    )

    practice_window = Window.partitionBy(*practice_key)
    prior = F.sum("gain").over(practice_window) / (
        F.sum("evidence").over(practice_window) + _PRIOR_WEIGHT
    )
    positive_gains = (
        margins.filter("practice_cmid IS NOT NULL")
        .join(students.withColumnRenamed("level", "own_level"), ENROLMENT_KEY)
        .withColumn("level", F.explode(F.lit(list(LEVELS))))
        .groupBy(*practice_key, "level")
        .agg(
            F.expr("sum(if(level = own_level, lead - usual, 0)) AS gain"),
            F.expr("count_if(level = own_level) AS evidence"),
        )
        .withColumn(
            "expected_gain",
            F.round(
                (F.col("gain") + prior * _PRIOR_WEIGHT)
                / (F.col("evidence") + _PRIOR_WEIGHT),
                3,
            ),
        )
        .filter("expected_gain > 0")
        .withColumn("loss", -F.col("expected_gain"))
    )
    ranked = with_preceding_aggregates(
        materialise(positive_gains),
        cohort_key,
        ["loss", "practice_cmid"],
        magnitude_band("loss"),
        {"rank": F.lit(1)},
    )

    # With n attempted activities, the best unattempted ones are in the first ``top + n`` ranks, so join only those.
    attempted = h5p_attempts.selectExpr(
        *ENROLMENT_KEY, "cmid AS practice_cmid"
    ).distinct()
    candidates = (
        students.join(attempted.groupBy(*ENROLMENT_KEY).count(), ENROLMENT_KEY, "left")
        .withColumn(
            "rank", F.expr(f"explode(sequence(0L, zeroifnull(count) + {top - 1}))")
        )
        .join(ranked, [*cohort_key, "rank"])
        .join(attempted, [*ENROLMENT_KEY, "practice_cmid"], "left_anti")
    )
    return top_per_key(candidates, ENROLMENT_KEY, ["rank"], top).select(
        *ENROLMENT_KEY, "place", "practice_cmid", "level", "expected_gain", "evidence"
    )
