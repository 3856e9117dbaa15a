"""Detect quiz attempts whose duration and score are anomalous for the quiz and the student."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.rows import STUDENT_ACTIVITY_KEY
from coursemetrics.model import ACTIVITY_KEY
from coursemetrics.operators.joins import lookup_join
from coursemetrics.storage.workspace import materialise

# Prior standard deviations, which dominate for quizzes with few attempts: pace in log minutes, score in points.
_PRIOR_STDDEVS = {"pace": 0.5, "score": 20.0}
_PRIOR_WEIGHT = 3


def detect_anomalous_attempts(
    attempts: DataFrame, false_alarm_rate: float = 0.001
) -> DataFrame:
    """Return the finished attempts that are outliers for their quiz and student.

    Log duration (``pace``) and score are assumed to be jointly normal within a quiz. ``duration_z`` is the
    z-score of the pace and ``score_z`` is the z-score of the score conditional on pace, so
    ``distance`` is the Mahalanobis distance. Both are adjusted for the student's mean deviation in their
    other attempts. Baselines are leave-one-out, so an extreme outlier cannot mask itself.
    An attempt is flagged if the tail probability of its distance is below ``false_alarm_rate``. A flag
    is a prompt for review, not evidence of misconduct.
    """
    finished = materialise(
        attempts.filter(
            "anon_user IS NOT NULL AND score_pct IS NOT NULL AND started_unix > 0 AND duration_minutes > 0"
        )
        .groupBy(*STUDENT_ACTIVITY_KEY, "started_unix")
        .agg(
            F.max("score_pct").alias("score"),
            F.max("duration_minutes").alias("duration_minutes"),
        )
        .withColumn("pace", F.log("duration_minutes"))
    )
    quiz_stats = finished.groupBy(*ACTIVITY_KEY).agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(f"{name}_mean") for name in _PRIOR_STDDEVS),
        *(F.var_pop(name).alias(f"{name}_variance") for name in _PRIOR_STDDEVS),
        F.covar_pop("pace", "score").alias("covariance"),
    )
    with_stats = lookup_join(finished, quiz_stats.filter("n > 1"), ACTIVITY_KEY)
    standardised = materialise(
        _with_leave_one_out_z_scores(with_stats).select(
            *finished.columns, "pace_z", "score_z"
        )
    )
    student_stats = standardised.groupBy("anon_user").agg(
        F.count("*").alias("n"),
        *(F.sum(f"{name}_z").alias(f"{name}_sum") for name in _PRIOR_STDDEVS),
    )
    # The student's mean deviation is itself an estimate, so its error slightly inflates the variance.
    weight = f"(n - 1 + {_PRIOR_WEIGHT})"
    adjusted_z_scores = {
        f"{name}_z": F.expr(
            f"({name}_z - ({name}_sum - {name}_z) / {weight}) / sqrt(1 + (n - 1) / pow({weight}, 2))"
        )
        for name in _PRIOR_STDDEVS
    }
    reason_sql = """
        CASE WHEN pace_z < -1 AND score_z > 1 THEN 'fast_and_high'
             WHEN abs(pace_z) >= abs(score_z) THEN if(pace_z < 0, 'fast', 'slow')
             ELSE if(score_z > 0, 'high', 'low')
        END"""
    return (
        lookup_join(standardised, student_stats, ["anon_user"])
        .withColumns(adjusted_z_scores)
        .withColumn("distance", F.hypot("pace_z", "score_z"))
        .filter(F.col("distance") > math.sqrt(-2 * math.log(false_alarm_rate)))
        .selectExpr(
            *STUDENT_ACTIVITY_KEY,
            "started_unix",
            "duration_minutes",
            "score AS score_pct",
            "pace_z AS duration_z",
            "score_z",
            "distance",
            f"{reason_sql} AS reason",
        )
    )


def _with_leave_one_out_z_scores(attempts: DataFrame) -> DataFrame:
    """Add ``pace_z`` and ``score_z``, using the means and covariance of the quiz's other ``n - 1`` attempts."""
    deviations = {
        f"{name}_gap": F.expr(f"({name} - {name}_mean) * sqrt(n / (n - 1))")
        for name in _PRIOR_STDDEVS
    }
    sums_of_squares = {
        f"{name}_squares": F.expr(
            f"greatest(n * {name}_variance - pow({name}_gap, 2), 0)"
        )
        + _PRIOR_WEIGHT * stddev**2
        for name, stddev in _PRIOR_STDDEVS.items()
    }
    cross_products = "(n * covariance - pace_gap * score_gap)"
    dof = f"(n - 2 + {_PRIOR_WEIGHT})"
    # Residual sum of squares from regressing score on pace over the other attempts, inflated for leverage.
    residual_ss = f"(score_squares - pow({cross_products}, 2) / pace_squares) * (1 + pow(pace_gap, 2) / pace_squares)"
    with_stats = attempts.withColumns(deviations).withColumns(sums_of_squares)
    return with_stats.selectExpr(
        "*",
        f"pace_gap / sqrt(pace_squares / {dof}) AS pace_z",
        f"(score_gap - pace_gap * {cross_products} / pace_squares) / sqrt({residual_ss} / {dof}) AS score_z",
    )
