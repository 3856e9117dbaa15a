"""Build one summary row per activity from the output of ``compute_activity_statistics``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.rows import STUDENT_ACTIVITY_KEY
from coursemetrics.analysis.statistics import (
    active_rate,
    mean_value,
    median_value,
    on_time_rate,
    pass_rate,
)
from coursemetrics.functions.rounding import rounded_mean
from coursemetrics.model import ACTIVITY_KEY, ASSIGNMENT, DATABASE, FORUM, H5P, QUIZ


def quiz_summary(statistics: DataFrame) -> DataFrame:
    """Return attempt and student counts, mean and median score, pass rate and mean duration per quiz."""
    return statistics.select(
        "course_id",
        F.col("title").alias("quiz_name"),
        "cmid",
        F.col("n_rows").alias("attempts"),
        F.col("students").alias("unique_students"),
        mean_value(2).alias("mean_score_pct"),
        median_value(2).alias("median_score_pct"),
        pass_rate().alias("pass_rate_pct"),
        rounded_mean(F.col("total_minutes"), F.col("n_minutes"), 2).alias(
            "mean_duration_min"
        ),
    )


def assignment_summary(statistics: DataFrame) -> DataFrame:
    """Return submission count (any status), student count, mean and median grade, and timeliness per assignment."""
    return statistics.select(
        "course_id",
        F.col("title").alias("assign_name"),
        "cmid",
        F.col("n_rows").alias("submissions"),
        F.col("students").alias("unique_students"),
        mean_value(1).alias("mean_grade"),
        median_value(1).alias("median_grade"),
        on_time_rate().alias("ontime_submission_pct"),
        "n_ontime",
        "n_late",
    )


def h5p_summary(statistics: DataFrame) -> DataFrame:
    """Return the attempt count per H5P activity, with pass/fail counts and pass rate over scored attempts."""
    return statistics.select(
        *ACTIVITY_KEY,
        F.col("title").alias("h5p_name"),
        F.col("n_rows").alias("attempts"),
        "n_pass",
        F.expr("n_values - n_pass AS n_fail"),
        pass_rate().alias("pass_rate_pct"),
    )


def forum_summary(statistics: DataFrame) -> DataFrame:
    """Return each forum's post count (including posts with no author) and repeat and single-post contributor counts."""
    return statistics.select(
        *ACTIVITY_KEY,
        F.col("n_rows").alias("posts"),
        F.expr("n_active + n_single AS contributors"),
        "n_active",
        "n_single",
        active_rate().alias("active_rate_pct"),
    )


def database_summary(statistics: DataFrame) -> DataFrame:
    """Return the entry count per database activity, regardless of approval status."""
    return statistics.selectExpr(
        *ACTIVITY_KEY, "title AS database_name", "n_rows AS entries"
    )


SUMMARY_BUILDERS = {
    QUIZ: quiz_summary,
    ASSIGNMENT: assignment_summary,
    H5P: h5p_summary,
    FORUM: forum_summary,
    DATABASE: database_summary,
}


def count_posts_per_author(posts: DataFrame) -> DataFrame:
    """Count posts with a non-null id per forum and author. Unknown authors are grouped under null."""
    return posts.groupBy(*STUDENT_ACTIVITY_KEY).agg(F.count("postid").alias("posts"))
