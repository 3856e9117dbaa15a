"""Assignment reports on submission timing and grading backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.functions.measures import parse_grade
from coursemetrics.functions.rounding import percentage
from coursemetrics.functions.times import DAY
from coursemetrics.model import ACTIVITY_KEY
from coursemetrics.operators.distribution import exact_median


def deadline_profile(submissions: DataFrame) -> DataFrame:
    """Summarise each assignment's submissions and grades in five timing buckets relative to the deadline."""
    group_keys = [*ACTIVITY_KEY, "timing"]
    timing_expr = f"""
        CASE WHEN offset < -{DAY} THEN 'early'
             WHEN offset <= 0 THEN 'last_day'
             WHEN cutoffdate > 0 AND submitted_unix > cutoffdate THEN 'after_cutoff'
             WHEN offset <= {DAY} THEN 'day_late'
             ELSE 'very_late'
        END"""
    bucketed_submissions = (
        submissions.filter("duedate > 0 AND submitted_unix > 0")
        .withColumn("offset", F.expr("submitted_unix - duedate"))
        .withColumn("timing", F.expr(timing_expr))
    )
    assignment_total = F.sum("submissions").over(Window.partitionBy(*ACTIVITY_KEY))
    return (
        bucketed_submissions.groupBy(*group_keys)
        .agg(
            F.count("*").alias("submissions"), F.avg(parse_grade()).alias("mean_grade")
        )
        .withColumn("share_pct", percentage(F.col("submissions"), assignment_total))
        .join(
            exact_median(
                bucketed_submissions, group_keys, "offset", "median_offset_seconds"
            ),
            group_keys,
        )
        .select(
            *group_keys,
            "submissions",
            "share_pct",
            "median_offset_seconds",
            "mean_grade",
        )
    )


def grading_backlog(submissions: DataFrame) -> DataFrame:
    """Report each assignment's ungraded submission count and oldest ungraded submission time."""
    return (
        submissions.filter("submissionid IS NOT NULL")
        .groupBy(*ACTIVITY_KEY, "submissionid")
        .agg(
            F.expr("bool_or(status = 'submitted') AS is_in"),
            (F.count(parse_grade()) == 0).alias("ungraded"),
            F.expr("max(submitted_unix) FILTER (WHERE submitted_unix > 0) AS time"),
        )
        .filter("is_in")
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.count("*").alias("handed_in"),
            F.count_if("ungraded").alias("waiting"),
            percentage(F.count_if("ungraded"), F.count("*")).alias("waiting_pct"),
            F.expr("min(time) FILTER (WHERE ungraded) AS oldest_waiting_unix"),
        )
    )
