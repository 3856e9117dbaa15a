"""Course-level and site-level reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.analysis import statistics
from coursemetrics.analysis.rows import (
    get_actions,
    union_measures,
    get_distinct_actions,
)
from coursemetrics.functions import bands
from coursemetrics.functions.measures import is_passing
from coursemetrics.functions.rounding import percentage, share_pct
from coursemetrics.functions.times import (
    DAY,
    epoch_day_to_date,
    local_time,
    period_index,
    week_start,
)
from coursemetrics.model import ASSIGNMENT, ENROLMENT_KEY, FORUM, H5P, QUIZ, Facts, Kind
from coursemetrics.operators.distribution import exact_median
from coursemetrics.operators.joins import union_all
from coursemetrics.operators.similar_sets import find_similar_sets

ACTIVE_WINDOW_DAYS = {"day_students": 1, "week_students": 7, "month_students": 28}


def course_scorecard(facts: Facts) -> DataFrame:
    """Return one row per course with its size, pooled results and number of activities flagged for a low rate."""

    def when_kind(kind: Kind, value: Column | str) -> Column:
        return F.when(
            F.col("kind") == kind.name,
            F.expr(value) if isinstance(value, str) else value,
        )

    def pooled_rate(kind: Kind, numerator: str, denominator: str) -> Column:
        return percentage(
            F.sum(when_kind(kind, numerator)), F.sum(when_kind(kind, denominator))
        )

    is_concern = F.coalesce(
        when_kind(QUIZ, bands.quiz_pass_band(F.col("rate")) == "concern"),
        when_kind(H5P, bands.h5p_pass_band(F.col("rate")) == "low"),
        when_kind(ASSIGNMENT, bands.timeliness_band(F.col("rate")) == "concern"),
        when_kind(FORUM, bands.forum_activity_band(F.col("rate")) == "minimal"),
    )
    rate_by_kind = {
        ASSIGNMENT: statistics.on_time_rate(),
        FORUM: statistics.active_rate(),
    }
    pass_rate = statistics.pass_rate()
    activity_stats = union_all(
        statistics.compute_basic_statistics(df, kind).withColumn(
            "rate", rate_by_kind.get(kind, pass_rate)
        )
        for kind, df in facts.items()
    )
    student_stats = (
        union_measures(facts)
        .groupBy(*ENROLMENT_KEY)
        .agg(F.bool_or(F.col("kind") == FORUM.name).alias("posted"))
        .groupBy("course_id")
        .agg(
            F.count("anon_user").alias("students"),
            share_pct(F.expr("if(anon_user IS NULL, NULL, posted)")).alias(
                "posting_pct"
            ),
        )
    )
    course_stats = activity_stats.groupBy("course_id").agg(
        F.count("*").alias("activities"),
        F.sum("n_rows").alias("n_rows"),
        pooled_rate(QUIZ, "n_pass", "n_values").alias("quiz_pass_pct"),
        pooled_rate(H5P, "n_pass", "n_values").alias("h5p_pass_pct"),
        F.try_divide(
            F.sum(when_kind(ASSIGNMENT, "total_value")),
            F.sum(when_kind(ASSIGNMENT, "n_values")),
        ).alias("mean_grade"),
        pooled_rate(ASSIGNMENT, "n_ontime", "n_ontime + n_late").alias("ontime_pct"),
        F.count_if(is_concern).alias("concerns"),
    )
    metric_columns = [
        "quiz_pass_pct",
        "h5p_pass_pct",
        "mean_grade",
        "ontime_pct",
        "posting_pct",
        "concerns",
    ]
    return course_stats.join(student_stats, "course_id").select(
        "course_id", "activities", "students", "n_rows", *metric_columns
    )


def score_rollup(facts: Facts) -> DataFrame:
    """Compute exact score statistics for each activity kind at activity, course and site grain."""
    scopes = F.expr(
        """
        explode(array(
            struct('activity' AS grain, kind, course_id, cmid),
            struct('course' AS grain, kind, course_id, NULL AS cmid),
            struct('site' AS grain, kind, NULL AS course_id, NULL AS cmid))) AS scope"""
    )
    scores = (
        union_measures(facts)
        .filter("value IS NOT NULL")
        .select(scopes, "anon_user", "value")
    )
    score_stats = scores.groupBy("scope").agg(
        F.count("*").alias("n"),
        F.count_distinct("anon_user").alias("students"),
        F.avg("value").alias("mean_value"),
        share_pct(
            F.when(F.col("scope.kind") != ASSIGNMENT.name, is_passing("value"))
        ).alias("pass_rate_pct"),
    )
    medians = exact_median(scores, ["scope"], "value", "median_value")
    return score_stats.join(medians, "scope").select(
        "scope.*", "n", "students", "mean_value", "median_value", "pass_rate_pct"
    )


def weekly_retention(facts: Facts) -> DataFrame:
    """Compute weekly retention per course, grouping students into cohorts by their first active week."""
    # Partitions of both windows have at most one row per calendar week, regardless of course size or activity volume.
    student_window = Window.partitionBy(*ENROLMENT_KEY)
    cohort_window = Window.partitionBy("course_id", "cohort_week")
    return (
        get_actions(facts)
        .select(*ENROLMENT_KEY, week_start(F.col("time")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(student_window))
        .groupBy(
            "course_id",
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) DIV 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("active_students"))
        .withColumn("cohort_students", F.max("active_students").over(cohort_window))
        .withColumn(
            "retention_pct",
            percentage(F.col("active_students"), F.col("cohort_students")),
        )
    )


def activity_heatmap(facts: Facts, time_zone: str) -> DataFrame:
    """Count actions and students per activity kind, local weekday (Monday is 1) and local hour."""
    kind_window = Window.partitionBy("kind")
    return (
        get_distinct_actions(facts)
        .withColumn("local", local_time(F.col("time"), time_zone))
        .groupBy(
            "kind",
            F.expr("weekday(local) + 1 AS iso_weekday"),
            F.expr("hour(local) AS local_hour"),
        )
        .agg(
            F.count("*").alias("actions"),
            F.count_distinct("anon_user").alias("students"),
        )
        .withColumn(
            "share_pct",
            percentage(F.col("actions"), F.sum("actions").over(kind_window)),
        )
    )


def approx_active_students(facts: Facts, precision: int = 14) -> DataFrame:
    """Estimate active students over rolling 1-, 7- and 28-day windows, per activity kind and for ``all`` kinds.

    The input is scanned once to build a HyperLogLog sketch per kind and day; longer windows merge
    the daily sketches. At the default precision the standard error is below 1%.
    """
    daily_sketches = (
        get_actions(facts)
        .groupBy("kind", period_index("time", DAY).alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("anon_user"), precision).alias("sketch"))
    )
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, sketch, NULL))) AS {name}"
        )
        for name, days in ACTIVE_WINDOW_DAYS.items()
    )
    return (
        daily_sketches.selectExpr(
            "explode(array(kind, 'all')) AS kind", "day", "sketch"
        )
        .selectExpr(
            "*", f"explode(sequence(0, {max(ACTIVE_WINDOW_DAYS.values()) - 1})) AS age"
        )
        .groupBy("kind", epoch_day_to_date(F.expr("day + age")).alias("active_day"))
        .agg(F.min("age").alias("freshest"), *estimates)
        .filter("freshest = 0")
        .drop("freshest")
    )


def course_overlap(attempts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find pairs of courses whose sets of quiz takers have a Jaccard similarity of at least ``threshold``."""
    members = attempts.filter("anon_user IS NOT NULL").selectExpr(
        "course_id AS set", "anon_user AS element"
    )
    return find_similar_sets(members, threshold).toDF(
        "course_a", "course_b", "students_a", "students_b", "overlap"
    )
