"""Data for the three chart types: histogram, two-category split and time-score scatter plot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.rows import get_time_score_pairs
from coursemetrics.analysis.statistics import MIN_PAIRS, correlation, pass_rate
from coursemetrics.functions.rounding import rounded_percentage
from coursemetrics.model import (
    ACTIVITY_KEY,
    ASSIGNMENT,
    FORUM,
    H5P,
    KIND_ACTIVITY_KEY,
    QUIZ,
    Kind,
)
from coursemetrics.operators.distribution import histogram
from coursemetrics.operators.joins import lookup_join
from coursemetrics.operators.sampling import sample_per_key

HISTOGRAM_BINS = 10
TREND_POINTS = 200
# Scores above this cannot be percentages, so the pass threshold does not apply to them.
PERCENTAGE_LIMIT = 101

# Label and SQL count expression for each category, with the favourable category first.
SPLIT_EXPRESSIONS = {
    QUIZ: {"pass": "n_pass", "fail": "n_values - n_pass"},
    H5P: {"pass": "n_pass", "fail": "n_values - n_pass"},
    ASSIGNMENT: {"on_time": "n_ontime", "late": "n_late"},
    FORUM: {"active": "n_active", "single": "n_single"},
}


def score_histograms(measures: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Bin each activity's scores or grades over that activity's value range."""
    return histogram(measures, KIND_ACTIVITY_KEY, "value", bins)


def histogram_markers(statistics: DataFrame) -> DataFrame:
    """Return each histogram's range, mean and median, plus the pass threshold and rate where applicable."""
    shows_pass_line = F.expr(
        f"kind != '{ASSIGNMENT.name}' AND max_value <= {PERCENTAGE_LIMIT}"
    )
    return statistics.filter("n_values > 0").select(
        *KIND_ACTIVITY_KEY,
        F.col("n_values").alias("n"),
        "min_value",
        "max_value",
        F.try_divide("total_value", "n_values").alias("mean_value"),
        "median_value",
        F.when(shows_pass_line, F.col("pass_mark")).alias("pass_threshold"),
        F.when(shows_pass_line, pass_rate()).alias("pass_rate_pct"),
    )


def split_shares(statistics: DataFrame, kind: Kind) -> DataFrame:
    """Return each category's count and independently rounded percentage, omitting activities with a zero total."""
    count_exprs = SPLIT_EXPRESSIONS[kind]
    stack_args = ", ".join(
        f"'{label}', {count}" for label, count in count_exprs.items()
    )
    return (
        statistics.selectExpr(
            *KIND_ACTIVITY_KEY,
            f"{' + '.join(count_exprs.values())} AS total",
            f"stack(2, {stack_args}) AS (label, n)",
        )
        .filter("total > 0")
        .select(
            *KIND_ACTIVITY_KEY,
            "label",
            "n",
            rounded_percentage(F.col("n"), F.col("total")).alias("pct"),
        )
    )


def time_score_points(attempts: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return all (duration, score) points for quizzes with at least ``MIN_PAIRS`` points."""
    return lookup_join(
        get_time_score_pairs(attempts),
        _filter_min_pairs(statistics).select(*ACTIVITY_KEY, "pairs"),
        ACTIVITY_KEY,
    )


def scatter_sample(
    attempts: DataFrame, statistics: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` points per quiz. The sample is deterministic for a given seed."""
    return time_score_points(
        sample_per_key(get_time_score_pairs(attempts), ACTIVITY_KEY, size, seed),
        statistics,
    )


def time_score_trend(statistics: DataFrame) -> DataFrame:
    """Return the correlation and least-squares fit of score on duration. Both are null if duration is constant."""
    return with_regression_line(statistics).select(
        *ACTIVITY_KEY, "pairs", correlation().alias("r"), "slope", "intercept"
    )


def generate_trend_line_points(
    statistics: DataFrame, num_points: int = TREND_POINTS
) -> DataFrame:
    """Evaluate each quiz's regression line at evenly spaced durations from the minimum to the maximum."""
    last_index = num_points - 1
    return (
        with_regression_line(statistics)
        .filter("slope IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {last_index})) AS point_no")
        .withColumn(
            "x",
            F.expr(
                f"if(point_no = {last_index}, max_x, min_x + point_no * ((max_x - min_x) / {last_index}))"
            ),
        )
        .selectExpr(
            *ACTIVITY_KEY,
            "point_no",
            "x AS duration_minutes",
            "intercept + slope * x AS fitted_score_pct",
        )
    )


def with_regression_line(statistics: DataFrame) -> DataFrame:
    """Filter to quizzes with enough points for a scatter plot and add ``slope`` and ``intercept``."""
    slope_sql = "CASE WHEN min_x = max_x THEN NULL WHEN min_y = max_y THEN 0 ELSE try_divide(sxy, sxx) END"
    slope_df = _filter_min_pairs(statistics).withColumn("slope", F.expr(slope_sql))
    return slope_df.withColumn("intercept", F.expr("mean_y - slope * mean_x"))


def _filter_min_pairs(statistics: DataFrame) -> DataFrame:
    return statistics.filter(f"pairs >= {MIN_PAIRS}")
