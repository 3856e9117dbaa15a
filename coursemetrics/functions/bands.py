"""Rules that classify an activity's rounded metrics into bands. A null metric yields a null band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds for findings, expressed as percentages, grade points or a correlation coefficient.
MASTERY_MEAN = 60
MAJORITY_PASS_RATE = 50
HEALTHY_PASS_RATE = 70
NOTABLE_CORRELATION = 0.3
STRONG_GRADE = 70
MODERATE_GRADE = 50
SKEW_GAP = 10
ACCEPTABLE_ON_TIME_RATE = 60
DISCUSSION_RATE = 40


def mastery_band(mean: Column, pass_rate: Column) -> Column:
    return (
        F.when(pass_rate < MAJORITY_PASS_RATE, "low")
        .when(mean < MASTERY_MEAN, "marginal")
        .when(mean >= MASTERY_MEAN, "good")
    )


def quiz_pass_band(pass_rate: Column) -> Column:
    return _classify_by_threshold(pass_rate, HEALTHY_PASS_RATE, "concern", "healthy")


def time_effect_band(r: Column) -> Column:
    """Classify a correlation. Unlike the other rules, null maps to ``none``, as constant data shows no effect."""
    return (
        F.when(r > NOTABLE_CORRELATION, "positive")
        .when(r < -NOTABLE_CORRELATION, "negative")
        .otherwise("none")
    )


def grade_level_band(mean: Column) -> Column:
    return F.when(mean >= STRONG_GRADE, "strong").otherwise(
        _classify_by_threshold(mean, MODERATE_GRADE, "struggling", "moderate")
    )


def grade_skew_band(mean: Column, median: Column) -> Column:
    return _classify_by_threshold(median, mean - SKEW_GAP, "skewed", "clustered")


def timeliness_band(on_time_rate: Column) -> Column:
    return _classify_by_threshold(
        on_time_rate, ACCEPTABLE_ON_TIME_RATE, "concern", "acceptable"
    )


def h5p_pass_band(pass_rate: Column) -> Column:
    return _classify_by_threshold(pass_rate, MAJORITY_PASS_RATE, "low", "engaged")


def forum_activity_band(active_rate: Column) -> Column:
    return _classify_by_threshold(active_rate, DISCUSSION_RATE, "minimal", "discussion")


def _classify_by_threshold(
    metric: Column, threshold: Column | float, lower_band: str, upper_band: str
) -> Column:
    return F.when(metric < threshold, lower_band).when(metric >= threshold, upper_band)
