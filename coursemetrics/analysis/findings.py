"""Generate one teacher-facing message per activity and rule. Rules are evaluated on the rounded, displayed metrics."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis import statistics as figures
from coursemetrics.functions import bands
from coursemetrics.model import ASSIGNMENT, FORUM, H5P, KIND_ACTIVITY_KEY, QUIZ


class FindingTemplate(NamedTuple):
    """Message template for a rule.

    ``facts`` is a format string filled from the SQL expressions in ``figures``.
    ``verdicts`` maps each band to the conclusion appended to the message.
    """

    facts: str
    figures: tuple[str, ...]
    verdicts: Mapping[str, str]


FINDING_TEMPLATES = {
    "mastery": FindingTemplate(
        "Scored attempts average %.1f%% (median %.1f%%) and %.1f%% of them pass",
        ("mean", "median", "rate"),
        {
            "low": "so the topic needs to be taught again",
            "marginal": "so many get through without a safe grasp of the topic",
            "good": "so the topic is largely mastered",
        },
    ),
    "quiz_pass": FindingTemplate(
        "%d of %d scored attempts pass (%.1f%%)",
        ("n_pass", "n_values", "rate"),
        {
            "concern": "which calls for more practice ahead of this quiz",
            "healthy": "which gives no cause for concern",
        },
    ),
    "time_effect": FindingTemplate(
        "Across %d attempts the correlation of time and score is %s",
        ("pairs", "if(r IS NULL, 'undefined', format_string('%+.2f', r))"),
        {
            "positive": "so taking more time goes with better scores",
            "negative": "so long attempts tend to be the weak ones",
            "none": "so time spent says little about the result",
        },
    ),
    "grade_skew": FindingTemplate(
        "The mean grade is %.1f and the median %.1f",
        ("mean", "median"),
        {
            "skewed": "so a few high grades make the class look better than it is",
            "clustered": "so the mean does not overstate the typical grade",
        },
    ),
    "grade_level": FindingTemplate(
        "Grades average %.1f out of 100 (median %.1f)",
        ("mean", "median"),
        {
            "strong": "a strong result",
            "moderate": "a moderate result",
            "struggling": "a sign that the class is struggling",
        },
    ),
    "timeliness": FindingTemplate(
        "%d of %d submissions met the deadline (%.1f%%)",
        ("n_ontime", "n_ontime + n_late", "rate"),
        {
            "concern": "so the date or the reminders deserve a second look",
            "acceptable": "which is acceptable",
        },
    ),
    "h5p_pass": FindingTemplate(
        "%d of %d scored attempts pass (%.1f%%)",
        ("n_pass", "n_values", "rate"),
        {
            "low": "so the exercise is too hard or is being clicked through",
            "engaged": "so the exercise is doing its job",
        },
    ),
    "forum_activity": FindingTemplate(
        "%d of %d contributors came back to post again (%.1f%%)",
        ("n_active", "n_active + n_single", "rate"),
        {
            "minimal": "so there is little exchange",
            "discussion": "so the forum holds a real exchange",
        },
    ),
}


def quiz_findings(statistics: DataFrame) -> DataFrame:
    """Return the mastery, pass rate and time-score correlation findings for each quiz."""
    mean, rate = F.col("mean"), F.col("rate")
    return _build_findings(
        statistics,
        {
            **_mean_median_columns(),
            "rate": figures.pass_rate(),
            "r": figures.correlation(),
        },
        mastery=bands.mastery_band(mean, rate),
        quiz_pass=bands.quiz_pass_band(rate),
        time_effect=F.when(
            F.col("pairs") >= figures.MIN_PAIRS, bands.time_effect_band(F.col("r"))
        ),
    )


def assignment_findings(statistics: DataFrame) -> DataFrame:
    """Return the grade skew, grade level and timeliness findings for each assignment.

    Grade level is omitted when grades are skewed, because the mean would be misleading.
    """
    skew_band = bands.grade_skew_band(F.col("mean"), F.col("median"))
    return _build_findings(
        statistics,
        {**_mean_median_columns(), "rate": figures.on_time_rate()},
        grade_skew=skew_band,
        grade_level=F.when(
            skew_band == "clustered", bands.grade_level_band(F.col("mean"))
        ),
        timeliness=bands.timeliness_band(F.col("rate")),
    )


def h5p_findings(statistics: DataFrame) -> DataFrame:
    """Return the pass rate finding for each H5P activity."""
    return _build_findings(
        statistics,
        {"rate": figures.pass_rate()},
        h5p_pass=bands.h5p_pass_band(F.col("rate")),
    )


def forum_findings(statistics: DataFrame) -> DataFrame:
    """Return each forum's engagement finding, based on the share of contributors with multiple posts."""
    return _build_findings(
        statistics,
        {"rate": figures.active_rate()},
        forum_activity=bands.forum_activity_band(F.col("rate")),
    )


FINDING_BUILDERS = {
    QUIZ: quiz_findings,
    ASSIGNMENT: assignment_findings,
    H5P: h5p_findings,
    FORUM: forum_findings,
}


def _mean_median_columns() -> dict[str, Column]:
    return {"mean": figures.mean_value(1), "median": figures.median_value(1)}


def _build_findings(
    statistics: DataFrame, metrics: dict[str, Column], **rules: Column
) -> DataFrame:
    """Evaluate ``rules`` on ``metrics`` and unpivot to one row per activity and rule, dropping null bands."""
    bands_df = statistics.withColumns(metrics).withColumns(rules)
    stack_args = ", ".join(
        f"'{rule}', {rule}, {_format_finding(rule)}" for rule in rules
    )
    findings = bands_df.selectExpr(
        *KIND_ACTIVITY_KEY,
        f"stack({len(rules)}, {stack_args}) AS (rule, band, message)",
    )
    return findings.filter("band IS NOT NULL")


def _format_finding(rule: str) -> str:
    template, value_exprs, verdicts = FINDING_TEMPLATES[rule]
    when_clauses = " ".join(
        f"WHEN '{band}' THEN {text!r}" for band, text in verdicts.items()
    )
    return f"format_string({template + ', %s.'!r}, {', '.join(value_exprs)}, CASE {rule} {when_clauses} END)"
