"""Row-level measures for attempts and submissions: durations, percentages, and pass and on-time flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemetrics.functions.parsing import as_number
from coursemetrics.functions.rounding import round_exact
from coursemetrics.functions.times import HOUR

PASS_MARK = 50.0
MEASURE_DIGITS = 3


def coalesce_nonzero(preferred: Column | str, fallback: Column | str) -> Column:
    """Return ``preferred``, or ``fallback`` if it is null or 0 (the platform's sentinel for "not set")."""
    return F.coalesce(F.nullifzero(preferred), fallback)


def null_if_empty(column: Column | str) -> Column:
    return F.nullif(column, F.lit(""))


def duration_seconds(
    start: Column | str, finish: Column | str, zero_is_missing: bool = False
) -> Column:
    """Return the seconds elapsed from ``start`` to ``finish``.

    Unfinished attempts have a finish time of 0. By default this is treated as a real timestamp and
    yields a large negative duration, consistent with all previously exported files. Set
    ``zero_is_missing`` to return null instead.
    """
    if zero_is_missing:
        start = F.nullifzero(start)
        finish = F.nullifzero(finish)
    return F.try_subtract(finish, start)


def seconds_to_minutes(seconds: Column) -> Column:
    return round_exact(seconds / 60, MEASURE_DIGITS)


def seconds_to_hours(seconds: Column) -> Column:
    return round_exact(seconds / HOUR, MEASURE_DIGITS)


def scaled_grade(
    score: Column | str, max_score: Column | str, scaled_max: Column | str
) -> Column:
    """Rescale a score to the range 0 to ``scaled_max`` without clamping. Return null if either maximum is 0."""
    return round_exact(
        F.try_divide(score, max_score) * F.nullifzero(scaled_max), MEASURE_DIGITS
    )


def score_pct(score: Column | str, max_score: Column | str) -> Column:
    return scaled_grade(score, max_score, F.lit(100.0))


def parse_grade(column: str = "grade") -> Column:
    """Parse a grade string as a double. Negative values, including the "not graded" sentinel -1, become null."""
    return F.expr(as_number(column, negatives=False))


def is_passing(
    column: Column | str = "score_pct", pass_mark: float = PASS_MARK
) -> Column:
    """Return whether the score is at least the pass mark, or null if the score is null."""
    return (F.col(column) if isinstance(column, str) else column) >= pass_mark


def is_on_time(
    submitted_column: str = "submitted_unix", due_column: str = "duedate"
) -> Column:
    """Return whether a submission met its deadline, or null if the deadline or submission time is missing."""
    return F.when(F.col(due_column) > 0, F.col(submitted_column) <= F.col(due_column))
