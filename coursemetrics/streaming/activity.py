"""Live tables built from streams of activity rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.rows import (
    STUDENT_ACTIVITY_KEY,
    get_actions,
    scored_attempts,
)
from coursemetrics.analysis.statistics import active_rate
from coursemetrics.functions import bands
from coursemetrics.functions.measures import is_on_time, is_passing
from coursemetrics.functions.rounding import rounded_percentage
from coursemetrics.functions.times import DAY, HOUR, period_index
from coursemetrics.model import ACTIVITY_KEY, ENROLMENT_KEY, Facts
from coursemetrics.operators.joins import lookup_join
from coursemetrics.reports.students import fail_streaks
from coursemetrics.streaming.live import (
    LiveTable,
    build_running_totals_table,
    deduplicate_stream,
    track_max_versions,
    track_running_counts,
    build_summary_table,
    build_upsert_table,
)


def quiz_pass_rates(attempts: DataFrame, folder: str) -> LiveTable:
    """Compute each quiz's pass rate from the latest version of each attempt."""
    count_predicates = {
        "attempts": lambda version: version.isNotNull(),
        "n_pass": lambda version: is_passing(version["score_pct"]),
        "n_fail": lambda version: ~is_passing(version["score_pct"]),
    }

    def with_rates(totals: DataFrame) -> DataFrame:
        rates = totals.withColumn(
            "pass_rate_pct",
            rounded_percentage(F.col("n_pass"), F.expr("n_pass + n_fail")),
        )
        return rates.withColumn("band", bands.quiz_pass_band(F.col("pass_rate_pct")))

    valid_attempts = attempts.filter("attemptid IS NOT NULL")
    changes = track_max_versions(
        valid_attempts, [*ACTIVITY_KEY, "attemptid"], ["loaded_at", "score_pct"]
    )
    deltas = {
        name: F.count_if(predicate(F.col("new"))) - F.count_if(predicate(F.col("old")))
        for name, predicate in count_predicates.items()
    }
    return build_running_totals_table(changes, folder, ACTIVITY_KEY, deltas, with_rates)


def hourly_submissions(submissions: DataFrame, folder: str) -> LiveTable:
    """Count distinct submission events, total and overdue, per course and UTC hour.

    An event is overdue if any of its rows is late. Each row therefore emits one record for the total
    and, if late, a second for the overdue count; deduplication keeps one of each per event.
    """
    events = (
        submissions.filter("submissionid IS NOT NULL AND submitted_unix > 0")
        .withColumn(
            "late",
            F.explode(
                F.when(~is_on_time(), F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .select(*ACTIVITY_KEY, "submissionid", "submitted_unix", "late")
    )
    counts = (
        deduplicate_stream(events, events.columns)
        .groupBy(
            "course_id",
            (period_index("submitted_unix", HOUR) * HOUR).alias("hour_unix"),
        )
        .agg(
            F.expr("count_if(NOT late) AS submissions"),
            F.expr("count_if(late) AS overdue"),
        )
    )
    return build_upsert_table(counts, folder, ["course_id", "hour_unix"])


def forum_engagement(posts: DataFrame, folder: str) -> LiveTable:
    """Count distinct posts, active contributors and single-post contributors per forum.

    A student's second post moves them from the single-post count to the active count.
    """
    valid_posts = posts.select(*STUDENT_ACTIVITY_KEY, "postid").dropna()
    # Count each new post once for its author and once under a null author for the forum total.
    author_or_null = F.explode(F.array("anon_user", F.lit(None)))
    changes = track_running_counts(
        deduplicate_stream(valid_posts, valid_posts.columns).withColumn(
            "anon_user", author_or_null
        ),
        STUDENT_ACTIVITY_KEY,
    )
    deltas = {
        name: F.expr(
            f"sum(int(count {condition}) - int(before {condition})) FILTER (WHERE anon_user IS NOT NULL)"
        )
        for name, condition in {"n_active": "> 1", "n_single": "= 1"}.items()
    }

    def with_rates(totals: DataFrame) -> DataFrame:
        rates = totals.withColumn("active_rate_pct", active_rate())
        return rates.withColumn(
            "band", bands.forum_activity_band(F.col("active_rate_pct"))
        )

    return build_running_totals_table(
        changes,
        folder,
        ACTIVITY_KEY,
        deltas,
        with_rates,
        levels=[F.max("count").alias("posts")],
    )


def fail_alerts(attempts: DataFrame, folder: str, min_fails: int = 3) -> LiveTable:
    """Track streaks of failed quiz attempts per student and course. Late data can split, extend or retract a streak."""
    attempt_key = [*STUDENT_ACTIVITY_KEY, "started_unix"]
    find_streaks = partial(fail_streaks, min_fails=min_fails)
    return build_summary_table(
        scored_attempts(attempts),
        folder,
        attempt_key,
        ENROLMENT_KEY,
        find_streaks,
        rereads=True,
    )


def inactivity_alerts(
    facts: Facts, folder: str, max_inactive_days: int = 21
) -> LiveTable:
    """Flag students inactive for more than ``max_inactive_days`` as of the latest action in their course."""
    last_seen = (
        get_actions(facts)
        .groupBy(*ENROLMENT_KEY)
        .agg(F.expr("min(struct(-time AS age, kind)) AS last"))
        .selectExpr(*ENROLMENT_KEY, "-last.age AS last_unix", "last.kind AS last_kind")
    )

    def find_inactive_students(students: DataFrame) -> DataFrame:
        latest_by_course = students.groupBy("course_id").agg(
            F.max("last_unix").alias("clock")
        )
        return (
            lookup_join(students, latest_by_course, ["course_id"])
            .filter(f"clock - last_unix > {max_inactive_days * DAY}")
            .selectExpr(
                *students.columns, f"(clock - last_unix) DIV {DAY} AS silent_days"
            )
        )

    return build_summary_table(
        last_seen,
        folder,
        ENROLMENT_KEY,
        ["course_id"],
        find_inactive_students,
        rereads=True,
    )
