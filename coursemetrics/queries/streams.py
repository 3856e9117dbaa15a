"""Queries that replay a table as a stream and return the resulting live table once all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemetrics.config import Site
from coursemetrics.model import ASSIGNMENT, FORUM, KINDS, QUIZ, Kind
from coursemetrics.session import map_concurrently
from coursemetrics.sources.tables import read_table
from coursemetrics.storage.store import Store
from coursemetrics.storage.workspace import make_temp_path
from coursemetrics.streaming import activity, files, replies
from coursemetrics.streaming.live import replay


def stream_response_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse or quarantine each response once, and count request attempts and records per course and function."""
    live_table = replies.ingest_responses(
        _replay_responses(spark, data_dir),
        make_temp_path(spark, "live"),
        Site.from_environment(),
    )
    return live_table.catch_up()


def stream_attempt_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the attempts for each student and quiz from the latest response."""
    live_table = replies.attempt_upserts(
        _replay_responses(spark, data_dir),
        make_temp_path(spark, "live"),
        Site.from_environment(),
    )
    return live_table.catch_up()


def stream_graded_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track grading progress per assignment as submissions and grades arrive in either order."""
    return replies.grading_progress(
        _replay_responses(spark, data_dir), make_temp_path(spark, "live")
    ).catch_up()


def stream_file_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a summary of each activity's latest file as new files arrive."""
    file_stream = replay(read_table(spark, data_dir, "export_files"))
    return files.file_summaries(file_stream, make_temp_path(spark, "live")).catch_up()


def stream_quiz_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain pass rates per quiz, updating them when attempts are finished or regraded."""
    return activity.quiz_pass_rates(
        _rows(spark, data_dir, QUIZ), make_temp_path(spark, "live")
    ).catch_up()


def stream_hourly_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and overdue submissions per course and hour."""
    return activity.hourly_submissions(
        _rows(spark, data_dir, ASSIGNMENT), make_temp_path(spark, "live")
    ).catch_up()


def stream_forum_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each forum's breakdown of active and single-post contributors as posts arrive."""
    return activity.forum_engagement(
        _rows(spark, data_dir, FORUM), make_temp_path(spark, "live")
    ).catch_up()


def stream_fail_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for students who fail three or more consecutive quiz attempts within a course."""
    return activity.fail_alerts(
        _rows(spark, data_dir, QUIZ), make_temp_path(spark, "live")
    ).catch_up()


def stream_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for students who are inactive for more than three weeks while their course remains active."""
    streams = map_concurrently(spark, lambda kind: _rows(spark, data_dir, kind), KINDS)
    return activity.inactivity_alerts(streams, make_temp_path(spark, "live")).catch_up()


def _replay_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(read_table(spark, data_dir, "ws_responses"))


def _rows(spark: SparkSession, data_dir: str, kind: Kind) -> DataFrame:
    return replay(Store(spark, data_dir).read(kind))
