"""Queries that run the export job."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from coursemetrics.config import Site
from coursemetrics.exporting.events import build_course_timelines
from coursemetrics.exporting.status import (
    compute_course_totals,
    compute_refresh_outcomes,
)
from coursemetrics.model import (
    ASSIGNMENT,
    DATABASE,
    FORUM,
    H5P,
    KIND_ACTIVITY_KEY,
    KINDS,
    QUIZ,
    Kind,
)
from coursemetrics.plans.analysis import union_findings
from coursemetrics.plans.export import (
    EXPORTS_FOLDER,
    ExportResult,
    read_ledger,
    read_log,
    read_manifest,
    run_export,
)
from coursemetrics.plans.flow import run_flow
from coursemetrics.reports.quality import control_totals
from coursemetrics.sources.export_folder import read_activity_csv
from coursemetrics.sources.tables import read_export_inputs
from coursemetrics.storage.workspace import make_temp_path

FIRST_EXPORT_UNTIL = datetime(2025, 12, 11, tzinfo=timezone.utc)


def export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all five activity kinds and return the status, row count and file count per course."""
    output = make_temp_path(spark, "export")
    _export(spark, data_dir, output)
    return compute_course_totals(read_manifest(spark, output))


def export_quiz_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export enrolled users' attempts for the selected quizzes and return the rows written."""
    return _export_kind(spark, data_dir, QUIZ)


def export_assignment_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export submissions and their grades for the selected assignments and return the rows written."""
    return _export_kind(spark, data_dir, ASSIGNMENT)


def export_h5p_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export attempts for the selected H5P activities and return the rows written."""
    return _export_kind(spark, data_dir, H5P)


def export_forum_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export posts and per-user post counts for the selected forums and return the posts written."""
    return _export_kind(spark, data_dir, FORUM)


def export_database_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export entries for the selected database activities and return the rows written."""
    return _export_kind(spark, data_dir, DATABASE)


def export_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt an export before its second wave is published, restart it and return its files' control totals."""
    output = make_temp_path(spark, "export")
    _export(spark, data_dir, output, waves=2, should_stop=lambda wave: wave == 1)
    _export(spark, data_dir, output, waves=2)
    return control_totals(
        read_activity_csv(spark, f"{output}/{EXPORTS_FOLDER}", KINDS)
    ).select(*KIND_ACTIVITY_KEY, "n_rows", "students")


def export_refresh(
    spark: SparkSession, data_dir: str, first_until: datetime = FIRST_EXPORT_UNTIL
) -> DataFrame:
    """Export responses fetched before ``first_until``, rerun with all responses and report the re-exported courses."""
    settings, responses = read_export_inputs(spark, data_dir)
    output = make_temp_path(spark, "export")
    site = Site.from_environment()
    run_export(
        settings, responses.filter(responses["fetched_at"] < first_until), output, site
    )
    initial_ledger = read_ledger(spark, output)
    run_export(settings, responses, output, site)
    file_totals = control_totals(
        read_activity_csv(spark, f"{output}/{EXPORTS_FOLDER}", KINDS)
    )
    return compute_refresh_outcomes(
        initial_ledger, read_ledger(spark, output), file_totals
    )


def export_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all five activity kinds and return each course's log of found, skipped and saved items."""
    output = make_temp_path(spark, "export")
    return build_course_timelines(
        read_log(spark, output, _export(spark, data_dir, output).run)
    )


def export_and_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export, ingest its files into an empty store and return the analysis findings."""
    return union_findings(
        run_flow(
            *read_export_inputs(spark, data_dir),
            make_temp_path(spark, "flow"),
            Site.from_environment(),
        )
    )


def _export(spark: SparkSession, data_dir: str, output: str, **options) -> ExportResult:
    return run_export(
        *read_export_inputs(spark, data_dir), output, Site.from_environment(), **options
    )


def _export_kind(spark: SparkSession, data_dir: str, kind: Kind) -> DataFrame:
    return (
        _export(spark, data_dir, make_temp_path(spark, "export"), kinds=[kind])
        .facts[kind]
        .select(*kind.columns)
    )
