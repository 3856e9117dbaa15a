"""Queries that read, validate and write activity files and maintain the stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.config import Site
from coursemetrics.model import ACTIVITY_KEY, ASSIGNMENT, KINDS, QUIZ
from coursemetrics.plans import upkeep
from coursemetrics.plans.analysis import ingest_files
from coursemetrics.reports import quality
from coursemetrics.sources.activity_files import (
    CurrentFiles,
    read_file_contents,
    files_in_table,
)
from coursemetrics.sources.export_folder import read_activity_csv
from coursemetrics.sources.tables import read_table
from coursemetrics.storage.csv_files import unpack_files
from coursemetrics.storage.folders import publish_table
from coursemetrics.storage.store import Store
from coursemetrics.storage.table import AppendTable, KeyedTable
from coursemetrics.storage.workspace import make_temp_path

FIRST_SUMMARY_UNTIL = datetime(2025, 4, 1, tzinfo=timezone.utc)


def read_quiz_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the current quiz files to a directory and load them into a single typed table."""
    work_dir = make_temp_path(spark, "quiz-files")
    export_files = read_table(spark, data_dir, "export_files")
    unpack_files(
        read_file_contents(export_files, files_in_table(export_files).of(QUIZ), QUIZ),
        QUIZ,
        f"{work_dir}/exports",
    )
    attempts = read_activity_csv(spark, f"{work_dir}/exports", [QUIZ])[QUIZ]
    return publish_table(
        attempts.selectExpr(*ACTIVITY_KEY, "file_row AS row_no", *QUIZ.columns[2:]),
        work_dir,
        "quiz_rows",
    )


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pending file as current, superseded or ignored, and validate it against its kind's schema."""
    return quality.validate_export_files(read_table(spark, data_dir, "export_files"))


def write_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV file per stored activity, then read the files back and return their control totals."""
    output_dir = upkeep.write_activity_files(
        Store(spark, data_dir).read_all(), make_temp_path(spark, "hand-back")
    )
    return quality.control_totals(read_activity_csv(spark, output_dir, KINDS))


def merge_activity_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored submissions, overwrite each assignment that has a current file and return the merged table."""
    store = Store(spark, make_temp_path(spark, "store"), seed=data_dir)
    store.tables[ASSIGNMENT].write(store.read(ASSIGNMENT))
    merged = ingest_files(_read_current_files(spark, data_dir), store, ASSIGNMENT)
    return merged.selectExpr(
        *ASSIGNMENT.columns, "if(file_row IS NULL, 'stored', 'file') AS source"
    )


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quiz attempts that the current files would insert, update or delete in the store."""
    return quality.export_changes(
        _read_current_files(spark, data_dir), Store(spark, data_dir).read(QUIZ)
    )


def upsert_submissions(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Upsert the stored submissions, batched by load time, into a table of their latest versions."""
    output_dir = make_temp_path(spark, "submissions")
    latest_table = KeyedTable(
        spark,
        f"{output_dir}/latest",
        upkeep.SUBMISSION_KEY,
        partitioned_by=["course_id"],
    )
    quarantine_table = AppendTable(spark, f"{output_dir}/set_aside")
    for batch_id, batch in enumerate(
        upkeep.split_backfill_batches(Store(spark, data_dir).read(ASSIGNMENT), batches)
    ):
        upkeep.upsert_submissions(batch, str(batch_id), latest_table, quarantine_table)
    return latest_table.read().select(
        *upkeep.SUBMISSION_KEY,
        "anon_user",
        "status",
        "submitted_unix",
        "grade",
        "loaded_at",
    )


def refresh_quiz_summary(
    spark: SparkSession, data_dir: str, first_until: datetime = FIRST_SUMMARY_UNTIL
) -> DataFrame:
    """Summarise the quiz rows loaded before ``first_until``, then incrementally refresh with the remaining rows."""
    attempts = Store(spark, data_dir).read(QUIZ)
    summary_table = KeyedTable(
        spark, make_temp_path(spark, "quiz-summary"), ACTIVITY_KEY
    )
    upkeep.refresh_quiz_summary(
        attempts.filter(F.col("loaded_at") < first_until), summary_table
    )
    upkeep.refresh_quiz_summary(attempts, summary_table)
    return summary_table.read().drop("loaded_through")


def erase_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five stored tables without the students who requested erasure, and return audit row counts."""
    store = Store(spark, make_temp_path(spark, "store"), seed=data_dir)
    return upkeep.erase_students(
        store, read_table(spark, data_dir, "erasure_requests"), Site.from_environment()
    )


def store_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, conflicting versions, missing data and late-arriving rows in the store per kind and course."""
    return quality.store_quality(Store(spark, data_dir).read_all())


def _read_current_files(spark: SparkSession, data_dir: str) -> CurrentFiles:
    return files_in_table(read_table(spark, data_dir, "export_files"))
