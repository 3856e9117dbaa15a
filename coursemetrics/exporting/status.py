"""Per-course export status and the export manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.model import (
    ACTIVITY_KEY,
    ASSIGNMENT,
    DATABASE,
    FORUM,
    H5P,
    KIND_ACTIVITY_KEY,
    QUIZ,
    Facts,
)
from coursemetrics.operators.joins import with_shuffle_hint, union_all
from coursemetrics.sources import endpoints
from coursemetrics.sources.entities import scan_modules

# A course missing any of these responses is rejected, because its files would be misleading.
# Any other missing response only drops the rows that depend on it.
ESSENTIAL_FUNCTIONS = [
    endpoints.MODULES.function,
    endpoints.ROSTER.function,
    endpoints.QUIZZES.function,
    endpoints.ASSIGNMENTS.function,
    endpoints.GRADES.function,
    endpoints.SUBMISSIONS.function,
]

_ROW_COUNT_COLUMNS = {
    QUIZ: "quiz_rows",
    ASSIGNMENT: "submission_rows",
    H5P: "h5p_rows",
    FORUM: "post_rows",
    DATABASE: "entry_rows",
}


def with_course_status(
    courses: DataFrame, responses: DataFrame, unanswered_requests: DataFrame
) -> DataFrame:
    """Add ``status`` (``invalid``, ``rejected`` or ``done``) and a ``modules`` count, which is 0 unless ``done``."""
    missing_essential = unanswered_requests.filter(
        F.col("wsfunction").isin(ESSENTIAL_FUNCTIONS)
    )
    requests_and_modules = union_all(
        [
            missing_essential.select("course_id", "wsfunction"),
            scan_modules(responses).select(*ACTIVITY_KEY),
        ]
    )
    counts = requests_and_modules.groupBy("course_id").agg(
        F.count("wsfunction").alias("lacking"), F.count("cmid").alias("modules")
    )
    return (
        courses.join(counts, "course_id", "left")
        .withColumn(
            "status",
            F.expr(
                "CASE WHEN course_id = 0 THEN 'invalid' WHEN lacking > 0 THEN 'rejected' ELSE 'done' END"
            ),
        )
        .withColumn("modules", F.expr("if(status = 'done', zeroifnull(modules), 0)"))
        .drop("lacking")
    )


def build_export_manifest(statuses: DataFrame, facts: Facts) -> DataFrame:
    """Return one row per activity file with its course's status. A course without files gets a null-kind row."""
    activity_keys = union_all(
        df.select(F.lit(kind.name).alias("kind"), *ACTIVITY_KEY)
        for kind, df in facts.items()
    )
    file_row_counts = activity_keys.groupBy(*KIND_ACTIVITY_KEY).agg(
        F.count("*").alias("n_rows")
    )
    return statuses.join(with_shuffle_hint(file_row_counts), "course_id", "left")


def compute_course_totals(manifest: DataFrame) -> DataFrame:
    """Aggregate the manifest to one row per course, with row counts by kind and a file count."""
    row_counts = (
        F.expr(f"sum(if(kind = '{kind.name}', n_rows, 0)) AS {name}")
        for kind, name in _ROW_COUNT_COLUMNS.items()
    )
    return manifest.groupBy("course_id", "status", "modules").agg(
        *row_counts, F.count("kind").alias("activity_files")
    )


def compute_refresh_outcomes(
    previous_ledger: DataFrame, current_ledger: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each course's previous and current status, whether a new run refreshed it, and its file and row counts."""
    previous_statuses = previous_ledger.selectExpr(
        "course_id", "status AS earlier_status", "run AS earlier_run"
    ).distinct()
    totals = files.groupBy("course_id").agg(
        F.count("*").alias("activity_files"), F.sum("n_rows").alias("n_rows")
    )
    return (
        current_ledger.select("course_id", "status", "run")
        .distinct()
        .join(with_shuffle_hint(previous_statuses), "course_id", "left")
        .selectExpr(
            "course_id",
            "earlier_status",
            "status",
            "NOT run <=> earlier_run AS refreshed",
        )
        .join(with_shuffle_hint(totals), "course_id", "left")
        .fillna(0, ["activity_files", "n_rows"])
    )
