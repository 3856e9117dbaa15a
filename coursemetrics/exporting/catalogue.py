"""Site-wide lookup tables built from API responses, independent of the export selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.config import Site
from coursemetrics.functions.measures import parse_grade
from coursemetrics.model import (
    ACTIVITY_KEY,
    ASSIGNMENT,
    DATABASE,
    ENROLMENT_KEY,
    FORUM,
    H5P,
    QUIZ,
)
from coursemetrics.operators.joins import lookup_join, union_all
from coursemetrics.sources import endpoints, entities

SETTINGS_ENDPOINTS = (
    endpoints.QUIZZES,
    endpoints.ASSIGNMENTS,
    endpoints.H5P_ACTIVITIES,
    endpoints.FORUMS,
    endpoints.DATABASES,
)


def build_module_catalogue(responses: DataFrame) -> DataFrame:
    """Return all modules of all courses. Teachers use this catalogue to select activities for export."""
    return entities.scan_modules(responses).select(
        *ACTIVITY_KEY, "modname", "instance", "module_name", "listings"
    )


def course_roster(responses: DataFrame, site: Site) -> DataFrame:
    """Return pseudonymised enrolments with each user's total course count."""
    roster = (
        entities.scan_enrolments(responses)
        .groupBy("course_id", site.code("userid").alias("anon_user"))
        .agg(F.sum("listings").alias("listings"))
    )
    # Count a column that the roster already needs so both sides of the join reuse one scan of the responses.
    course_counts = roster.groupBy("anon_user").agg(
        F.count_if(F.col("listings") > 0).alias("courses")
    )
    return lookup_join(roster, course_counts, ["anon_user"]).select(
        *ENROLMENT_KEY, "listings", "courses"
    )


def activity_settings(responses: DataFrame) -> DataFrame:
    """Return names, maximum marks, limits and dates for all activity kinds, with nulls where not applicable."""
    settings_by_kind = {
        QUIZ: entities.scan_quizzes(responses).withColumnsRenamed(
            {"timeopen": "opens_unix", "timeclose": "due_unix"}
        ),
        ASSIGNMENT: entities.scan_assignments(responses).withColumnsRenamed(
            {
                "allowsubmissionsfromdate": "opens_unix",
                "duedate": "due_unix",
                "cutoffdate": "cutoff_unix",
            }
        ),
        H5P: entities.scan_h5p_activities(responses),
        FORUM: entities.scan_forums(responses),
        DATABASE: entities.scan_databases(responses),
    }
    return union_all(
        df.withColumn("kind", F.lit(kind.name)) for kind, df in settings_by_kind.items()
    ).selectExpr(
        "course_id",
        "kind",
        "instance",
        "name AS activity_name",
        "raw_max",
        "scaled_max",
        "opens_unix",
        "due_unix",
        "cutoff_unix",
        "timelimit_seconds",
        "attempts_allowed",
    )


def assignment_grades(responses: DataFrame, site: Site) -> DataFrame:
    """Return the current grade per assignment and student, including grades without a submission."""
    return entities.scan_grades(responses).select(
        "course_id",
        F.col("instance").alias("assignid"),
        site.code("userid").alias("anon_user"),
        "listings",
        "grade",
        parse_grade().alias("graded_value"),
    )
