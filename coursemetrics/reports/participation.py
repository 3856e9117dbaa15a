"""Reports on enrolled users who have not yet participated in an ongoing course."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.config import Site
from coursemetrics.exporting.selection import get_selected_activities
from coursemetrics.functions.rounding import percentage
from coursemetrics.model import ACTIVITY_KEY, ASSIGNMENT, QUIZ
from coursemetrics.operators.joins import salted_join
from coursemetrics.sources import endpoints, entities
from coursemetrics.sources.entities import INSTANCE
from coursemetrics.sources.replies import summarise_responses, get_record_slices

SUBMISSION_ENDPOINTS = (
    endpoints.MODULES,
    endpoints.ROSTER,
    endpoints.ASSIGNMENTS,
    endpoints.SUBMISSIONS,
)
QUIZ_ENDPOINTS = (endpoints.MODULES, endpoints.ROSTER, endpoints.QUIZ_ATTEMPTS)


def missing_submissions(
    selection: DataFrame, responses: DataFrame, site: Site
) -> DataFrame:
    """List the enrolled users who have not submitted each selected assignment.

    Assignments whose submissions were never fetched are excluded, so that nobody is reminded in error.
    """
    fetched_assignments = summarise_responses(
        responses, endpoints.SUBMISSIONS
    ).selectExpr("course_id", "item_id AS instance")
    assignments = (
        get_selected_activities(selection, ASSIGNMENT)
        .join(fetched_assignments, INSTANCE, "left_semi")
        .join(entities.scan_assignments(responses), INSTANCE, "left")
        .select(*ACTIVITY_KEY, "instance", "duedate")
    )
    submission_stats = (
        entities.scan_submissions(responses)
        .groupBy(*INSTANCE, "userid")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("max_by(status, position) AS last_status"),
            F.expr("count_if(status = 'submitted') AS handed_in"),
        )
    )
    return (
        salted_join(
            assignments,
            entities.scan_enrolments(responses),
            ["course_id"],
            spread_by="userid",
        )
        .join(submission_stats, [*INSTANCE, "userid"], "left")
        .fillna(0, ["n_records", "handed_in"])
        .filter("handed_in = 0")
        .select(
            *ACTIVITY_KEY,
            site.code("userid").alias("anon_user"),
            "n_records",
            "last_status",
            "duedate",
        )
    )


def quiz_participation(selection: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute each selected quiz's participation rate among enrolled users whose attempts were fetched."""
    roster = entities.scan_enrolments(responses)
    enrolment_counts = (
        summarise_responses(responses, endpoints.ROSTER)
        .select("course_id")
        .join(
            roster.groupBy("course_id").agg(F.count("*").alias("enrolled")),
            "course_id",
            "left",
        )
    )
    participation_counts = (
        get_record_slices(responses, endpoints.QUIZ_ATTEMPTS)
        .groupBy(
            "course_id",
            F.col("item_id").alias("instance"),
            F.col("user_id").alias("userid"),
        )
        .agg(
            F.expr("bool_or(size(records) > 0) AS tried"),
            F.expr("bool_or(array_contains(records.state, 'finished')) AS completed"),
        )
        .join(roster, ["course_id", "userid"], "left_semi")
        .groupBy(*INSTANCE)
        .agg(
            F.expr("count_if(tried) AS attempted"),
            F.expr("count_if(NOT tried) AS not_attempted"),
            F.expr("count_if(completed) AS finished"),
        )
    )
    return (
        get_selected_activities(selection, QUIZ)
        .join(enrolment_counts, "course_id")
        .join(participation_counts, INSTANCE, "left")
        .fillna(0, ["enrolled", "attempted", "not_attempted", "finished"])
        .select(
            *ACTIVITY_KEY,
            "enrolled",
            "attempted",
            "not_attempted",
            F.expr("enrolled - attempted - not_attempted AS not_fetched"),
            "finished",
            percentage(F.col("attempted"), F.expr("attempted + not_attempted")).alias(
                "participation_pct"
            ),
        )
    )
