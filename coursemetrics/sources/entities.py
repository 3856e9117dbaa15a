"""Extract the platform's entity tables from successful responses (see ``replies``). They contain raw user ids.

If a response lists an id more than once, the last record is kept, so every lookup table is unique on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.functions.measures import coalesce_nonzero
from coursemetrics.model import ACTIVITY_KEY
from coursemetrics.operators.ranking import last_per_key
from coursemetrics.sources import endpoints
from coursemetrics.sources.endpoints import Endpoint
from coursemetrics.sources.replies import extract_records

INSTANCE = ["course_id", "instance"]


def scan_modules(responses: DataFrame) -> DataFrame:
    """Return one row per module, with its occurrence count and first position in the response."""
    records = extract_records(responses, endpoints.MODULES).filter("id != 0")
    modules = records.selectExpr(
        "course_id",
        "id AS cmid",
        "modname",
        "instance",
        "name AS module_name",
        "position",
    )
    return last_per_key(
        modules,
        ACTIVITY_KEY,
        ["position"],
        listings=F.count("*"),
        first_listing=F.min("position"),
    )


def scan_enrolments(responses: DataFrame) -> DataFrame:
    """Return one row per course and enrolled user, regardless of role."""
    records = extract_records(responses, endpoints.ROSTER).filter("id IS NOT NULL")
    return records.groupBy("course_id", F.col("id").alias("userid")).agg(
        F.count("*").alias("listings"), F.min("position").alias("roster_position")
    )


def scan_quizzes(responses: DataFrame) -> DataFrame:
    return _scan_instances(responses, endpoints.QUIZZES).withColumnsRenamed(
        {
            "sumgrades": "raw_max",
            "grade": "scaled_max",
            "timelimit": "timelimit_seconds",
            "attempts": "attempts_allowed",
        }
    )


def scan_assignments(responses: DataFrame) -> DataFrame:
    return _scan_instances(responses, endpoints.ASSIGNMENTS)


def scan_h5p_activities(responses: DataFrame) -> DataFrame:
    return _scan_instances(responses, endpoints.H5P_ACTIVITIES)


def scan_forums(responses: DataFrame) -> DataFrame:
    return _scan_instances(responses, endpoints.FORUMS)


def scan_databases(responses: DataFrame) -> DataFrame:
    return _scan_instances(responses, endpoints.DATABASES)


def scan_quiz_attempts(responses: DataFrame) -> DataFrame:
    return extract_records(responses, endpoints.QUIZ_ATTEMPTS).selectExpr(
        "course_id",
        "item_id AS instance",
        "user_id AS userid",
        "response_id",
        "position",
        "id AS attemptid",
        "attempt AS attempt_no",
        "state",
        "timestart AS started_unix",
        "timefinish AS finished_unix",
        "sumgrades AS raw_score",
    )


def scan_grades(responses: DataFrame) -> DataFrame:
    """Return the last listed grade for each assignment and user."""
    records = extract_records(responses, endpoints.GRADES).filter(
        "assignmentid IS NOT NULL AND userid IS NOT NULL"
    )
    grades = records.selectExpr(
        "course_id", "assignmentid AS instance", "userid", "grade", "position"
    )
    return last_per_key(
        grades, [*INSTANCE, "userid"], ["position"], listings=F.count("*")
    )


def scan_submissions(responses: DataFrame) -> DataFrame:
    return extract_records(responses, endpoints.SUBMISSIONS).select(
        "course_id",
        F.col("item_id").alias("instance"),
        "userid",
        "position",
        F.col("id").alias("submissionid"),
        "status",
        coalesce_nonzero("timemodified", "timecreated").alias("submitted_unix"),
    )


def scan_h5p_attempts(responses: DataFrame) -> DataFrame:
    return extract_records(responses, endpoints.H5P_ATTEMPTS).select(
        "course_id",
        F.col("item_id").alias("instance"),
        "userid",
        "position",
        F.col("id").alias("attemptid"),
        coalesce_nonzero("timecreated", "timestarted").alias("started_unix"),
        coalesce_nonzero("timemodified", "timefinished").alias("finished_unix"),
    )


def scan_h5p_results(responses: DataFrame) -> DataFrame:
    """Return every H5P result record with its attempt id."""
    return extract_records(responses, endpoints.H5P_RESULTS).select(
        "course_id",
        F.col("item_id").alias("instance"),
        "position",
        coalesce_nonzero("attemptid", "id").alias("attemptid"),
        "score",
        "maxscore",
    )


def scan_discussions(responses: DataFrame) -> DataFrame:
    return extract_records(responses, endpoints.DISCUSSIONS).select(
        "course_id",
        F.col("item_id").alias("instance"),
        F.col("position").alias("discussion_position"),
        coalesce_nonzero("discussion", "id").alias("discussionid"),
    )


def scan_posts(responses: DataFrame) -> DataFrame:
    return extract_records(responses, endpoints.POSTS).selectExpr(
        "course_id",
        "item_id AS discussionid",
        "coalesce(userid, author) AS userid",
        "position",
        "id AS postid",
        "parent AS parentid",
        "timecreated AS created_unix",
        "subject",
    )


def scan_entries(responses: DataFrame) -> DataFrame:
    return extract_records(responses, endpoints.ENTRIES).selectExpr(
        "course_id",
        "item_id AS instance",
        "userid",
        "position",
        "id AS entryid",
        "timecreated AS created_unix",
        "approved",
    )


def _scan_instances(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per course and activity instance listed by ``endpoint``, with its remaining fields."""
    non_id_fields = [name for name in endpoint.fields if name != "id"]
    records = extract_records(responses, endpoint).filter("id IS NOT NULL")
    activities = records.selectExpr(
        "course_id", "id AS instance", "position", *non_id_fields
    )
    return last_per_key(activities, INSTANCE, ["position"]).drop("position")
