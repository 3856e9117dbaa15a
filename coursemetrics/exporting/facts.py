"""Fact tables for the five activity kinds, built from a resolved selection and the API responses.

Each builder returns its kind's columns plus ``position``, the sort key for rows within a file.
Raw user ids are never included in the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.config import Site
from coursemetrics.exporting.selection import get_selected_activities
from coursemetrics.functions import measures
from coursemetrics.model import (
    ACTIVITY_KEY,
    ASSIGNMENT,
    DATABASE,
    FORUM,
    H5P,
    QUIZ,
    Kind,
)
from coursemetrics.operators.joins import lookup_join, with_shuffle_hint
from coursemetrics.operators.ranking import last_per_key
from coursemetrics.sources import entities
from coursemetrics.sources.entities import INSTANCE


def quiz_attempts(selection: DataFrame, answers: DataFrame, site: Site) -> DataFrame:
    """Return all attempts by enrolled users at the selected quizzes, regardless of state."""
    quizzes = get_selected_activities(selection, QUIZ).join(
        with_shuffle_hint(entities.scan_quizzes(answers)), INSTANCE, "left"
    )
    roster = with_shuffle_hint(entities.scan_enrolments(answers))
    enrolled_attempts = lookup_join(
        entities.scan_quiz_attempts(answers), roster, ["course_id", "userid"]
    )
    attempts = lookup_join(
        enrolled_attempts,
        with_shuffle_hint(quizzes.filter("instance IS NOT NULL")),
        INSTANCE,
    ).withColumns(_timing_columns(site))
    return _project_fact_columns(
        attempts,
        QUIZ,
        site,
        quiz_name=F.coalesce(measures.null_if_empty("name"), "module_name"),
        duration_minutes=measures.seconds_to_minutes(F.col("duration_seconds")),
        score_pct=measures.score_pct("raw_score", "raw_max"),
        scaled_grade=measures.scaled_grade("raw_score", "raw_max", "scaled_max"),
        position=F.struct("roster_position", "position"),
    )


def assignment_submissions(
    selection: DataFrame, answers: DataFrame, site: Site
) -> DataFrame:
    """Return all submissions to the selected assignments with their dates and grades, regardless of status."""
    assignments = get_selected_activities(selection, ASSIGNMENT).join(
        with_shuffle_hint(entities.scan_assignments(answers)), INSTANCE, "left"
    )
    time_to_submit = measures.duration_seconds(
        "allowsubmissionsfromdate", "submitted_unix", zero_is_missing=True
    )
    submissions = (
        join_submission_grades(answers)
        .join(with_shuffle_hint(assignments), INSTANCE)
        .withColumn("time_to_submit_seconds", time_to_submit)
    )
    return _project_fact_columns(
        submissions,
        ASSIGNMENT,
        site,
        assign_name=F.col("module_name"),
        submitted_at=site.local_text(F.col("submitted_unix")),
        time_to_submit_hours=measures.seconds_to_hours(F.col("time_to_submit_seconds")),
    )


def join_submission_grades(answers: DataFrame) -> DataFrame:
    """Left join submissions to each user's current grade. User id 0 marks a group submission and has no grade."""
    grades = (
        entities.scan_grades(answers)
        .filter("userid != 0")
        .select(*INSTANCE, "userid", "grade")
    )
    return entities.scan_submissions(answers).join(
        with_shuffle_hint(grades), [*INSTANCE, "userid"], "left"
    )


def h5p_attempts(selection: DataFrame, answers: DataFrame, site: Site) -> DataFrame:
    """Return all attempts at the selected H5P activities, each with the score of its last result."""
    activities = _deduplicate_instances(selection, H5P).join(
        with_shuffle_hint(entities.scan_h5p_activities(answers)), INSTANCE
    )
    # The join is null-safe, so an attempt with a null id matches a result with a null attempt id.
    attempt_key = [*INSTANCE, "attemptid"]
    results = last_per_key(
        entities.scan_h5p_results(answers), attempt_key, ["position"]
    ).drop("position")
    scored_attempts = lookup_join(
        entities.scan_h5p_attempts(answers),
        with_shuffle_hint(results),
        attempt_key,
        "left",
    )
    attempts = scored_attempts.join(
        with_shuffle_hint(activities), INSTANCE
    ).withColumns(_timing_columns(site))
    return _project_fact_columns(
        attempts,
        H5P,
        site,
        h5p_name=F.col("name"),
        score_pct=measures.score_pct("score", "maxscore"),
    )


def forum_posts(selection: DataFrame, answers: DataFrame, site: Site) -> DataFrame:
    """Return all posts in the listed discussions of the selected forums, excluding message bodies."""
    # Map each forum to its most recently added module, even if only a different module is selected.
    forum_modules = (
        entities.scan_modules(answers)
        .filter(F.col("modname") == FORUM.name)
        .groupBy(*INSTANCE)
        .agg(F.max_by("cmid", "first_listing").alias("cmid"))
    )
    discussions = (
        forum_modules.join(
            with_shuffle_hint(get_selected_activities(selection, FORUM)),
            ACTIVITY_KEY,
            "left_semi",
        )
        .join(with_shuffle_hint(entities.scan_forums(answers)), INSTANCE)
        .join(with_shuffle_hint(entities.scan_discussions(answers)), INSTANCE)
    )
    posts = entities.scan_posts(answers).join(
        with_shuffle_hint(discussions), ["course_id", "discussionid"]
    )
    return _project_fact_columns(
        posts,
        FORUM,
        site,
        forum_name=F.col("name"),
        created_at=site.local_text(F.col("created_unix")),
        position=F.struct("discussion_position", "position"),
    )


def database_entries(selection: DataFrame, answers: DataFrame, site: Site) -> DataFrame:
    """Return all entries, approved or not, in the selected database activities, excluding their content."""
    databases = _deduplicate_instances(selection, DATABASE).join(
        with_shuffle_hint(entities.scan_databases(answers)), INSTANCE
    )
    entries = entities.scan_entries(answers).join(
        with_shuffle_hint(databases), INSTANCE
    )
    return _project_fact_columns(
        entries,
        DATABASE,
        site,
        database_name=F.col("name"),
        created_at=site.local_text(F.col("created_unix")),
    )


FACT_BUILDERS = {
    QUIZ: quiz_attempts,
    ASSIGNMENT: assignment_submissions,
    H5P: h5p_attempts,
    FORUM: forum_posts,
    DATABASE: database_entries,
}


def _deduplicate_instances(selection: DataFrame, kind: Kind) -> DataFrame:
    """Return one cmid per selected instance, keeping the one listed last in the settings."""
    activities = get_selected_activities(selection, kind).filter("instance != 0")
    return activities.groupBy(*INSTANCE).agg(
        F.max_by("cmid", "list_position").alias("cmid")
    )


def _timing_columns(site: Site) -> dict[str, Column]:
    return {
        "timestart": site.local_text(F.col("started_unix")),
        "timefinish": site.local_text(F.col("finished_unix")),
        "duration_seconds": measures.duration_seconds("started_unix", "finished_unix"),
    }


def _project_fact_columns(
    df: DataFrame, kind: Kind, site: Site, **derived_columns: Column
) -> DataFrame:
    derived_columns |= {
        kind.instance_column: F.col("instance"),
        "anon_user": site.code("userid"),
    }
    return df.withColumns(derived_columns).select(*kind.columns, "position")
