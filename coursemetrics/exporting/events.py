"""Per-course events for the export log. Users are identified only by pseudonym."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.config import Site
from coursemetrics.exporting.selection import get_rejected_selection
from coursemetrics.model import Kind
from coursemetrics.operators.joins import with_shuffle_hint, union_all

NO_ANSWER = "no_answer"


def build_started_events(courses: DataFrame) -> DataFrame:
    return courses.selectExpr("course_id", "'started' AS event")


def build_discovery_events(
    statuses: DataFrame,
    selection: DataFrame,
    unanswered_requests: DataFrame,
    kinds: Sequence[Kind],
    site: Site,
) -> DataFrame:
    """Build events for completed courses (module counts, skipped kinds and cmids) and all unanswered requests."""
    completed_courses = statuses.filter("status = 'done'")
    course_kinds = completed_courses.select(
        "course_id", F.explode(F.lit([kind.name for kind in kinds])).alias("kind")
    )
    request_detail = F.concat_ws(
        " ",
        "wsfunction",
        F.concat(F.lit("for id "), "item_id"),
        F.concat(F.lit("and user "), site.code("user_id")),
    )
    events_by_type = {
        "modules_found": completed_courses.selectExpr("course_id", "modules AS n"),
        "kind_skipped": course_kinds.join(
            with_shuffle_hint(selection), ["course_id", "kind"], "left_anti"
        ),
        "cmid_skipped": get_rejected_selection(selection).join(
            completed_courses, "course_id", "left_semi"
        ),
        NO_ANSWER: unanswered_requests.select(
            "course_id", request_detail.alias("detail")
        ),
    }
    return union_all(
        df.withColumnRenamed("verdict", "detail").withColumn("event", F.lit(event))
        for event, df in events_by_type.items()
    ).select("course_id", "event", "kind", "cmid", "n", "detail")


def build_saved_events(manifest: DataFrame) -> DataFrame:
    return manifest.filter("kind IS NOT NULL").selectExpr(
        "course_id", "'saved' AS event", "kind", "cmid", "n_rows AS n"
    )


def build_final_status_events(statuses: DataFrame) -> DataFrame:
    return statuses.selectExpr(
        "course_id", "if(status = 'done', 'completed', status) AS event"
    )


def build_course_timelines(event_log: DataFrame) -> DataFrame:
    """Number each course's events from 1 in log order, excluding per-request events as there may be millions."""
    course_window = Window.partitionBy("course_id").orderBy("place")
    events = event_log.filter(f"course_id IS NOT NULL AND event != '{NO_ANSWER}'")
    return events.select(
        "course_id",
        "event",
        "kind",
        "cmid",
        "n",
        F.row_number().over(course_window).alias("entry_no"),
    )
