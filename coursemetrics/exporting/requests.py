"""Determine which API requests an export requires and which still lack a successful response.

The download uses this list to decide what to send, and the export to decide what to skip or reject.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.exporting.selection import (
    filter_configured_courses,
    get_selected_activities,
)
from coursemetrics.model import ASSIGNMENT, DATABASE, FORUM, H5P, KINDS, QUIZ, Kind
from coursemetrics.operators.joins import salted_join, with_shuffle_hint, union_all
from coursemetrics.sources import endpoints
from coursemetrics.sources.endpoints import ENDPOINTS, Endpoint
from coursemetrics.sources.entities import INSTANCE, scan_discussions, scan_enrolments
from coursemetrics.sources.replies import (
    REQUEST_KEY,
    summarise_responses,
    extract_records,
)

# Endpoints whose responses determine which follow-up requests are required.
PLANNING_ENDPOINTS = (
    endpoints.MODULES,
    endpoints.ROSTER,
    endpoints.ASSIGNMENTS,
    endpoints.DISCUSSIONS,
)

_ENDPOINTS_IF_LISTED = {
    QUIZ: (endpoints.QUIZZES, endpoints.ROSTER),
    ASSIGNMENT: (endpoints.ASSIGNMENTS,),
    FORUM: (endpoints.FORUMS,),
}
_ENDPOINTS_IF_RESOLVED = {
    H5P: (endpoints.H5P_ACTIVITIES,),
    DATABASE: (endpoints.DATABASES,),
}
_ENDPOINTS_PER_ACTIVITY = {
    ASSIGNMENT: (endpoints.SUBMISSIONS,),
    H5P: (endpoints.H5P_ATTEMPTS, endpoints.H5P_RESULTS),
    FORUM: (endpoints.DISCUSSIONS,),
    DATABASE: (endpoints.ENTRIES,),
}


def find_unanswered_requests(
    settings: DataFrame,
    selection: DataFrame,
    outcomes: DataFrame,
    kinds: Sequence[Kind] = KINDS,
) -> DataFrame:
    """The needed requests without an answer in ``outcomes`` (see ``answers_and_failures``).

    ``failed_tries`` counts their bad tries. A request is not ``sendable`` if its module has no
    proper instance to ask for.
    """
    required_requests = union_all(
        _iter_required_requests(
            settings, selection, outcomes.filter("reason IS NULL"), kinds
        )
    )
    attempts = outcomes.selectExpr(*REQUEST_KEY, "reason IS NULL AS good")
    # A module with a null instance stays unanswered even if a request with a null item id succeeded.
    missing_instance_condition = "NOT sendable AND item_id IS NULL"
    return (
        union_all([required_requests, attempts])
        .groupBy(*REQUEST_KEY)
        .agg(
            F.expr("bool_or(sendable) AS sendable"),
            F.expr("count_if(good) AS good_tries"),
            F.expr("count_if(NOT good) AS failed_tries"),
        )
        .filter("sendable IS NOT NULL")
        .filter(f"good_tries = 0 OR {missing_instance_condition}")
        .drop("good_tries")
    )


def build_request_table(
    unanswered_requests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the sendable requests with their ``id_params`` and full ``params`` query strings."""
    # One request fetches all grades for a course. The collected id list is bounded by the size of one response.
    assignment_ids = (
        extract_records(outcomes, endpoints.ASSIGNMENTS)
        .groupBy("course_id")
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .selectExpr(
            "course_id",
            f"'{endpoints.GRADES.function}' AS wsfunction",
            "transform(ids, (id, n) -> format_string('assignmentids[%s]=%s', n, id)) AS id_list",
        )
    )
    item_param = _format_parameter("item_parameter", "item_id")
    user_param = _format_parameter("user_parameter", "user_id")
    course_param = _format_parameter("course_parameter", "course_id")
    fixed_params = _lookup_endpoint_attribute("fixed_parameters")
    return (
        unanswered_requests.filter("sendable")
        .join(assignment_ids, ["course_id", "wsfunction"], "left")
        .select(
            "course_id",
            "wsfunction",
            F.concat_ws("&", item_param, user_param).alias("id_params"),
            "failed_tries",
            F.concat_ws(
                "&", course_param, item_param, user_param, fixed_params, "id_list"
            ).alias("params"),
        )
    )


def _iter_required_requests(
    settings: DataFrame,
    selection: DataFrame,
    responses: DataFrame,
    kinds: Sequence[Kind],
) -> Iterator[DataFrame]:
    """Yield the required requests that can be derived from the responses so far. May include duplicates."""

    def build_requests(df: DataFrame, endpoint: Endpoint, *id_exprs: str) -> DataFrame:
        return df.selectExpr(
            "course_id",
            f"'{endpoint.function}' AS wsfunction",
            "true AS sendable",
            *id_exprs,
        )

    valid_selection = selection.filter("verdict = 'ok'")
    yield build_requests(filter_configured_courses(settings), endpoints.MODULES)
    yield selection.selectExpr(
        "course_id", _explode_wsfunctions(_ENDPOINTS_IF_LISTED), "true AS sendable"
    )
    yield valid_selection.selectExpr(
        "course_id", _explode_wsfunctions(_ENDPOINTS_IF_RESOLVED), "true AS sendable"
    )
    yield valid_selection.selectExpr(
        "course_id",
        _explode_wsfunctions(_ENDPOINTS_PER_ACTIVITY),
        "zeroifnull(instance) != 0 AS sendable",
        "instance AS item_id",
    )
    if QUIZ in kinds:
        quizzes = (
            get_selected_activities(selection, QUIZ)
            .filter("instance != 0")
            .select(*INSTANCE)
        )
        quiz_users = salted_join(
            quizzes,
            with_shuffle_hint(scan_enrolments(responses)),
            ["course_id"],
            spread_by="userid",
        )
        yield build_requests(
            quiz_users,
            endpoints.QUIZ_ATTEMPTS,
            "instance AS item_id",
            "userid AS user_id",
        )
    if ASSIGNMENT in kinds:
        listed_assignments = selection.filter(F.col("kind") == ASSIGNMENT.name)
        courses_with_assignments = summarise_responses(
            responses, endpoints.ASSIGNMENTS
        ).filter("has_records")
        yield build_requests(
            courses_with_assignments.join(listed_assignments, "course_id", "left_semi"),
            endpoints.GRADES,
        )
    if FORUM in kinds:
        forums = with_shuffle_hint(
            get_selected_activities(selection, FORUM).filter("instance != 0")
        )
        discussions = (
            scan_discussions(responses)
            .filter("discussionid IS NOT NULL")
            .join(forums, INSTANCE, "left_semi")
        )
        yield build_requests(discussions, endpoints.POSTS, "discussionid AS item_id")


def _explode_wsfunctions(endpoints_by_kind: dict[Kind, tuple[Endpoint, ...]]) -> str:
    when_clauses = " ".join(
        f"WHEN '{kind.name}' THEN array({', '.join(repr(endpoint.function) for endpoint in kind_endpoints)})"
        for kind, kind_endpoints in endpoints_by_kind.items()
    )
    return f"explode(CASE kind {when_clauses} END) AS wsfunction"


def _lookup_endpoint_attribute(attribute: str) -> Column:
    """Look up an endpoint attribute by the row's ``wsfunction``."""
    values_by_function = {
        endpoint.function: getattr(endpoint, attribute) for endpoint in ENDPOINTS
    }
    when_clauses = " ".join(
        f"WHEN '{function}' THEN '{value}'"
        for function, value in values_by_function.items()
        if value
    )
    return F.expr(f"CASE wsfunction {when_clauses} END")


def _format_parameter(attribute: str, value_column: str) -> Column:
    return F.concat(_lookup_endpoint_attribute(attribute), F.lit("="), value_column)
