"""Web service endpoints called by an export, and their response schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from coursemetrics.functions.json_fields import (
    FieldType,
    flag,
    integer,
    nested_id,
    number,
    text,
)


@dataclass(frozen=True, eq=False)
class Endpoint:
    """Request parameters and response schema of a web service function.

    ``path`` locates the records through one or two nested lists. An empty first segment means the
    response is a top-level list, and ``or_bare_list`` means it may be. ``item_parameter`` identifies the
    requested activity or discussion; functions without one are called once per course.
    """

    name: str
    function: str
    path: tuple[str, ...]
    fields: Mapping[str, FieldType]
    or_bare_list: bool = False
    parent_id: str | None = None
    user_fields: tuple[str, ...] = ()
    course_parameter: str | None = None
    item_parameter: str | None = None
    user_parameter: str | None = None
    fixed_parameters: str | None = None


MODULES = Endpoint(
    name="modules",
    function="core_course_get_contents",
    course_parameter="courseid",
    path=("", "modules"),
    fields={"id": integer, "modname": text, "instance": integer, "name": text},
)
ROSTER = Endpoint(
    name="roster",
    function="core_enrol_get_enrolled_users",
    course_parameter="courseid",
    path=("",),
    fields={"id": integer},
    user_fields=("id",),
)
QUIZZES = Endpoint(
    name="quizzes",
    function="mod_quiz_get_quizzes_by_courses",
    course_parameter="courseids[0]",
    path=("quizzes",),
    or_bare_list=True,
    fields={
        "id": integer,
        "name": text,
        "sumgrades": number,
        "grade": number,
        "timeopen": integer,
        "timeclose": integer,
        "timelimit": integer,
        "attempts": integer,
    },
)
QUIZ_ATTEMPTS = Endpoint(
    name="quiz_attempts",
    function="mod_quiz_get_user_attempts",
    item_parameter="quizid",
    user_parameter="userid",
    fixed_parameters="status=all",
    path=("attempts",),
    or_bare_list=True,
    fields={
        "id": integer,
        "attempt": integer,
        "state": text,
        "timestart": integer,
        "timefinish": integer,
        "sumgrades": number,
    },
)
ASSIGNMENTS = Endpoint(
    name="assignments",
    function="mod_assign_get_assignments",
    course_parameter="courseids[0]",
    path=("courses", "assignments"),
    fields={
        "id": integer,
        "name": text,
        "allowsubmissionsfromdate": integer,
        "duedate": integer,
        "cutoffdate": integer,
    },
)
GRADES = Endpoint(
    name="grades",
    function="mod_assign_get_grades",
    path=("assignments", "grades"),
    parent_id="assignmentid",
    fields={"userid": integer, "grade": text},
    user_fields=("userid",),
)
SUBMISSIONS = Endpoint(
    name="submissions",
    function="mod_assign_get_submissions",
    item_parameter="assignmentids[0]",
    path=("assignments", "submissions"),
    fields={
        "id": integer,
        "userid": integer,
        "status": text,
        "timemodified": integer,
        "timecreated": integer,
    },
    user_fields=("userid",),
)
H5P_ACTIVITIES = Endpoint(
    name="h5p_activities",
    function="mod_h5pactivity_get_h5pactivities_by_courses",
    course_parameter="courseids[0]",
    path=("h5pactivities",),
    or_bare_list=True,
    fields={"id": integer, "name": text},
)
H5P_ATTEMPTS = Endpoint(
    name="h5p_attempts",
    function="mod_h5pactivity_get_user_attempts",
    item_parameter="h5pactivityid",
    path=("attempts",),
    or_bare_list=True,
    fields={
        "id": integer,
        "userid": integer,
        "timecreated": integer,
        "timestarted": integer,
        "timemodified": integer,
        "timefinished": integer,
    },
    user_fields=("userid",),
)
H5P_RESULTS = Endpoint(
    name="h5p_results",
    function="mod_h5pactivity_get_results",
    item_parameter="h5pactivityid",
    path=("results",),
    fields={"attemptid": integer, "id": integer, "score": number, "maxscore": number},
)
FORUMS = Endpoint(
    name="forums",
    function="mod_forum_get_forums_by_courses",
    course_parameter="courseids[0]",
    path=("",),
    fields={"id": integer, "name": text},
)
DISCUSSIONS = Endpoint(
    name="discussions",
    function="mod_forum_get_forum_discussions",
    item_parameter="forumid",
    path=("discussions",),
    or_bare_list=True,
    fields={"discussion": integer, "id": integer},
)
POSTS = Endpoint(
    name="posts",
    function="mod_forum_get_discussion_posts",
    item_parameter="discussionid",
    path=("posts",),
    or_bare_list=True,
    fields={
        "id": integer,
        "parent": integer,
        "userid": integer,
        "author": nested_id,
        "timecreated": integer,
        "subject": text,
    },
    user_fields=("userid", "author"),
)
DATABASES = Endpoint(
    name="databases",
    function="mod_data_get_databases_by_courses",
    course_parameter="courseids[0]",
    path=("databases",),
    or_bare_list=True,
    fields={"id": integer, "name": text},
)
ENTRIES = Endpoint(
    name="entries",
    function="mod_data_get_entries",
    item_parameter="databaseid",
    path=("entries",),
    fields={"id": integer, "userid": integer, "timecreated": integer, "approved": flag},
    user_fields=("userid",),
)

# Endpoints required by each activity kind, in addition to MODULES.
ENDPOINTS_BY_KIND = {
    "quiz": (ROSTER, QUIZZES, QUIZ_ATTEMPTS),
    "assign": (ASSIGNMENTS, GRADES, SUBMISSIONS),
    "h5pactivity": (H5P_ACTIVITIES, H5P_ATTEMPTS, H5P_RESULTS),
    "forum": (FORUMS, DISCUSSIONS, POSTS),
    "data": (DATABASES, ENTRIES),
}
ENDPOINTS = (
    MODULES,
    *(endpoint for group in ENDPOINTS_BY_KIND.values() for endpoint in group),
)
