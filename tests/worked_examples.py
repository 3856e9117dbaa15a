"""Synthetic input rows covering each report's boundary conditions, with manually calculated expected results."""

from datetime import date, timedelta

from coursemetrics.model import ASSIGNMENT, DATABASE, FORUM, H5P, QUIZ, Kind
from coursemetrics.sources import endpoints
from tests.building import START, code, make_response

DAY = 86400
MONDAY = 4 * DAY
LATER = START + timedelta(days=1)


def rows(kind: Kind, columns: str, *values: tuple) -> dict[str, list[dict]]:
    """Build the rows of an activity table, defaulting to activity 1 in course 1."""
    defaults = {"course_id": 1, "cmid": 1, "loaded_at": START}
    return {kind.table: [defaults | dict(zip(columns.split(), row)) for row in values]}


def replies(*responses: dict) -> dict[str, list[dict]]:
    """Build the raw responses table, plus the settings and modules of a course with quiz 11 and assignment 12."""
    modules = [
        {"id": 11, "modname": "quiz", "instance": 1},
        {"id": 12, "modname": "assign", "instance": 1},
    ]
    return {
        "course_settings": [{"course_id": 1, "quiz_cmids": "11", "assign_cmids": "12"}],
        "ws_responses": [
            make_response(endpoints.MODULES, [{"modules": modules}]),
            *responses,
        ],
    }


def files(*exports: tuple[str, str]) -> dict[str, list[dict]]:
    defaults = {"course_id": 1, "written_at": START}
    file_rows = [
        defaults | {"file_id": n, "file_name": name, "content": text}
        for n, (name, text) in enumerate(exports, 1)
    ]
    return {"export_files": file_rows + file_rows[:1]}


def make_roster_response(*user_ids, **options) -> dict:
    return make_response(
        endpoints.ROSTER, [{"id": user_id} for user_id in user_ids], **options
    )


def make_attempts_response(user_id: int, *records: dict, **options) -> dict:
    return make_response(
        endpoints.QUIZ_ATTEMPTS,
        {"attempts": records},
        params=f"quizid=1&userid={user_id}",
        **options,
    )


def make_submissions_response(*records: tuple, **options) -> dict:
    submissions = [{"userid": user_id, "status": status} for user_id, status in records]
    return make_response(
        endpoints.SUBMISSIONS,
        {"assignments": [{"submissions": submissions}]},
        1,
        "assignmentids[0]=1",
        **options,
    )


def make_grades_response(*records: tuple, **options) -> dict:
    grades = [{"userid": user_id, "grade": grade} for user_id, grade in records]
    return make_response(
        endpoints.GRADES,
        {"assignments": [{"assignmentid": 1, "grades": grades}]},
        **options,
    )


def minute(offset: int):
    return START + timedelta(minutes=offset)


_OPEN = {"id": 5, "state": "inprogress"}
_DONE = {"id": 5, "state": "finished", "timefinish": 9, "sumgrades": 2}

# The first pair of user IDs whose pseudonyms collide on their first four digits.
_PREFIX_COLLISION_IDS = next(
    (a, b) for b in range(2000) for a in range(b) if code(a)[:6] == code(b)[:6]
)

# Maps each query name to its input tables and expected output rows.
EXAMPLES = {
    "attempt_history": (
        replies(
            make_attempts_response(7, _OPEN, {"state": "without id"}, minute=0),
            make_attempts_response(7, _DONE, _OPEN, minute=1),
            make_attempts_response(7, minute=2, http_status=500),
            make_attempts_response(7, _DONE, minute=3),
            make_attempts_response(7, minute=4),
            make_attempts_response(7, _DONE, minute=5),
        ),
        [
            (1, 1, code(7), 5, 1, "inprogress", None, None, minute(0), minute(3)),
            (1, 1, code(7), 5, 2, "finished", 9, 2.0, minute(3), minute(4)),
            (1, 1, code(7), 5, 3, "finished", 9, 2.0, minute(5), None),
        ],
    ),
    "unmatched_records": (
        replies(
            make_roster_response(7),
            make_attempts_response(7, _OPEN),
            make_attempts_response(8, _OPEN, _OPEN),
            make_submissions_response((7, "new"), (0, "new")),
            make_grades_response((7, "1"), (0, "1"), (8, "1"), (None, "1")),
            make_response(
                endpoints.H5P_ATTEMPTS, [{"id": 3}, {}], params="h5pactivityid=1"
            ),
            make_response(
                endpoints.H5P_RESULTS,
                {"results": [{"attemptid": 0, "id": 3}, {}, {"id": 4}]},
                1,
                "h5pactivityid=1",
            ),
            make_response(
                endpoints.DISCUSSIONS, [{"discussion": 5, "id": 6}], params="forumid=1"
            ),
            *(
                make_response(endpoints.POSTS, [{"id": 1}], params=f"discussionid={n}")
                for n in (5, 6)
            ),
        ),
        [
            (1, "attempt_off_roster", 2),
            (1, "grade_without_submission", 3),
            (1, "result_without_attempt", 1),
            (1, "post_in_unlisted_discussion", 1),
        ],
    ),
    "missing_submissions": (
        replies(
            make_roster_response(1, 2, 3, 3, None),
            make_submissions_response(
                (1, "submitted"),
                (1, "reopened"),
                (2, "Submitted"),
                (2, "draft"),
                (9, "new"),
            ),
            make_response(
                endpoints.ASSIGNMENTS,
                {
                    "courses": [
                        {"assignments": [{"id": 1, "duedate": n} for n in (5, 0)]}
                    ]
                },
            ),
        ),
        [(1, 12, code(2), 2, "draft", 0), (1, 12, code(3), 0, None, 0)],
    ),
    "quiz_participation": (
        replies(
            make_roster_response(1, 2, 3, 4, 4),
            *(
                make_attempts_response(1, _OPEN, _DONE),
                make_attempts_response(2, _OPEN),
                make_attempts_response(3),
                make_attempts_response(9, _DONE),
            ),
            make_attempts_response(4, _DONE, http_status=400),
        ),
        [(1, 11, 4, 2, 1, 1, 1, 200 / 3)],
    ),
    "service_health": (
        {
            "ws_responses": [
                *[make_roster_response(body='"é"')] * 2,
                make_roster_response(course_id=2, try_no=2, body="{", minute=1439),
                make_roster_response(
                    course_id=2, try_no=3, http_status=None, body=None, minute=1439
                ),
                make_roster_response(try_no=3, minute=1440),
            ]
        },
        [
            (endpoints.ROSTER.function, date(2025, 1, 1), 3, 2, 2, 1, 2, 5, 200 / 3),
            (endpoints.ROSTER.function, date(2025, 1, 2), 1, 0, 1, 0, 1, 2, 0.0),
        ],
    ),
    "pseudonym_collisions": (
        replies(
            make_roster_response(*_PREFIX_COLLISION_IDS, None),
            make_roster_response(_PREFIX_COLLISION_IDS[0], 5000, course_id=2),
        ),
        [(4, 3, 2, 2, 2), *((digits, 3, 3, 0, 1) for digits in (6, 8, 10, 12, 16))],
    ),
    "course_roster": (
        replies(
            make_roster_response(9),
            make_roster_response(7, "7", 0, None, minute=1),
            make_roster_response(7, course_id=2),
            make_roster_response(course_id=3, body=""),
        ),
        [(1, code(7), 2, 2), (1, code(0), 1, 1), (2, code(7), 1, 2)],
    ),
    "stream_graded_submissions": (
        replies(
            make_grades_response(
                (1, "10"), (1, "0"), (2, "-1"), (3, "90"), (0, "50"), minute=2
            ),
            make_submissions_response(
                (1, "new"), (2, "new"), (3, "new"), (3, "draft"), (0, "new"), minute=1
            ),
            make_grades_response((2, "100")),
        ),
        [(1, 1, 5, 3, 60.0)],
    ),
    "validate_export_files": (
        files(
            (
                "data_5.csv",
                "course_id,cmid,databaseid,entryid,zeta,extra\n1,5.0,x,7.5,,\n\n1,6\n",
            ),
            ("data_5.csv", ",".join(DATABASE.columns)),
            ("Data_5.csv", ""),
        ),
        [
            (
                *(1, 1, "data_5.csv", "superseded", "data", 5, 2),
                *(
                    "anon_user,approved,created_at,created_unix,database_name",
                    "extra,zeta",
                    1,
                    2,
                    1,
                ),
            ),
            (2, 1, "data_5.csv", "current", "data", 5, 0, "", "", 0, 0, 0),
            (3, 1, "Data_5.csv", "ignored", *[None] * 8),
        ],
    ),
    "export_changes": (
        files(
            (
                "quiz_1.csv",
                "attemptid,state,score_pct\n1,,10\n1,,50.0\n2,finished,\n4,new,1\n,lost,1\n",
            )
        )
        | rows(
            QUIZ,
            "cmid attemptid state score_pct loaded_at",
            *(
                (1, 1, None, 90.0, START),
                (1, 1, None, 50.0, LATER),
                (1, 2, "inprogress", None, START),
            ),
            *((1, 3, "gone", 0.0, START), (2, 9, "elsewhere", 0.0, START)),
        ),
        [
            (1, 1, 2, "changed", "inprogress", "finished", None, None),
            (1, 1, 3, "removed", "gone", None, 0.0, None),
            (1, 1, 4, "added", None, "new", None, 1.0),
        ],
    ),
    "store_quality": (
        rows(
            DATABASE,
            "entryid anon_user created_unix loaded_at",
            *(
                (1, "a", int(START.timestamp()) - 2 * DAY, loaded_at)
                for loaded_at in (START, LATER)
            ),
            *(
                (2, "a", 0, START),
                (2, None, 0, START),
                (None, "b", None, START),
                (None, "c", None, START),
            ),
        ),
        [("data", 1, 6, 1, 1, 2, 1, 4, 1)],
    ),
    "synchronised_attempts": (
        rows(
            QUIZ,
            "cmid anon_user score_pct started_unix finished_unix",
            *((cmid, "a", 50.0, 100, 500) for cmid in (1, 1, 2, 3)),
            *(
                (1, "b", 50.0, 160, 440),
                (2, "b", 50.0, 40, 560),
                (3, "b", 51.0, 100, 500),
            ),
            *(
                (1, "c", 50.0, 39, 500),
                (2, "c", 50.0, 100, 439),
                (3, "c", 50.0, 100, 500),
                (3, "c", 50.0, 101, 500),
            ),
        ),
        [("a", "b", 2, 3)],
    ),
    "peak_concurrent_attempts": (
        rows(
            QUIZ,
            "anon_user started_unix finished_unix",
            *(
                ("a", 10, 20),
                ("a", 10, 20),
                ("b", 20, 2 * DAY + 5),
                (None, 30, 2 * DAY + 5),
            ),
            *(("c", 2 * DAY + 5, 2 * DAY + 6), ("d", 40, 40), ("e", 0, 50)),
        ),
        [(date(1970, 1, 1), 3, 2, 30), (date(1970, 1, 3), 1, 2, 2 * DAY)],
    ),
    "quiz_limit_breaches": (
        rows(
            QUIZ,
            "anon_user attemptid started_unix finished_unix timeopen timeclose timelimit_seconds attempts_allowed",
            ("exact", 1, 100, 200, 100, 200, 100, 1),
            *[("over", 2, 99, 201, 100, 200, 101, 1)] * 2,
            ("over", 3, 150, 0, 100, 200, 100, 0),
            ("free", 4, 1, 900, 0, 0, 0, 0),
        ),
        [
            (1, 1, "over", breach, 1)
            for breach in ("before_open", "after_close", "over_time", "too_many")
        ],
    ),
    "retake_gains": (
        rows(
            QUIZ,
            "anon_user started_unix score_pct",
            *(
                ("a", 10, 49.0),
                ("a", 20, 10.0),
                ("a", 20, 50.0),
                ("a", 25, None),
                ("a", 60, 50.0),
            ),
            *(("b", 0, 0.0), ("b", 10, 80.0), ("b", 25, 70.0)),
        ),
        [(1, 1, 2, 2, 1, 1, -4.5, 12.5), (1, 1, 3, 1, 0, 0, 0.0, 40.0)],
    ),
    "student_pass_rates": (
        rows(
            QUIZ,
            "cmid anon_user started_unix score_pct",
            *(
                (1, "a", 1, 0.0),
                (1, "a", 1, 50.0),
                (1, "b", 1, 49.9),
                (1, "b", 2, None),
                (1, "b", 3, 60.0),
            ),
            *(
                (1, "c", 0, 90.0),
                (1, "c", 5, 0.0),
                (1, "d", 5, 0.0),
                (1, None, 5, 90.0),
                (2, "a", 1, 0.0),
            ),
        ),
        [(1, 1, 4, 1, 2, 25.0, 50.0, 1.5), (1, 2, 1, 0, 0, 0.0, 0.0, None)],
    ),
    "hardest_quizzes": (
        rows(
            QUIZ,
            "cmid score_pct",
            *(
                (cmid, 50.0 if n < pass_count else 49.0)
                for cmid, pass_count, scored_count in [
                    (1, 0, 4),
                    (2, 1, 5),
                    (3, 2, 10),
                    (4, 1, 5),
                    (5, 6, 6),
                ]
                for n in range(scored_count)
            ),
            (1, None),
        ),
        [
            (1, rank, cmid, scored_count, 20.0, 100 / 3)
            for rank, cmid, scored_count in [(1, 3, 10), (2, 2, 5), (3, 4, 5)]
        ],
    ),
    "stream_quiz_pass_rates": (
        rows(
            QUIZ,
            "cmid attemptid score_pct loaded_at",
            *(
                (1, 1, 40.0, LATER),
                (1, 2, None, START),
                (1, 3, 50.0, START),
                (2, 1, 90.0, START),
            ),
            *(
                (1, None, 0.0, START),
                (1, 3, 50.0, START),
                (1, 1, 90.0, START),
                (1, 2, 50.0, START),
            ),
            (2, 1, None, LATER),
        ),
        [(1, 1, 3, 2, 1, 66.7, "concern"), (1, 2, 1, 0, 0, None, None)],
    ),
    "deadline_profile": (
        rows(
            ASSIGNMENT,
            "submitted_unix duedate cutoffdate grade",
            *(
                (DAY - 1, 2 * DAY, 0, "80"),
                (DAY, 2 * DAY, 1, "60"),
                (2 * DAY, 2 * DAY, 0, "-1"),
            ),
            *(
                (2 * DAY + 2, 2 * DAY, 2 * DAY + 1, None),
                (3 * DAY, 2 * DAY, 3 * DAY, "0"),
            ),
            *((3 * DAY + 1, 2 * DAY, 0, "x"), (0, 2 * DAY, 0, "1"), (5, 0, 0, "1")),
        ),
        [
            (1, 1, "early", 1, 100 / 6, -86401.0, 80.0),
            (1, 1, "last_day", 2, 100 / 3, -43200.0, 60.0),
            (1, 1, "after_cutoff", 1, 100 / 6, 2.0, None),
            (1, 1, "day_late", 1, 100 / 6, 86400.0, 0.0),
            (1, 1, "very_late", 1, 100 / 6, 86401.0, None),
        ],
    ),
    "grading_backlog": (
        rows(
            ASSIGNMENT,
            "submissionid status grade submitted_unix",
            *(
                (1, "submitted", None, 1),
                (1, "reopened", "0", 2),
                (2, "submitted", "-1.00000", 30),
                (2, "new", "", 40),
            ),
            *(
                (3, "submitted", "good", 0),
                (4, "Submitted", None, 3),
                (None, "submitted", None, 4),
            ),
        ),
        [(1, 1, 3, 2, 200 / 3, 40)],
    ),
    "course_gradebook": (
        rows(
            QUIZ,
            "anon_user score_pct",
            ("a", 0.1),
            ("a", 0.0),
            ("b", 0.3),
            ("c", 90.0),
            (None, 1.0),
            ("d", None),
        )
        | rows(
            ASSIGNMENT,
            "cmid anon_user grade",
            (2, "a", "0.2"),
            (2, "b", "-1"),
            (3, "a", None),
        ),
        [
            (1, "c", 1, 2, 45.0, 1, 100.0),
            (1, "a", 2, 2, 0.15, 2, 200 / 3),
            (1, "b", 1, 2, 0.15, 2, 200 / 3),
        ],
    ),
    "course_scorecard": (
        rows(QUIZ, "anon_user score_pct", ("a", 50.0), ("b", 49.0), ("b", None))
        | rows(
            ASSIGNMENT,
            "submitted_unix duedate grade",
            (0, 5, "70"),
            (5, 5, "-1"),
            (6, 5, "80"),
            (6, 0, None),
        )
        | rows(FORUM, "anon_user", ("a",), (None,))
        | rows(DATABASE, "course_id", (2,)),
        [
            (1, 3, 2, 9, 50.0, None, 75.0, 200 / 3, 50.0, 2),
            (2, 1, 0, 1, None, None, None, None, None, 0),
        ],
    ),
    "score_rollup": (
        rows(
            QUIZ,
            "course_id cmid anon_user score_pct",
            (1, 1, "a", 0.0),
            (1, 1, None, 50.0),
            (2, 1, "a", 100.0),
        )
        | rows(ASSIGNMENT, "anon_user grade", ("a", "0"), ("b", "-1")),
        [
            ("activity", "quiz", 1, 1, 2, 1, 25.0, 25.0, 50.0),
            ("course", "quiz", 1, None, 2, 1, 25.0, 25.0, 50.0),
            ("activity", "quiz", 2, 1, 1, 1, 100.0, 100.0, 100.0),
            ("course", "quiz", 2, None, 1, 1, 100.0, 100.0, 100.0),
            ("site", "quiz", None, None, 3, 1, 50.0, 50.0, 200 / 3),
            ("activity", "assign", 1, 1, 1, 1, 0.0, 0.0, None),
            ("course", "assign", 1, None, 1, 1, 0.0, 0.0, None),
            ("site", "assign", None, None, 1, 1, 0.0, 0.0, None),
        ],
    ),
    "student_course_profile": (
        rows(
            QUIZ,
            "anon_user started_unix score_pct",
            ("a", DAY - 1, 40.0),
            ("a", DAY, None),
            (None, 5, 0.0),
        )
        | rows(
            ASSIGNMENT,
            "anon_user submitted_unix duedate grade",
            ("a", 7, 7, "-1"),
            ("a", 8, 7, "60"),
        )
        | rows(H5P, "anon_user started_unix score_pct", ("b", 0, 120.0))
        | rows(FORUM, "anon_user created_unix", ("a", 9), ("a", 9)),
        [
            (1, "a", 2, 2, 0, 2, 0, 40.0, None, 60.0, 1, 7, DAY, 2),
            (1, "b", 0, 0, 1, 0, 0, None, 120.0, None, 0, None, None, 0),
        ],
    ),
    "students_needing_support": (
        rows(
            QUIZ,
            "anon_user score_pct",
            ("all", 49.0),
            ("edge", 50.0),
            ("edge", 0.0),
            ("one", 0.0),
        )
        | rows(
            ASSIGNMENT,
            "anon_user submitted_unix duedate grade",
            *(
                ("all", 6, 5, "49.9"),
                ("two", 6, 5, "0"),
                ("edge", 6, 5, "50"),
                ("one", 6, 0, "-1"),
            ),
        ),
        [(1, "all", 0.0, 49.9, 0.0, 3), (1, "two", None, 0.0, 0.0, 2)],
    ),
    "forum_score_link": (
        rows(
            QUIZ,
            "cmid anon_user score_pct",
            *(
                (1, "a", 10.0),
                (1, "a", 80.0),
                (2, "a", 40.0),
                (1, "b", 30.0),
                (1, "c", 20.0),
                (1, "d", 50.0),
            ),
        )
        | rows(
            FORUM,
            "anon_user postid",
            ("a", 1),
            ("a", 2),
            ("b", 3),
            ("b", 3),
            ("c", None),
            ("e", 4),
        ),
        [
            (1, "active", 1, 2.0, 60.0, 60.0),
            (1, "single", 1, 1.0, 30.0, 30.0),
            (1, "silent", 2, 0.0, 35.0, 35.0),
        ],
    ),
    "discussion_response_times": (
        rows(
            FORUM,
            "discussionid anon_user created_unix",
            *(
                (1, "b", 5),
                (1, "a", 5),
                (2, "a", 5),
                (2, "a", 6),
                (2, "b", 5 + DAY),
                (3, "a", 5),
                (3, "b", 6 + DAY),
            ),
            *((4, "a", 5), (4, None, 6), (4, "b", 0), (5, None, 5)),
        ),
        [(1, 1, 4, 1, 2, 86400.0, 86401)],
    ),
    "weekly_retention": (
        rows(
            FORUM,
            "anon_user created_unix",
            ("a", MONDAY),
            ("a", MONDAY + 14 * DAY),
            ("c", MONDAY - 1),
            ("c", 0),
        )
        | rows(
            DATABASE,
            "anon_user created_unix",
            *[("b", MONDAY + 7 * DAY - 1)] * 2,
            (None, MONDAY),
        ),
        [
            (1, date(1969, 12, 29), 0, 1, 1, 100.0),
            (1, date(1970, 1, 5), 0, 2, 2, 100.0),
            (1, date(1970, 1, 5), 2, 1, 2, 50.0),
        ],
    ),
    # Daylight saving time began on Sunday, 30 March 2025, at 01:00 UTC.
    "activity_heatmap": (
        rows(
            FORUM,
            "anon_user created_unix",
            ("a", 1743296399),
            *[("a", 1743296400)] * 2,
            ("a", 1743296401),
            ("b", 0),
        ),
        [("forum", 7, 1, 1, 1, 100 / 3), ("forum", 7, 3, 2, 1, 200 / 3)],
    ),
    "stream_inactivity_alerts": (
        rows(
            QUIZ,
            "anon_user started_unix",
            ("gone", 9),
            ("back", 1),
            ("edge", 10),
            (None, 99 * DAY),
        )
        | rows(
            FORUM,
            "course_id anon_user created_unix",
            (1, "gone", 9),
            (2, "gone", 1),
            (1, "back", 21 * DAY + 10),
        ),
        [(1, "gone", 9, "forum", 21)],
    ),
}
