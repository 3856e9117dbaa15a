"""Settings and API responses for a synthetic site with one activity of each kind per course."""

import json

from coursemetrics.sources import endpoints
from coursemetrics.sources.bodies import LONG_BODY_BYTES
from tests.building import make_response

ANNA, BEN, LEFT = 770001, 770002, 770003


def settings(course_id: int, **lists: str) -> dict:
    defaults = {
        "quiz_cmids": "11",
        "assign_cmids": "12",
        "h5p_cmids": "13",
        "forum_cmids": "14",
        "data_cmids": "15",
    }
    return {"course_id": course_id} | defaults | lists


def replies(course_id: int) -> list[dict]:
    kinds = ["quiz", "assign", "h5pactivity", "forum", "data"]
    modules = [
        {"id": cmid, "modname": kind, "instance": 1, "name": f"Module {cmid}"}
        for cmid, kind in enumerate(kinds, 11)
    ]
    attempt = {
        "id": 1,
        "attempt": 1,
        "state": "finished",
        "timestart": 1760083239,
        "timefinish": 1760083393,
        "sumgrades": 5.75,
    }
    assignment = {
        "id": 1,
        "allowsubmissionsfromdate": 1755036000,
        "duedate": 1755640800,
        "cutoffdate": 0,
    }
    submission = {"id": 1, "userid": ANNA, "status": "new", "timemodified": 1758005189}
    posts = [
        {
            "id": 1,
            "parent": 0,
            "userid": ANNA,
            "timecreated": 100,
            "subject": "Hello, all",
            "message": "private words",
        },
        {
            "id": 2,
            "parent": 1,
            "author": {"id": BEN},
            "timecreated": 200,
            "subject": "Re",
        },
        {"id": 3, "parent": 2, "userid": ANNA, "timecreated": 300, "subject": "Re"},
    ]
    course_param = f"courseid={course_id}"
    courses_param = f"courseids[0]={course_id}"
    response_specs = [
        (endpoints.MODULES, course_param, [{"modules": modules}]),
        (
            endpoints.ROSTER,
            course_param,
            [
                {"id": BEN, "fullname": "Ben Example"},
                {"id": ANNA, "fullname": "Anna Example"},
            ],
        ),
        (
            endpoints.QUIZZES,
            courses_param,
            {"quizzes": [{"id": 1, "name": "First quiz", "sumgrades": 9, "grade": 9}]},
        ),
        (
            endpoints.QUIZ_ATTEMPTS,
            f"quizid=1&userid={ANNA}&status=all",
            {"attempts": [attempt]},
        ),
        (
            endpoints.QUIZ_ATTEMPTS,
            f"quizid=1&userid={BEN}&status=all",
            [attempt | {"id": 2, "sumgrades": 2.25}],
        ),
        (
            endpoints.QUIZ_ATTEMPTS,
            f"quizid=1&userid={LEFT}&status=all",
            [attempt | {"id": 3}],
        ),
        (
            endpoints.ASSIGNMENTS,
            courses_param,
            {"courses": [{"assignments": [assignment, {"id": 2}]}]},
        ),
        (
            endpoints.GRADES,
            "assignmentids[0]=1&assignmentids[1]=2",
            {
                "assignments": [
                    {
                        "assignmentid": 1,
                        "grades": [{"userid": ANNA, "grade": "-1.00000"}],
                    }
                ]
            },
        ),
        (
            endpoints.SUBMISSIONS,
            "assignmentids[0]=1",
            {"assignments": [{"submissions": [submission]}]},
        ),
        (
            endpoints.H5P_ACTIVITIES,
            courses_param,
            {"h5pactivities": [{"id": 1, "name": "Drill"}]},
        ),
        (
            endpoints.H5P_ATTEMPTS,
            "h5pactivityid=1",
            {"attempts": [{"id": 4, "userid": BEN, "timecreated": 100}]},
        ),
        (
            endpoints.H5P_RESULTS,
            "h5pactivityid=1",
            {"results": [{"attemptid": 4, "score": 2, "maxscore": 3}]},
        ),
        (endpoints.FORUMS, courses_param, [{"id": 1, "name": "Board"}]),
        (
            endpoints.DISCUSSIONS,
            "forumid=1",
            {"discussions": [{"id": 1, "discussion": 5}]},
        ),
        (endpoints.POSTS, "discussionid=5", {"posts": posts}),
        (
            endpoints.DATABASES,
            courses_param,
            {"databases": [{"id": 1, "name": "Collection"}]},
        ),
        (
            endpoints.ENTRIES,
            "databaseid=1",
            {
                "entries": [
                    {"id": 1, "userid": BEN, "timecreated": 100, "approved": True}
                ]
            },
        ),
    ]
    return [
        make_response(endpoint, payload, course_id, params)
        for endpoint, params, payload in response_specs
    ]


def make_large_responses(course_id: int) -> list[dict]:
    """Build later responses for the course, both multi-slice and small; the latest valid one must take precedence."""

    def build_response(
        endpoint: endpoints.Endpoint,
        params: str,
        minute: int,
        count: int,
        suffix: str = "",
    ) -> dict:
        record = {"state": "inprogress", "sumgrades": minute, "grade": str(minute)}
        records = [record | {"id": n, "userid": n} for n in range(count)] + [
            {"id": count, "state": "finished"}
        ]
        root_key, *nested_keys = endpoint.path
        payload = {
            root_key: (
                [{nested_keys[0]: records, "assignmentid": 1}]
                if nested_keys
                else records
            )
        }
        body = json.dumps(payload) + " " * LONG_BODY_BYTES * (count > 9) + suffix
        return make_response(endpoint, None, course_id, params, minute, body=body)

    anna_params, ben_params = (f"quizid=1&userid={user_id}" for user_id in (ANNA, BEN))
    return [
        *(
            build_response(endpoints.GRADES, "", *version)
            for version in [(1, 9000), (2, 5000)]
        ),
        *(
            build_response(endpoints.SUBMISSIONS, "assignmentids[0]=1", *version)
            for version in [(2, 9000), (3, 6000)]
        ),
        *(
            build_response(endpoints.QUIZ_ATTEMPTS, ben_params, *version)
            for version in [(2, 5000), (3, 2)]
        ),
        *(
            build_response(endpoints.QUIZ_ATTEMPTS, anna_params, *version)
            for version in [(1, 9000), (2, 5000), (3, 5000, "]")]
        ),
    ]
