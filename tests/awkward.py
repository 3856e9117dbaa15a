"""Small randomly generated tables that cover edge cases and malformed input.

All data is synthetic, including the deliberately corrupted responses and files. IDs, timestamps
and scores are drawn from narrow ranges so that duplicates, ties and key collisions are common.
"""

import csv
import io
import json
import random
from datetime import timedelta

from coursemetrics.functions import json_fields
from coursemetrics.model import ASSIGNMENT, FORUM, KINDS, QUIZ, Kind
from coursemetrics.sources import endpoints
from tests.building import START, code, make_response

COURSES = range(1, 13)
USERS = [0, 1, 1, 1, 2, 3, 4, 5]
TEXTS = [
    "Plain",
    "a,b",
    'say "hi"',
    '""',
    "two\nlines",
    "cr\r\nlf",
    " padded ",
    "back\\slash",
    "NA",
    "null",
    "=1+1",
]
TEXTS += ["Übung 練習 🧪", "<b>&amp;</b>", "", None]
GRADES = [
    "0",
    "12.50000",
    "49.5",
    "50",
    "71.00000",
    " 88 ",
    "1.2e2",
    "+.5",
    "-1.00000",
    "-0.5",
    "NaN",
    "Infinity",
    "1d",
]
GRADES += ["7,5", "80%", "1e999", "5\n", "", None]
SCORES = [
    0.0,
    2.675,
    10.0,
    33.333,
    49.999,
    50.0,
    50.0,
    75.5,
    100.0,
    100.0,
    101.0,
    120.0,
]
# Timestamps around the ambiguous hour when daylight saving time ends in Berlin.
REPLY_TIMES = [0, 1761438600, 1761438609, 1761438627, 1761442200, 1760083239]
EPOCH = int(START.timestamp())


def tables(seed: int) -> dict[str, list[dict]]:
    generator = _RandomDataGenerator(seed)
    return {
        "course_settings": [
            generator.settings(course_id) for course_id in (0, *COURSES, 99)
        ],
        "ws_responses": generator.with_repeats(
            [
                row
                for course_id in (*COURSES, 77)
                for row in generator.replies(course_id)
            ]
        ),
        "export_files": generator.with_repeats(
            [generator.file(file_id) for file_id in range(90)]
        ),
        "erasure_requests": [
            {"request_id": request_id, "userid": user_id, "requested_at": START}
            for request_id, user_id in enumerate([2, 2, 0, None, 404])
        ],
        **{
            kind.table: generator.with_repeats(
                [generator.row(kind) for _ in range(1500 if kind is QUIZ else 600)]
            )
            for kind in KINDS
        },
    }


class _RandomDataGenerator(random.Random):
    def sometimes(self, default, *alternatives, rate: float = 0.12):
        return self.choice(alternatives) if self.random() < rate else default

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 10)
        self.shuffle(rows)
        return rows

    def settings(self, course_id: int) -> dict:
        def generate_selection(kind_index: int) -> str | None:
            cmids = [
                f"{self.choice(['', ' ', chr(9), '00'])}{10 * kind_index + self.randint(1, 4)} "
                for _ in range(4)
            ]
            edge_cases = self.sample(
                ["", "x", "-11", "12.0", "1 1", "9" * 20, "١٢", "21", "404"], 2
            )
            return self.sometimes(
                ",".join(self.with_repeats(cmids + edge_cases)), None, " ", "none"
            )

        return {"course_id": course_id} | {
            kind.selection_column: generate_selection(i)
            for i, kind in enumerate(KINDS, 1)
        }

    def replies(self, course_id: int):
        for endpoint in endpoints.ENDPOINTS:
            item_ids = [0, 1, 2, 3, "x"] if endpoint.item_parameter else [None]
            user_ids = [0, 1, 2, 3, ""] if endpoint.user_parameter else [None]
            for item_id in item_ids:
                for user_id in user_ids:
                    for _ in range(
                        self.choice([2, 3] if user_id is None else [0, 1, 2, 5])
                    ):
                        params = {
                            endpoint.item_parameter: item_id,
                            endpoint.user_parameter: user_id,
                            "page": self.randint(0, 1),
                        }
                        pairs = [
                            f"{name}={value}" for name, value in params.items() if name
                        ]
                        yield self.one_try(
                            endpoint,
                            course_id,
                            "&".join(self.sample(pairs, len(pairs))),
                        )
        yield make_response(
            endpoints.ROSTER,
            [{"id": 1}],
            course_id,
            "userid=3",
            wsfunction="core_unknown",
            http_status=self.choice([200, 500]),
        )

    def one_try(
        self, endpoint: endpoints.Endpoint, course_id: int, params: str
    ) -> dict:
        payload = self.body(endpoint)
        text = json.dumps(payload)
        faults = [
            {"http_status": None, "error": "timed out", "body": None},
            {"http_status": 400},
            {"http_status": 399},
        ]
        faults += [
            {"body": body}
            for body in (
                None,
                "",
                text[:-1],
                text + " x",
                text + "]",
                f"{text},{text}",
                f" {text}\n",
            )
        ]
        faults += [
            {
                "body": json.dumps(
                    {"exception": flag, "message": self.choice(["Refusé", 7])}
                )
            }
            for flag in ("e", "0", 1, [0])
        ]
        fault = self.sometimes({}, *faults, rate=0.15)
        return make_response(
            endpoint,
            payload,
            course_id,
            params,
            700 * self.randint(0, 3),
            try_no=self.randint(1, 3),
            **fault,
        )

    def body(self, endpoint: endpoints.Endpoint):
        def generate_records() -> list:
            count = (
                self.randint(12, 24)
                if endpoint is endpoints.MODULES
                else self.randint(0, 7)
            )
            return [
                self.sometimes(
                    self.record(endpoint), None, 5, "text", [{"id": 1}], {}, rate=0.05
                )
                for _ in range(count)
            ]

        outer_key, *inner_keys = endpoint.path
        items = generate_records()
        if inner_keys:
            parents = [
                {
                    inner_keys[0]: generate_records(),
                    "assignmentid": self.integer(self.randint(1, 3)),
                }
                for _ in range(3)
            ]
            items = [
                self.sometimes(parent, None, {}, {inner_keys[0]: {"id": 1}})
                for parent in parents
            ]
        payload = (
            {outer_key: items, "exception": self.choice([None, False, 0, "", [], {}])}
            if outer_key
            else items
        )
        return self.sometimes(
            payload, items, items, None, {}, {outer_key: 3}, "text", rate=0.1
        )

    def record(self, endpoint: endpoints.Endpoint) -> dict:
        if endpoint is endpoints.MODULES:
            kind_index = self.randint(1, 5)
            return {
                "id": self.integer(
                    self.sometimes(10 * kind_index + self.randint(1, 4), 0)
                ),
                "modname": self.sometimes(
                    KINDS[kind_index - 1].name, "Quiz", "page", None
                ),
                "instance": self.sometimes(self.randint(1, 3), 0, None, "2"),
                "name": self.choice(TEXTS),
            }
        return {
            name: self.field(endpoint, name)
            for name in endpoint.fields
            if self.random() > 0.05
        }

    def field(self, endpoint: endpoints.Endpoint, name: str):
        choices_by_field = {
            "state": ["finished", "finished", "Finished"],
            "status": ["submitted", "Submitted", "new"],
            "grade": GRADES,
        }
        match endpoint.fields[name]:
            case json_fields.text:
                return self.sometimes(
                    self.choice(choices_by_field.get(name, TEXTS)),
                    5,
                    True,
                    ["x"],
                    rate=0.05,
                )
            case json_fields.number:
                return self.sometimes(
                    self.choice([0, 3, 3, 3, 2.675, 1e-7]), "3", True, None, [3]
                )
            case json_fields.flag:
                return self.choice([True, False, None, 1, "true"])
            case json_fields.nested_id:
                return self.sometimes({"id": self.integer(self.choice(USERS))}, None, 4)
        is_timestamp = name.startswith("time") or name.endswith("date")
        return self.integer(
            self.choice(
                REPLY_TIMES[: 2 if name == "timefinish" else 6]
                if is_timestamp
                else USERS[:6]
            )
        )

    def integer(self, value: int):
        return self.sometimes(
            value,
            str(value),
            f"0{value}",
            f" {value}",
            "-1",
            float(value),
            True,
            None,
            "guest",
            10**19,
        )

    def row(self, kind: Kind) -> dict:
        course_id = self.choice([1, 1, 1, 2, 3])
        cmid = self.choice([1, 1, 2, 3, self.randint(4, 40)])
        user_id = self.sometimes(self.choice(USERS), *range(6, 30), rate=0.3)
        day_offsets = [0, 20, 32, 45, 68, 88, 88, 89][
            course_id - 1 : 5 if user_id >= 20 else None
        ]
        event_time = (
            EPOCH
            + self.choice(day_offsets) * 86400
            + self.choice([-60, 0, 1, 60, 61, 1860, 3661])
        )
        finish_time = event_time + self.choice([0, 60, 120, 121, 200_000])
        values = {
            "anon_user": code(user_id),
            "loaded_at": START
            + timedelta(
                seconds=event_time - EPOCH + self.choice([0, 172_800, 172_800.5])
            ),
            kind.title_column: self.choice(TEXTS),
            kind.id_column: self.randint(0, 40),
            kind.time_column: self.sometimes(event_time, 0, -5),
            "finished_unix": self.sometimes(finish_time, 0),
            "duration_minutes": (
                self.sometimes(round((finish_time - event_time) / 60, 3), -28928160.5)
                if cmid != 3
                else 1.1
            ),
            "score_pct": (
                self.choice(SCORES[: 10 + course_id % 3]) if cmid != 2 else 33.333
            ),
            "state": self.choice(["finished", "inprogress"]),
            "status": self.choice(["submitted", "Submitted", "new"]),
            "grade": self.choice(GRADES),
            "subject": self.choice(TEXTS),
            "parentid": self.randint(0, 45),
            "approved": self.random() < 0.5,
            "timelimit_seconds": self.choice([0, 120]),
            "attempts_allowed": self.choice([-1, 0, 2]),
        }
        boundary_times = [
            0,
            event_time - 86401,
            event_time - 86400,
            event_time,
            event_time + 86400,
            event_time + 86401,
        ]
        values |= {
            name: self.choice(boundary_times)
            for name in ("timeopen", "timeclose", "duedate", "cutoffdate")
        }
        keys = {
            "course_id": course_id,
            "cmid": cmid,
            kind.instance_column: cmid,
            "loaded_at": values["loaded_at"],
        }
        if kind is FORUM:
            keys["discussionid"] = self.randint(1, 2)
        return {
            name: self.sometimes(values.get(name), None, rate=0.05)
            for name in kind.columns
        } | keys

    def file(self, file_id: int) -> dict:
        kind = self.choice([*KINDS, QUIZ, ASSIGNMENT])
        file_name = kind.file_name % self.choice([2, "03", 4, 5, 500])
        header = self.sample(
            kind.columns, len(kind.columns) - self.choice([0, 0, 1, 5])
        )
        header += self.sample(
            ["remark", "Cmid", " cmid", "remark", header[0]], self.randint(0, 3)
        )
        buffer = io.StringIO()
        line_end = self.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(self.choice([0, 1, 4, 9])):
            row = self.row(kind)
            cells = [
                self.sometimes(row.get(column), "7.0", "1e2", *GRADES[:-2])
                for column in header
            ] + ["surplus"]
            writer.writerow(cells[: self.sometimes(-1, 1, 3, None)])
            buffer.write(self.sometimes("", line_end))
        content = self.choice(["", "\ufeff"]) + self.sometimes(
            buffer.getvalue(),
            buffer.getvalue().rstrip(),
            "",
            line_end + buffer.getvalue(),
        )
        return {
            "file_id": file_id,
            "course_id": self.randint(1, 4),
            "file_name": self.sometimes(
                file_name,
                file_name.upper(),
                f"{file_name}.bak",
                f"{file_name}\n",
                "quiz_.csv",
                "forum_2_summary.csv",
                kind.file_name % ("1" * 19),
            ),
            "written_at": START + timedelta(days=self.randint(0, 1)),
            "content": content,
        }
