"""Tests that synchronised attempts are detected in large exams without generating all student pairs."""

import random
from collections import defaultdict
from itertools import combinations

from coursemetrics.model import QUIZ
from coursemetrics.reports.synchronised import (
    HIGH_ACTIVITY_THRESHOLD,
    find_candidate_pairs,
    synchronised_attempts,
    get_timed_attempts,
)
from coursemetrics.storage.workspace import staging
from tests.building import make_store_df
from tests.comparing import assert_rows

COLUMNS = "cmid anon_user score_pct started_unix finished_unix"


def make_quiz_attempts(
    rng: random.Random, cmid: int, students: list[str]
) -> list[tuple]:
    return [
        (
            cmid,
            student,
            10.0 * rng.randrange(4),
            rng.randint(1, 300),
            rng.randint(900, 1800),
        )
        for student in students
    ]


def matched_quizzes(attempts: list[tuple]) -> list[tuple]:
    quizzes_by_pair = defaultdict(set)
    for a, b in combinations(sorted(attempts), 2):
        if (
            (a[0], a[2]) == (b[0], b[2])
            and a[1] != b[1]
            and max(abs(a[3] - b[3]), abs(a[4] - b[4])) <= 60
        ):
            quizzes_by_pair[a[1], b[1]].add(a[0])
    return [
        (*pair, len(quizzes))
        for pair, quizzes in quizzes_by_pair.items()
        if len(quizzes) > 1
    ]


def test_candidates_exclude_pairs_matching_in_only_one_large_exam(spark):
    rng = random.Random(0)
    students = [f"s{n}" for n in range(1000)]
    attempts = make_quiz_attempts(rng, 1, students) + make_quiz_attempts(
        rng, 2, students
    )
    with staging(spark) as stage:
        pairs_df = find_candidate_pairs(
            get_timed_attempts(make_store_df(spark, QUIZ, COLUMNS, attempts)), 60, stage
        )
        assert_rows(pairs_df, [(a, b) for a, b, _ in matched_quizzes(attempts)])


def test_matches_brute_force_for_exams_small_quizzes_and_high_activity_user(spark):
    rng = random.Random(1)
    students = [f"s{n}" for n in range(600)]
    attempts = [
        row
        for exam in (1, 2)
        for row in make_quiz_attempts(
            rng, exam, students + ["tester"] * HIGH_ACTIVITY_THRESHOLD
        )
    ]
    attempts += [
        row
        for quiz in range(3, 15)
        for row in make_quiz_attempts(rng, quiz, [*students[:40], "tester"])
    ]
    matches_df = synchronised_attempts(make_store_df(spark, QUIZ, COLUMNS, attempts))
    assert_rows(
        matches_df.select("user_a", "user_b", "matched_quizzes"),
        matched_quizzes(attempts),
    )
