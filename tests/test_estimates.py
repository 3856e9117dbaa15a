"""Compare approximate, iterative and sampling queries against exact computations."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from coursemetrics.queries import analyses, reports
from tests import brute_force
from tests.comparing import (
    assert_rows,
    collect_sorted_rows,
    run_sql,
    run_reference_query,
)


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_forum_influence_converges_to_reference_pagerank(spark, data):
    posts = {
        row[:4]: row[4:]
        for row in collect_sorted_rows(run_reference_query(data, "distinct_posts"))
    }
    graphs = defaultdict(Counter)
    for (*discussion_key, _), (author, parent_id) in posts.items():
        parent_author, _ = posts.get((*discussion_key, parent_id), (None, None))
        if author and parent_author and author != parent_author:
            graphs[discussion_key[0]][author, parent_author] += 1
    expected = [
        (course_id, *row)
        for course_id, edges in graphs.items()
        for row in brute_force.pagerank(edges, 0.85)
    ]
    assert_rows(reports.forum_influence(spark, data), expected, tolerance=1e-8)


def test_quiz_difficulty_approximates_exact_ridge_solution(spark, data):
    first_attempts = (
        run_reference_query(data, "scored_attempts")
        .to_pandas()
        .query("kind == 'quiz' and try_no == 1")
    )
    quizzes = first_attempts.groupby(["course_id", "cmid"])
    design = np.hstack(
        [pd.get_dummies(quizzes.ngroup()), pd.get_dummies(first_attempts.anon_user)]
    ).astype(float)
    mean = first_attempts.score.mean()
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (first_attempts.score - mean),
    )
    expected = quizzes.score.agg(["size", "mean"]).assign(
        adjusted=mean + effects[: quizzes.ngroups]
    )

    actual = (
        reports.quiz_difficulty(spark, data)
        .toPandas()
        .set_index(["course_id", "cmid"])
        .sort_index()
    )
    assert actual.index.equals(expected.index)
    np.testing.assert_allclose(
        actual[["students", "raw_mean_pct"]], expected[["size", "mean"]]
    )
    np.testing.assert_allclose(actual.adjusted_mean_pct, expected.adjusted, atol=0.01)


def test_active_student_estimates_are_within_five_percent(spark, data):
    students = defaultdict(set)
    for kind, _, _, student, timestamp in collect_sorted_rows(
        run_reference_query(data, "actions")
    ):
        students[kind, timestamp // 86400].add(student)
        students["all", timestamp // 86400].add(student)
    actual_df = reports.approx_active_students(spark, data)
    estimates = {
        (kind, day): window_counts
        for kind, day, *window_counts in collect_sorted_rows(
            actual_df.selectExpr(
                "kind", "unix_date(active_day)", *actual_df.columns[2:]
            )
        )
    }
    assert estimates.keys() == students.keys()
    for (kind, day), counts in estimates.items():
        exact = [
            len(
                set().union(
                    *(students.get((kind, day - lag), ()) for lag in range(window_days))
                )
            )
            for window_days in (1, 7, 28)
        ]
        assert counts == pytest.approx(exact, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, data):
    values = defaultdict(list)
    for course_id, score, minutes in collect_sorted_rows(
        run_sql(
            data,
            "SELECT course_id, score_pct, duration_minutes FROM stored_quiz_attempts",
        )
    ):
        for grain in (("course", course_id), ("site", None)):
            if score is not None:
                values["score_pct", *grain].append(score)
            if minutes is not None and minutes > 0:
                values["duration_minutes", *grain].append(minutes)
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(reports.approx_quiz_quantiles(spark, data))
    }
    assert actual.keys() == values.keys()
    for group, (n, *estimates) in actual.items():
        exact = np.array(values[group])
        assert n == len(exact) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.25, 0.5, 0.75, 0.9), estimates):
            assert (exact < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (exact <= estimate).sum() >= (quantile - 0.01) * n - 1


def test_course_overlap_finds_every_pair(spark, data):
    students_by_course = defaultdict(set)
    for course_id, student in collect_sorted_rows(
        run_sql(
            data,
            "SELECT course_id, anon_user FROM stored_quiz_attempts WHERE anon_user IS NOT NULL",
        )
    ):
        students_by_course[course_id].add(student)
    assert_rows(
        reports.approx_course_overlap(spark, data),
        brute_force.similar_pairs(students_by_course, 0.5),
    )


def test_scatter_sample_is_representative_subset(spark, data):
    points = run_reference_query(data, "time_score_points")
    sample = analyses.scatter_sample(spark, data).toArrow()
    assert sample.column_names == points.column_names
    assert not Counter(collect_sorted_rows(sample)) - Counter(
        collect_sorted_rows(points)
    )
    samples_by_quiz = dict(iter(sample.to_pandas().groupby(["course_id", "cmid"])))
    for quiz_key, population in points.to_pandas().groupby(["course_id", "cmid"]):
        assert len(samples_by_quiz[quiz_key]) == min(len(population), 200)
        for column in ("duration_minutes", "score_pct"):
            ecdfs = [
                np.searchsorted(np.sort(df[column]), population[column], "right")
                / len(df)
                for df in (population, samples_by_quiz[quiz_key])
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.2
