"""Detect pairs of students with repeatedly synchronised quiz attempts, for teacher review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.rows import STUDENT_ACTIVITY_KEY
from coursemetrics.model import ACTIVITY_KEY
from coursemetrics.operators.joins import salted_join, lookup_join, union_all
from coursemetrics.storage.workspace import Stage, materialise, staging

# Attempt counts above which a quiz is dense (in any one grid cell) and a student is high-activity (across dense quizzes).
DENSE_CELL_THRESHOLD = 8
HIGH_ACTIVITY_THRESHOLD = 32

_PAIR_KEY = ["anon_user", "partner"]
_TIME_COLUMNS = ("start", "finish")
_ATTEMPT_COLUMNS = [*ACTIVITY_KEY, "score_pct", *_TIME_COLUMNS]
_SALT_BUCKETS = 8


def synchronised_attempts(attempts: DataFrame, max_seconds: int = 60) -> DataFrame:
    """Find student pairs with equal scores and start and finish times within ``max_seconds`` in two or more quizzes."""
    with staging(attempts.sparkSession) as stage:
        timed_attempts = stage(get_timed_attempts(attempts))
        candidate_pairs = stage(
            find_candidate_pairs(timed_attempts, max_seconds, stage)
        )
        matched_pairs = (
            _join_matching_attempts(
                candidate_pairs.join(timed_attempts, "anon_user"),
                timed_attempts,
                max_seconds,
            )
            .groupBy(*_PAIR_KEY)
            .agg(F.count_distinct(*ACTIVITY_KEY).alias("matched_quizzes"))
            .filter("matched_quizzes >= 2")
        )
        student_quizzes = timed_attempts.select(*STUDENT_ACTIVITY_KEY).distinct()
        pair_stats = (
            matched_pairs.join(student_quizzes, "anon_user")
            .join(
                student_quizzes.withColumnRenamed("anon_user", "partner"),
                [*ACTIVITY_KEY, "partner"],
                "left_semi",
            )
            .groupBy(
                F.least(*_PAIR_KEY).alias("user_a"),
                F.greatest(*_PAIR_KEY).alias("user_b"),
                "matched_quizzes",
            )
            .agg(F.count("*").alias("shared_quizzes"))
        )
        return materialise(pair_stats)


def get_timed_attempts(attempts: DataFrame) -> DataFrame:
    """Return the distinct attempts that have a student, a score, and valid ``start`` and ``finish`` times."""
    return (
        attempts.filter(
            "anon_user IS NOT NULL AND score_pct IS NOT NULL AND started_unix > 0 AND finished_unix > 0"
        )
        .selectExpr(
            *STUDENT_ACTIVITY_KEY,
            "score_pct",
            "started_unix AS start",
            "finished_unix AS finish",
        )
        .distinct()
    )


def find_candidate_pairs(
    timed_attempts: DataFrame, max_seconds: int, stage: Stage
) -> DataFrame:
    """Return a tight superset of the pairs that match in two quizzes, with the student with fewer attempts first.

    Attempts are blocked on a grid over start and finish time and compared only within neighbouring
    cells. In a sparse quiz this leaves few candidates per attempt, and each student's densest quiz can
    be skipped because a pair must also match in another. A large exam has dense cells with many chance
    matches, so dense quizzes are joined on two attempts at once. Only the rare student with too many
    attempts to self-join, such as a test account, is matched in dense quizzes one attempt at a time.
    """
    cell_exprs = (F.expr(f"{column} DIV {2 * max_seconds}") for column in _TIME_COLUMNS)
    cell_counts = timed_attempts.groupBy(
        *ACTIVITY_KEY, "score_pct", *cell_exprs
    ).count()
    with_density = lookup_join(
        timed_attempts,
        cell_counts.groupBy(*ACTIVITY_KEY).agg(F.max("count").alias("crowding")),
        ACTIVITY_KEY,
    )
    density_key = F.struct("crowding", *ACTIVITY_KEY)
    is_dense = F.col("crowding") > DENSE_CELL_THRESHOLD
    student_stats = with_density.groupBy("anon_user").agg(
        F.count("*").alias("load"),
        F.max(density_key).alias("worst"),
        (F.count_if(is_dense) > HIGH_ACTIVITY_THRESHOLD).alias("busy"),
    )
    enriched = lookup_join(with_density, student_stats, ["anon_user"])
    enriched = stage(
        enriched.withColumns(
            {"crowded": is_dense, "worst": density_key == F.col("worst")}
        )
    )

    def select_attempts(condition: str) -> DataFrame:
        return enriched.filter(condition).select(
            F.struct("load", "anon_user").alias("anon_user"), *_ATTEMPT_COLUMNS
        )

    sparse_attempts = select_attempts("NOT crowded AND NOT worst")
    dense_attempts = select_attempts("crowded AND NOT busy")
    dense_attempts_2 = dense_attempts.withColumnsRenamed(
        {name: f"{name}_2" for name in _ATTEMPT_COLUMNS}
    )
    attempt_pairs = dense_attempts.join(dense_attempts_2, "anon_user").filter(
        "array(course_id, cmid) < array(course_id_2, cmid_2)"
    )
    candidate_matches = [
        _join_matching_attempts(sparse_attempts, sparse_attempts, max_seconds),
        _join_matching_attempts(
            attempt_pairs, attempt_pairs, max_seconds, ["", "_2"], _SALT_BUCKETS
        ),
        _join_matching_attempts(
            select_attempts("crowded"),
            select_attempts("crowded AND busy AND NOT worst"),
            max_seconds,
            lanes=_SALT_BUCKETS,
        ),
    ]
    candidates = union_all(
        matches.select(*_PAIR_KEY) for matches in candidate_matches
    ).filter("anon_user != partner")
    return (
        candidates.select(
            F.least(*_PAIR_KEY)["anon_user"], F.greatest(*_PAIR_KEY)["anon_user"]
        )
        .toDF(*_PAIR_KEY)
        .distinct()
    )


def _join_matching_attempts(
    left: DataFrame,
    right: DataFrame,
    max_seconds: int,
    suffixes: Sequence[str] = ("",),
    lanes: int = 1,
) -> DataFrame:
    """Range join rows whose attempts all match, also joining on ``partner`` if ``left`` has that column.

    ``lanes`` is the number of salt buckets; 1 disables salting.
    """
    cell_width = 2 * max_seconds
    join_keys = [
        name + suffix for suffix in suffixes for name in (*ACTIVITY_KEY, "score_pct")
    ]
    time_columns = [column + suffix for suffix in suffixes for column in _TIME_COLUMNS]
    binned_right = right.withColumns(
        {
            f"{column}_cell": F.expr(f"{column} DIV {cell_width}")
            for column in time_columns
        }
    )
    binned_right = binned_right.withColumnsRenamed(
        {"anon_user": "partner"}
        | {column: f"their_{column}" for column in time_columns}
    )
    for column in time_columns:
        upper_cell_sql = f"({column} + {max_seconds}) DIV {cell_width}"
        left = left.withColumn(
            f"{column}_cell",
            F.expr(f"explode(array({upper_cell_sql} - 1, {upper_cell_sql}))"),
        )
    join_keys += [f"{column}_cell" for column in time_columns] + ["partner"] * (
        "partner" in left.columns
    )
    joined = (
        left.join(binned_right, join_keys)
        if lanes == 1
        else salted_join(binned_right, left, join_keys, "anon_user", lanes)
    )
    return joined.filter(
        " AND ".join(
            f"abs({column} - their_{column}) <= {max_seconds}"
            for column in time_columns
        )
    )
