"""Reports on quizzes beyond their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.rows import (
    STUDENT_ACTIVITY_KEY,
    get_first_attempts,
    scored_attempts,
)
from coursemetrics.functions.measures import is_passing
from coursemetrics.functions.rounding import percentage, share_pct
from coursemetrics.functions.times import DAY, period_index, utc_date
from coursemetrics.model import ACTIVITY_KEY
from coursemetrics.operators.crossed_effects import fit_item_effects
from coursemetrics.operators.distribution import exact_median
from coursemetrics.operators.joins import lookup_join
from coursemetrics.operators.ordered import with_preceding_aggregates
from coursemetrics.operators.ranking import top_per_key
from coursemetrics.storage.workspace import materialise

QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def student_pass_rates(attempts: DataFrame) -> DataFrame:
    """The share of students who pass each quiz at the first try and in the end."""
    tries = scored_attempts(attempts)
    students = tries.groupBy(*STUDENT_ACTIVITY_KEY).agg(
        F.min(F.when(is_passing(), F.col("started_unix"))).alias("first_pass")
    )
    first = F.expr("tries_to_pass = 1")
    ever = F.expr("tries_to_pass > 0")
    return (
        lookup_join(tries, students, STUDENT_ACTIVITY_KEY)
        .groupBy(*STUDENT_ACTIVITY_KEY)
        .agg(F.expr("count_if(started_unix <= first_pass) AS tries_to_pass"))
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.count("*").alias("students"),
            F.count_if(first).alias("passed_first"),
            F.count_if(ever).alias("passed_ever"),
            share_pct(first).alias("first_rate_pct"),
            share_pct(ever).alias("ever_rate_pct"),
            F.avg(F.nullifzero("tries_to_pass")).alias("mean_tries_to_pass"),
        )
    )


def retake_gains(attempts: DataFrame) -> DataFrame:
    """What the second, third and later tries at each quiz gain, and how long students wait for them."""
    retake = [*ACTIVITY_KEY, "try_no"]
    numbered = with_preceding_aggregates(
        scored_attempts(attempts),
        STUDENT_ACTIVITY_KEY,
        ["started_unix"],
        period_index("started_unix", DAY),
        sums={"earlier": F.lit(1)},
        latest={"previous": F.struct("started_unix", "score_pct")},
    )
    retakes = materialise(
        numbered.filter("earlier > 0").select(
            *ACTIVITY_KEY,
            F.expr("int(earlier + 1) AS try_no"),
            F.expr("score_pct - previous.score_pct AS gain"),
            F.expr("started_unix - previous.started_unix AS wait"),
            (is_passing() & ~is_passing("previous.score_pct")).alias("turned"),
        )
    )
    gains = retakes.groupBy(*retake).agg(
        F.expr("count(*) AS retakes"),
        F.expr("count_if(gain > 0) AS improved"),
        F.expr("count_if(turned) AS turned_pass"),
        F.expr("avg(gain) AS mean_gain"),
    )
    return gains.join(
        exact_median(retakes, retake, "wait", "median_wait_seconds"), retake
    )


def hardest_quizzes(
    attempts: DataFrame, top: int = 3, min_scored: int = 5
) -> DataFrame:
    """Each course's quizzes with the lowest pass rate, beside the rate of the whole course."""
    rate = percentage(F.col("passed"), F.col("scored"))
    quizzes = attempts.groupBy(*ACTIVITY_KEY).agg(
        F.count("score_pct").alias("scored"), F.count_if(is_passing()).alias("passed")
    )
    courses = quizzes.groupBy("course_id").agg(
        percentage(F.sum("passed"), F.sum("scored")).alias("course_pass_rate_pct")
    )
    rated = quizzes.filter(F.col("scored") >= min_scored).withColumn(
        "pass_rate_pct", rate
    )
    return (
        top_per_key(
            rated, ["course_id"], ["pass_rate_pct", F.desc("scored"), "cmid"], top
        )
        .join(courses, "course_id")
        .select(
            "course_id",
            "place",
            "cmid",
            "scored",
            "pass_rate_pct",
            "course_pass_rate_pct",
        )
    )


def quiz_limit_breaches(attempts: DataFrame) -> DataFrame:
    """Per student and quiz, the attempts beyond its time limit, opening hours or allowed tries."""
    limits = [
        "started_unix",
        "finished_unix",
        "timeopen",
        "timeclose",
        "timelimit_seconds",
        "attempts_allowed",
    ]
    breaches = {
        "over_time": "finished_unix - started_unix > timelimit_seconds",
        "before_open": "started_unix < timeopen",
        "after_close": "finished_unix > timeclose",
    }
    return (
        attempts.filter("anon_user IS NOT NULL AND attemptid IS NOT NULL")
        .selectExpr(
            *STUDENT_ACTIVITY_KEY,
            "attemptid",
            *(f"if({name} > 0, {name}, NULL) AS {name}" for name in limits),
        )
        .groupBy(*STUDENT_ACTIVITY_KEY, "attemptid")
        .agg(
            F.max("attempts_allowed").alias("allowed"),
            *(F.expr(f"bool_or({test}) AS {name}") for name, test in breaches.items()),
        )
        .groupBy(*STUDENT_ACTIVITY_KEY)
        .agg(
            F.expr("count(*) - max(allowed) AS too_many"),
            *(F.count_if(name).alias(name) for name in breaches),
        )
        .unpivot(STUDENT_ACTIVITY_KEY, [*breaches, "too_many"], "breach", "n_attempts")
        .filter("n_attempts > 0")
    )


def peak_concurrent_attempts(attempts: DataFrame) -> DataFrame:
    """For each day on which attempts start, the most that run at once on the whole site, and when."""
    spans = attempts.filter("started_unix > 0 AND finished_unix > started_unix")
    # A start also marks its day's midnight, where attempts from earlier days may make the peak.
    changes = (
        spans.select(*STUDENT_ACTIVITY_KEY, "started_unix", "finished_unix")
        .distinct()
        .selectExpr(
            f"stack(3, started_unix, 1, finished_unix, -1, started_unix DIV {DAY} * {DAY}, 0) AS (time, step)"
        )
        .groupBy("time")
        .agg(F.sum("step").alias("change"), F.expr("count_if(step = 1) AS started"))
    )
    return (
        with_preceding_aggregates(
            changes,
            [],
            ["time"],
            period_index("time", DAY),
            {"before": F.col("change")},
        )
        .groupBy(utc_date(F.col("time")).alias("start_day"))
        .agg(
            F.sum("started").alias("started"),
            F.expr(
                "max(struct(before + change AS running, -time AS earliness)) AS top"
            ),
        )
        .filter("started > 0")
        .selectExpr(
            "start_day", "started", "top.running AS peak", "-top.earliness AS peak_unix"
        )
    )


def quiz_difficulty(
    attempts: DataFrame, penalty: float = 5.0, tolerance: float = 0.01
) -> DataFrame:
    """The first-try score that an average student would get at each quiz, whoever actually took it."""
    effects = fit_item_effects(
        get_first_attempts(attempts),
        ACTIVITY_KEY,
        "anon_user",
        "score_pct",
        penalty,
        tolerance,
    )
    return effects.toDF(*ACTIVITY_KEY, "students", "raw_mean_pct", "adjusted_mean_pct")


def approx_quiz_quantiles(attempts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Quantiles of scores and durations per course and for the site, within ``1 / accuracy`` in rank."""
    values = attempts.selectExpr(
        "course_id",
        "stack(2, 'score_pct', score_pct, 'duration_minutes', if(duration_minutes > 0, duration_minutes, NULL))"
        " AS (measure, value)",
    )
    return (
        values.filter("value IS NOT NULL")
        .groupingSets([["measure", "course_id"], ["measure"]], "measure", "course_id")
        .agg(
            F.expr("if(grouping(course_id) = 0, 'course', 'site') AS grain"),
            F.count("*").alias("n"),
            F.percentile_approx("value", list(QUANTILES.values()), accuracy).alias(
                "found"
            ),
        )
        .selectExpr(
            "measure",
            "grain",
            "course_id",
            "n",
            *(f"found[{n}] AS {name}" for n, name in enumerate(QUANTILES)),
        )
    )
