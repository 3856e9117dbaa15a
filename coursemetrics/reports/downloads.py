"""Download diagnostics computed from the landed API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.config import Site
from coursemetrics.functions.privacy import PSEUDONYM_PREFIX, pseudonymise
from coursemetrics.functions.rounding import percentage
from coursemetrics.functions.times import HOUR, utc_date
from coursemetrics.operators.joins import lookup_join, union_all, anti_join
from coursemetrics.operators.ordered import with_preceding_aggregates
from coursemetrics.operators.ranking import last_per_key
from coursemetrics.sources import endpoints, entities
from coursemetrics.sources.entities import INSTANCE
from coursemetrics.sources.replies import (
    RECENCY_COLUMNS,
    filter_by_endpoints,
    extract_records,
    parse_and_stage_responses,
)
from coursemetrics.storage.workspace import Stage

MATCHED_ENDPOINTS = (
    endpoints.ROSTER,
    endpoints.QUIZ_ATTEMPTS,
    endpoints.GRADES,
    endpoints.SUBMISSIONS,
    endpoints.H5P_ATTEMPTS,
    endpoints.H5P_RESULTS,
    endpoints.DISCUSSIONS,
    endpoints.POSTS,
)


def service_health(responses: DataFrame) -> DataFrame:
    """Summarise request volume, failures and retries per web service function and UTC day."""
    responses_with_size = responses.withColumn(
        "bytes", F.expr("zeroifnull(octet_length(body))")
    )
    api_calls = parse_and_stage_responses(
        responses_with_size, keep=["try_no", "bytes"]
    ).select(
        "response_id",
        "wsfunction",
        "course_id",
        "try_no",
        utc_date(F.unix_seconds("fetched_at")).alias("fetch_day"),
        F.expr("reason IS NOT NULL AS bad"),
        "bytes",
    )
    return (
        api_calls.distinct()
        .groupBy("wsfunction", "fetch_day")
        .agg(
            F.expr("count(*) AS tries"),
            F.expr("count_if(bad) AS failed"),
            F.expr("count_if(try_no > 1) AS retries"),
            F.expr("count_if(bad AND try_no >= 3) AS gave_up"),
            F.expr("count(DISTINCT course_id) AS courses"),
            F.expr("sum(bytes) AS body_bytes"),
        )
        .withColumn("failure_rate_pct", percentage(F.col("failed"), F.col("tries")))
    )


def unmatched_records(responses: DataFrame) -> DataFrame:
    """Count, per course, the downloaded records that an export drops because their join key has no match."""
    attempt_key = F.struct("attemptid").alias("attempt")
    grades = extract_records(responses, endpoints.GRADES).selectExpr(
        "course_id", "assignmentid AS instance", "userid"
    )
    integrity_checks = {
        "attempt_off_roster": (
            entities.scan_quiz_attempts(responses).select("course_id", "userid"),
            entities.scan_enrolments(responses),
        ),
        "grade_without_submission": (
            grades,
            entities.scan_submissions(responses).filter("userid != 0"),
        ),
        "result_without_attempt": (
            entities.scan_h5p_results(responses).select(*INSTANCE, attempt_key),
            entities.scan_h5p_attempts(responses).select(*INSTANCE, attempt_key),
        ),
        "post_in_unlisted_discussion": (
            entities.scan_posts(responses).select("course_id", "discussionid"),
            entities.scan_discussions(responses),
        ),
    }
    unmatched = union_all(
        anti_join(
            child_df,
            parent_df.select(*child_df.columns).dropna().distinct(),
            child_df.columns,
        ).selectExpr("course_id", f"'{problem}' AS problem")
        for problem, (child_df, parent_df) in integrity_checks.items()
    )
    return unmatched.groupBy("course_id", "problem").agg(
        F.count("*").alias("n_records")
    )


def attempt_history(responses: DataFrame, site: Site, stage: Stage) -> DataFrame:
    """Build an SCD Type 2 history of each quiz attempt from repeated downloads.

    A version stays valid while consecutive successful responses have the same state, finish time and
    score. Each occurrence emits +1 at its response and -1 at the next. These deltas cancel within a
    version, leaving only its start and end boundaries.
    """
    tracked_columns = ["state", "timefinish", "sumgrades"]
    attempt_key = ["request", "id"]
    quiz_endpoints = [endpoints.QUIZ_ATTEMPTS]
    successful = parse_and_stage_responses(
        filter_by_endpoints(responses, quiz_endpoints), quiz_endpoints, stage=stage
    ).filter("reason IS NULL")
    api_calls = stage(
        successful.selectExpr(
            "struct(course_id, item_id, user_id) AS request", *RECENCY_COLUMNS
        ).distinct()
    )
    hour_bucket = F.floor(F.unix_seconds("fetched_at") / HOUR)
    numbered_responses = stage(
        with_preceding_aggregates(
            api_calls, ["request"], RECENCY_COLUMNS, hour_bucket, {"reply_no": F.lit(1)}
        )
    )

    snapshots = extract_records(successful, endpoints.QUIZ_ATTEMPTS).select(
        "response_id", "position", "id", *tracked_columns
    )
    snapshots = lookup_join(
        snapshots, numbered_responses.drop("fetched_at"), ["response_id"]
    )
    boundaries = (
        last_per_key(
            snapshots.filter("id IS NOT NULL"), [*attempt_key, "reply_no"], ["position"]
        )
        .selectExpr(
            *attempt_key,
            *tracked_columns,
            "stack(2, reply_no, 1, reply_no + 1, -1) AS (reply_no, mark)",
        )
        .groupBy(*attempt_key, *tracked_columns, "reply_no")
        .agg(F.sum("mark").alias("mark"))
        .filter("mark != 0")
        .join(
            numbered_responses.select("request", "reply_no", "fetched_at"),
            ["request", "reply_no"],
            "left",
        )
    )
    numbered_boundaries = with_preceding_aggregates(
        stage(boundaries),
        attempt_key,
        ["reply_no", "mark"],
        F.expr("reply_no >> 16"),
        {"n": F.lit(1)},
    )
    return (
        numbered_boundaries.groupBy(
            *attempt_key, F.expr("int(n DIV 2 + 1) AS version_no"), *tracked_columns
        )
        .agg(
            F.expr("max(fetched_at) FILTER (WHERE mark > 0) AS valid_from"),
            F.expr("max(fetched_at) FILTER (WHERE mark < 0) AS valid_to"),
        )
        .withColumn("anon_user", site.code("request.user_id"))
        .selectExpr(
            "request.course_id",
            "request.item_id AS quizid",
            "anon_user",
            "id AS attemptid",
            "version_no",
            "state",
            "timefinish AS finished_unix",
            "sumgrades AS raw_score",
            "valid_from",
            "valid_to",
        )
    )


def pseudonym_collisions(
    responses: DataFrame, site: Site, lengths: Sequence[int] = (4, 6, 8, 10, 12, 16)
) -> DataFrame:
    """Count the enrolled users whose pseudonyms would collide at each pseudonym length."""
    hex_digits = F.explode(F.lit(list(lengths))).alias("hex_digits")
    users = (
        extract_records(responses, endpoints.ROSTER)
        .filter("id IS NOT NULL")
        .select("id")
        .distinct()
    )
    users_per_pseudonym = (
        users.select(pseudonymise("id", site.salt, max(lengths)).alias("longest"))
        .select("longest", hex_digits)
        .groupBy(
            "hex_digits", F.expr(f"left(longest, hex_digits + {len(PSEUDONYM_PREFIX)})")
        )
        .agg(F.count("*").alias("users"))
    )
    # Add a zero-count row per length so that every length appears in the result even with no enrolled users.
    placeholders = responses.sparkSession.range(1).select(
        hex_digits, F.lit(0).alias("users")
    )
    return (
        users_per_pseudonym.select("hex_digits", "users")
        .union(placeholders)
        .groupBy("hex_digits")
        .agg(
            F.expr("sum(users) AS n_users"),
            F.expr("count_if(users > 0) AS n_codes"),
            F.expr("sum(if(users > 1, users, 0)) AS users_colliding"),
            F.expr("max(users) AS largest_group"),
        )
    )
