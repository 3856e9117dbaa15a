"""Live tables built from a stream of ``ws_responses``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.config import Site
from coursemetrics.exporting.facts import join_submission_grades
from coursemetrics.functions.measures import parse_grade
from coursemetrics.sources import endpoints
from coursemetrics.sources.endpoints import ENDPOINTS, Endpoint
from coursemetrics.sources.entities import scan_quiz_attempts
from coursemetrics.sources.replies import (
    REQUEST_KEY,
    stream_latest_responses,
    parse_responses,
    explode_records,
    drop_orphaned_slices,
)
from coursemetrics.storage.table import AppendTable, KeyedTable
from coursemetrics.storage.workspace import staging
from coursemetrics.streaming.live import (
    LiveTable,
    deduplicate_stream,
    build_summary_table,
)


def ingest_responses(responses_df: DataFrame, folder: str, site: Site) -> LiveTable:
    """Deduplicate responses, explode the valid ones into ``records`` and route failed ones to ``quarantine``.

    Both tables are stored under ``folder`` with pseudonymised user IDs. The returned live table has
    response and record counts for each course and web service function.
    """
    spark = responses_df.sparkSession
    records_table, quarantine_table, counts_table = (
        AppendTable(spark, f"{folder}/{name}")
        for name in ("records", "quarantine", "counts")
    )
    group_keys = ["course_id", "wsfunction"]
    parsed_df = parse_responses(responses_df, ENDPOINTS).select(
        "response_id",
        *group_keys,
        "item_id",
        site.code("user_id").alias("anon_user"),
        "fetched_at",
        "reason",
        "message",
        "first_position",
        F.coalesce(
            *(_records_to_json(endpoint, site) for endpoint in ENDPOINTS), F.array()
        ).alias("records"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(spark) as stage:
            staged_df = stage(batch_df)
            records_table.append(
                explode_records(staged_df.drop("reason", "message")), batch_id
            )
            quarantine_table.append(
                staged_df.filter("reason IS NOT NULL").drop(
                    "item_id", "first_position", "records"
                ),
                batch_id,
            )
            counts_df = staged_df.groupBy(*group_keys).agg(
                F.expr("count_if(reason IS NULL AND first_position = 0) AS good_tries"),
                F.expr("count(reason) AS bad_tries"),
                F.expr("sum(size(records)) AS n_records"),
                F.expr("max(fetched_at) FILTER (WHERE reason IS NULL) AS last_good_at"),
            )
            counts_table.append(counts_df, batch_id)

    def read_totals() -> DataFrame:
        totals = (
            F.sum(name).alias(name) for name in ("good_tries", "bad_tries", "n_records")
        )
        return (
            counts_table.read()
            .groupBy(*group_keys)
            .agg(*totals, F.max("last_good_at").alias("last_good_at"))
        )

    return LiveTable(
        folder,
        deduplicate_stream(parsed_df, ["response_id", "first_position", *group_keys]),
        process_batch,
        read_totals,
    )


def attempt_upserts(responses_df: DataFrame, folder: str, site: Site) -> LiveTable:
    """Replace each student's attempts at each quiz with those in the latest valid response, which may be empty."""
    spark = responses_df.sparkSession
    upsert_keys = ["course_id", "quizid", "anon_user"]
    table = KeyedTable(
        spark, f"{folder}/table", upsert_keys, partitioned_by=upsert_keys
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staging(spark) as stage:
            latest_df = stage(batch_df)
            attempts_df = (
                scan_quiz_attempts(drop_orphaned_slices(latest_df))
                .withColumns(
                    {"quizid": F.col("instance"), "anon_user": site.code("userid")}
                )
                .select(
                    *upsert_keys,
                    "response_id",
                    "attemptid",
                    "state",
                    "started_unix",
                    "finished_unix",
                    "raw_score",
                )
            )
            updated_keys_df = latest_df.filter("first_position = 0").select(
                "course_id", "item_id", site.code("user_id")
            )
            table.replace(attempts_df, cleared=updated_keys_df.toDF(*upsert_keys))

    return LiveTable(
        folder,
        stream_latest_responses(responses_df, [endpoints.QUIZ_ATTEMPTS]),
        process_batch,
        table.read,
    )


def grading_progress(responses_df: DataFrame, folder: str) -> LiveTable:
    """Track submission count, graded count and mean grade per assignment, regardless of response order.

    ``folder`` stores the underlying responses with raw user IDs, so it needs the same access controls as the source.
    """

    def aggregate_progress(df: DataFrame) -> DataFrame:
        return (
            join_submission_grades(drop_orphaned_slices(df))
            .withColumn("value", parse_grade())
            .groupBy("course_id", F.col("instance").alias("assignid"))
            .agg(
                F.count("*").alias("submissions"),
                F.count("value").alias("graded"),
                F.avg("value").alias("mean_grade"),
            )
        )

    latest_df = stream_latest_responses(
        responses_df, [endpoints.SUBMISSIONS, endpoints.GRADES]
    )
    return build_summary_table(
        latest_df,
        folder,
        [*REQUEST_KEY, "first_position"],
        ["course_id"],
        aggregate_progress,
        rereads=True,
    )


def _records_to_json(endpoint: Endpoint, site: Site) -> Column:
    """Pseudonymise the endpoint's records and serialise them to JSON so that all endpoints share one schema."""

    def serialise_record(record: Column) -> Column:
        for name in endpoint.user_fields:
            record = record.withField(name, site.code(record[name]))
        return F.to_json(record)

    return F.transform(endpoint.name, serialise_record)
