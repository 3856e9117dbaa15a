"""Tests that streaming tables recover from crashes and update their results when late data arrives."""

from dataclasses import replace
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coursemetrics.model import ASSIGNMENT, FORUM, KINDS, QUIZ
from coursemetrics.session import map_concurrently
from coursemetrics.sources import endpoints
from coursemetrics.sources.tables import SCHEMAS
from coursemetrics.storage.table import AppendTable
from coursemetrics.streaming import activity, files, replies
from coursemetrics.streaming.live import build_summary_table
from tests import sample_site
from tests.building import code, make_response, make_store_df, table, write_tables
from tests.comparing import (
    SITE,
    assert_rows,
    assert_same_table,
    collect_sorted_rows,
    run_reference_query,
)

# Each job factory takes a function that reads a table as a stream, and an output folder.
JOBS = {
    "stream_response_intake": lambda read_stream, folder: replies.ingest_responses(
        read_stream("ws_responses"), folder, SITE
    ),
    "stream_attempt_upserts": lambda read_stream, folder: replies.attempt_upserts(
        read_stream("ws_responses"), folder, SITE
    ),
    "stream_graded_submissions": lambda read_stream, folder: replies.grading_progress(
        read_stream("ws_responses"), folder
    ),
    "stream_file_summaries": lambda read_stream, folder: files.file_summaries(
        read_stream("export_files"), folder
    ),
    "stream_quiz_pass_rates": lambda read_stream, folder: activity.quiz_pass_rates(
        read_stream(QUIZ.table), folder
    ),
    "stream_fail_alerts": lambda read_stream, folder: activity.fail_alerts(
        read_stream(QUIZ.table), folder
    ),
    "stream_hourly_submissions": lambda read_stream, folder: activity.hourly_submissions(
        read_stream(ASSIGNMENT.table), folder
    ),
    "stream_forum_engagement": lambda read_stream, folder: activity.forum_engagement(
        read_stream(FORUM.table), folder
    ),
    "stream_inactivity_alerts": lambda read_stream, folder: activity.inactivity_alerts(
        {kind: read_stream(kind.table) for kind in KINDS}, folder
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_data, tmp_path, name
):
    @cache
    def read_stream(table_name: str):
        path = f"{awkward_data}/{table_name}.parquet"
        (tmp_path / table_name).mkdir()
        for part in (0, 1):
            pq.write_table(
                pq.read_table(path)[part::2], tmp_path / f"{table_name}/{part}.parquet"
            )
        reader = spark.readStream.schema(spark.read.parquet(path).schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(f"{tmp_path}/{table_name}")

    build_job = JOBS[name]
    live_table = build_job(read_stream, f"{tmp_path}/live")

    def write_and_crash(batch_df, batch_id):
        live_table.apply(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped for the test")

    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        replace(live_table, apply=write_and_crash).catch_up()
    assert_same_table(
        build_job(read_stream, f"{tmp_path}/live").catch_up(),
        run_reference_query(awkward_data, name),
    )


def test_late_passing_attempt_retracts_fail_alert(spark, tmp_path):
    def process_batch(*attempts: tuple) -> list[tuple]:
        batch_df = make_store_df(
            spark, QUIZ, "anon_user started_unix score_pct", attempts
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/arrivals")
        stream_df = spark.readStream.schema(batch_df.schema).parquet(
            f"{tmp_path}/arrivals"
        )
        return collect_sorted_rows(
            activity.fail_alerts(stream_df, f"{tmp_path}/live")
            .catch_up()
            .select("alert_unix", "fails")
        )

    assert process_batch(("a", 10, 0.0), ("a", 20, 0.0), ("a", 30, 49.9)) == [(30, 3)]
    assert process_batch(("a", 15, 50.0)) == []


def test_second_post_reclassifies_student_with_only_aggregates_stored(spark, tmp_path):
    def process_batch(*posts: tuple) -> list[tuple]:
        batch_df = make_store_df(spark, FORUM, "anon_user postid", posts)
        batch_df.write.mode("append").parquet(f"{tmp_path}/arrivals")
        stream_df = spark.readStream.schema(batch_df.schema).parquet(
            f"{tmp_path}/arrivals"
        )
        live_table = activity.forum_engagement(stream_df, f"{tmp_path}/live")
        return collect_sorted_rows(
            live_table.catch_up().select("posts", "n_active", "n_single")
        )

    assert process_batch(("a", 1), ("b", 2), ("c", 3), ("c", 4), ("d", 5)) == [
        (5, 1, 3)
    ]
    assert process_batch(
        ("a", 1), ("b", 6), ("c", 7), ("d", 8), ("d", 9), ("e", 10)
    ) == [(10, 3, 2)]
    assert not any(
        "anon_user" in pq.read_schema(file).names
        for file in tmp_path.glob("live/**/*.parquet")
    )


def test_upserts_with_large_responses_replace_entire_response(spark, tmp_path):
    responses = [*sample_site.replies(1), *sample_site.make_large_responses(1)]
    input_dir = write_tables(tmp_path / "all", ws_responses=responses)
    # Deliver the middle timestamp first, so the next batch contains older, newer and duplicate responses.
    for batch in (
        [row for row in responses if row["fetched_at"].minute == 2],
        responses,
    ):
        table(spark, "ws_responses", batch).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/arrivals"
        )

    def assert_matches_reference(name: str) -> None:
        reader = spark.readStream.schema(SCHEMAS["ws_responses"]).option(
            "maxFilesPerTrigger", 1
        )
        live_table = JOBS[name](
            lambda _: reader.parquet(f"{tmp_path}/arrivals"), f"{tmp_path}/{name}"
        )
        assert_same_table(live_table.catch_up(), run_reference_query(input_dir, name))

    map_concurrently(
        spark,
        assert_matches_reference,
        [
            "stream_response_intake",
            "stream_attempt_upserts",
            "stream_graded_submissions",
        ],
    )


def test_detail_rows_read_per_batch_do_not_grow_with_unrelated_history(spark, tmp_path):
    rows_read = []

    def summarise(details_df):
        rows_read.append(spark.read.parquet(*details_df.inputFiles()).count())
        return details_df.groupBy("student").count()

    for size in (4_000, 40_000):
        history_df = spark.range(size).selectExpr(
            "id DIV 5 AS student", "id", "sha2(string(id), 256) AS detail"
        )
        live_table = build_summary_table(
            history_df,
            f"{tmp_path}/{size}",
            ["student", "id"],
            ["student"],
            summarise,
            False,
            100_000,
        )
        live_table.apply(history_df, 0)
        live_table.apply(history_df.filter("id = 7"), 1)
        assert_rows(live_table.read().groupBy("count").count(), [(5, size // 5)])
    assert rows_read[3] < 2 * rows_read[1] <= 4_600


def test_ingest_extracts_records_and_pseudonymises_user_ids(spark, tmp_path):
    failed_response = make_response(
        endpoints.QUIZ_ATTEMPTS,
        None,
        params=f"quizid=1&userid={sample_site.BEN}",
        body="<html>",
    )
    responses_df = table(
        spark, "ws_responses", [*sample_site.replies(1), failed_response] * 2
    )
    responses_df.write.parquet(f"{tmp_path}/arrivals")
    stream_df = spark.readStream.schema(responses_df.schema).parquet(
        f"{tmp_path}/arrivals"
    )
    replies.ingest_responses(stream_df, str(tmp_path), SITE).catch_up()

    records_df = AppendTable(spark, f"{tmp_path}/records").read()
    roster_df = records_df.filter(
        records_df.wsfunction == endpoints.ROSTER.function
    ).select("position", "record")
    assert_rows(
        roster_df,
        [
            (position, f'{{"id":"{code(user_id)}"}}')
            for position, user_id in enumerate([sample_site.BEN, sample_site.ANNA])
        ],
    )
    assert not any(
        str(user_id) in str(collect_sorted_rows(records_df))
        for user_id in (sample_site.ANNA, sample_site.BEN)
    )
    quarantine_df = AppendTable(spark, f"{tmp_path}/quarantine").read()
    assert_rows(
        quarantine_df.select("reason", "anon_user"),
        [("bad_json", code(sample_site.BEN))],
    )
