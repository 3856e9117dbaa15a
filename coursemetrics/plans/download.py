"""The download job: fetch all data for the selected activities from the web service.

Requests depend on earlier responses, so they are sent in three waves: the course lists, the
records of each activity, and the posts of each discussion. Each wave is queued and landed slice by
slice before the next is planned. An interrupted download resumes at its incomplete slice. A run
that follows a completed one sends only the requests that still have no successful response.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.config import Site
from coursemetrics.exporting.requests import (
    PLANNING_ENDPOINTS,
    build_request_table,
    find_unanswered_requests,
)
from coursemetrics.exporting.selection import resolve_selection
from coursemetrics.operators.joins import union_all
from coursemetrics.session import run_concurrently
from coursemetrics.sources.replies import (
    answers_and_failures,
    parse_responses,
    get_quarantine_records,
)
from coursemetrics.sources.request_queue import QUEUES_FOLDER, RequestQueue
from coursemetrics.sources.service import REQUEST_COLUMNS, FetchPolicy, Service
from coursemetrics.sources.tables import SCHEMAS
from coursemetrics.storage import folders
from coursemetrics.storage.table import AppendTable
from coursemetrics.storage.workspace import Stage, staging

WAVES = ("lists", "records", "posts")

_FINISHED_MARKER = "finished"


def run_download(
    settings: DataFrame,
    service: Service,
    landing_table: AppendTable,
    policy: FetchPolicy,
    since: datetime | None = None,
) -> DataFrame:
    """Send the pending requests and append every attempt to ``landing_table``.

    Returns this run's attempts with their ``wave``, including those made before a restart.
    Responses fetched before ``since`` are considered stale and are fetched again.
    """
    spark = settings.sparkSession
    run_id, queues = _resume_or_create_run(landing_table)

    def drain_queue(queue: RequestQueue) -> DataFrame:
        return queue.drain(service, policy).withColumn(
            "wave", F.lit(queue.name.rpartition(".")[2])
        )

    wave_attempts = [drain_queue(queue) for queue in queues if queue.is_filled()]
    previous_responses = (
        landing_table.read()
        if landing_table.exists()
        else spark.createDataFrame([], SCHEMAS["ws_responses"]).limit(0)
    )
    if since:
        previous_responses = previous_responses.filter(F.col("fetched_at") >= since)
    with staging(spark) as stage:
        # Count only this run's failures, so requests that failed in earlier runs get a fresh retry budget.
        outcomes = answers_and_failures(
            previous_responses, PLANNING_ENDPOINTS, stage
        ).filter("reason IS NULL")
        new_attempts = (
            union_all(wave_attempts).filter("outcome != 'answered'")
            if wave_attempts
            else None
        )
        for queue_index, wave in enumerate(WAVES, len(queues)):
            if new_attempts is not None:
                outcomes = outcomes.unionByName(
                    answers_and_failures(new_attempts, PLANNING_ENDPOINTS, stage)
                )
            queue = RequestQueue(landing_table, f"{run_id}.{queue_index:03d}.{wave}")
            queue.fill(
                _get_pending_requests(settings, outcomes, stage).filter(
                    "failed_tries = 0"
                ),
                service,
                policy,
            )
            wave_attempts.append(new_attempts := drain_queue(queue))
    folders.touch(
        spark, f"{landing_table.path}/{QUEUES_FOLDER}/{run_id}.{_FINISHED_MARKER}"
    )
    return union_all(wave_attempts)


def find_missing_requests(
    settings: DataFrame, responses: DataFrame, stage: Stage
) -> DataFrame:
    """Return the requests still needed to export these settings, ready to send."""
    return _get_pending_requests(
        settings, answers_and_failures(responses, PLANNING_ENDPOINTS, stage), stage
    )


def quarantine_bad_tries(responses: DataFrame, output: str, site: Site) -> DataFrame:
    """Deduplicate attempts, split them into ``good_tries`` and ``quarantine`` under ``output``, and return the latter."""
    with staging(responses.sparkSession) as stage:
        attempts = stage(parse_responses(responses.dropDuplicates(["response_id"])))
        valid_attempts = attempts.filter("reason IS NULL").select(*responses.columns)
        _, quarantine = run_concurrently(
            responses.sparkSession,
            lambda: folders.publish_table(valid_attempts, output, "good_tries"),
            lambda: folders.publish_table(
                get_quarantine_records(attempts, site), output, "quarantine"
            ),
        )
    return quarantine


def request_outcomes(attempts: DataFrame) -> DataFrame:
    """Return one row per request with its attempt count and its successful response, if any.

    Success is determined by the outcome the sender recorded for the final attempt.
    """
    final_attempts = attempts.filter("outcome != 'retried'").withColumn(
        "ok", F.col("outcome") == "answered"
    )
    return final_attempts.selectExpr(
        *REQUEST_COLUMNS,
        "try_no AS tries",
        "ok",
        "if(ok, response_id, NULL) AS response_id",
        "if(ok, body, NULL) AS body",
    )


def wave_totals(attempts: DataFrame) -> DataFrame:
    """Count requests, attempts and successful responses per course, wave and function."""
    return attempts.groupBy("course_id", "wave", "wsfunction").agg(
        F.expr("count_if(try_no = 1) AS requests"),
        F.expr("count(*) AS tries"),
        F.expr("count_if(outcome = 'answered') AS answered"),
    )


def _resume_or_create_run(landing_table: AppendTable) -> tuple[str, list[RequestQueue]]:
    """Return the id and queues of the last run if it was interrupted, otherwise a new id and no queues."""
    names = folders.children(
        landing_table.spark, f"{landing_table.path}/{QUEUES_FOLDER}"
    )
    if not names or names[-1].endswith(_FINISHED_MARKER):
        return folders.generate_unique_name(), []
    run_id = names[-1].partition(".")[0]
    return run_id, [
        RequestQueue(landing_table, name)
        for name in names
        if name.startswith(f"{run_id}.")
    ]


def _get_pending_requests(
    settings: DataFrame, outcomes: DataFrame, stage: Stage
) -> DataFrame:
    selection = stage(resolve_selection(settings, outcomes.filter("reason IS NULL")))
    return build_request_table(
        find_unanswered_requests(settings, selection, outcomes), outcomes
    )
