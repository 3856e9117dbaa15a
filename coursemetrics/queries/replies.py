"""Queries that download from the web service and analyse the landed responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursemetrics.config import Site
from coursemetrics.exporting import catalogue, selection
from coursemetrics.plans import download
from coursemetrics.reports import downloads, participation, reply_shapes
from coursemetrics.sources.endpoints import GRADES, MODULES, ROSTER, Endpoint
from coursemetrics.sources.recorded import RecordedService
from coursemetrics.sources.replies import get_latest_responses
from coursemetrics.sources.request_queue import RequestQueue
from coursemetrics.sources.service import REQUEST_COLUMNS, FetchPolicy
from coursemetrics.sources.tables import read_export_inputs, read_table
from coursemetrics.storage.folders import publish_table
from coursemetrics.storage.table import AppendTable
from coursemetrics.storage.workspace import Stage, materialise, make_temp_path, staging


def resolve_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each course's manually entered cmids refer to activities of the expected kind."""
    return selection.resolve_selection(
        _read_settings(spark, data_dir),
        _read_latest_answers(spark, data_dir, [MODULES]),
    )


def rejected_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured cmids that an export would skip, so their authors can correct them."""
    return selection.get_rejected_selection(resolve_selection(spark, data_dir))


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests against the recorded service with retries, persist the attempts and return the outcomes."""
    recorded_responses = _read_responses(spark, data_dir)
    policy = _replay_fetch_policy(spark)
    queue = RequestQueue(AppendTable(spark, make_temp_path(spark, "landed")), "all")
    service = RecordedService(recorded_responses)
    queue.fill(recorded_responses.select(*REQUEST_COLUMNS).distinct(), service, policy)
    return download.request_outcomes(queue.drain(service, policy))


def fetch_live_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three download waves against the recorded service and count requests, attempts and responses per wave.

    The ``download`` command runs the same job against the live service.
    """
    settings, recorded_responses = read_export_inputs(spark, data_dir)
    landing_table = AppendTable(spark, make_temp_path(spark, "landed"))
    request_attempts = download.run_download(
        settings,
        RecordedService(recorded_responses, by_ids=True),
        landing_table,
        _replay_fetch_policy(spark),
    )
    return download.wave_totals(request_attempts)


def plan_missing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requests that the export still needs, with their failure counts."""
    with staging(spark) as stage:
        return _publish_to_new_folder(
            download.find_missing_requests(*read_export_inputs(spark, data_dir), stage),
            "requests",
        ).drop("params")


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid request attempts to separate tables and return the invalid ones with their reason."""
    return download.quarantine_bad_tries(
        _read_responses(spark, data_dir),
        make_temp_path(spark, "tries"),
        Site.from_environment(),
    )


def module_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the module catalogue table for all courses."""
    return _publish_to_new_folder(
        catalogue.build_module_catalogue(
            _read_latest_answers(spark, data_dir, [MODULES])
        ),
        "modules",
    )


def course_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pseudonymised course enrolment table."""
    return _publish_to_new_folder(
        catalogue.course_roster(
            _read_latest_answers(spark, data_dir, [ROSTER]), Site.from_environment()
        ),
        "roster",
    )


def activity_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the settings table with each activity's name, marks, limits and dates."""
    return _publish_to_new_folder(
        catalogue.activity_settings(
            _read_latest_answers(spark, data_dir, catalogue.SETTINGS_ENDPOINTS)
        ),
        "settings",
    )


def assignment_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current grade per assignment and student, whether or not a submission exists."""
    return catalogue.assignment_grades(
        _read_latest_answers(spark, data_dir, [GRADES]), Site.from_environment()
    )


def unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the downloaded records that an export drops as unmatched, per course."""
    with staging(spark) as stage:
        return materialise(
            downloads.unmatched_records(
                _read_latest_answers(
                    spark, data_dir, downloads.MATCHED_ENDPOINTS, stage
                )
            )
        )


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request volume, failures and retries per web service function."""
    return downloads.service_health(_read_responses(spark, data_dir))


def reply_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in each function's responses to detect schema drift."""
    return reply_shapes.reply_field_profile(
        _read_responses(spark, data_dir), materialise
    )


def attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of each quiz attempt across repeated downloads."""
    with staging(spark) as stage:
        return _publish_to_new_folder(
            downloads.attempt_history(
                _read_responses(spark, data_dir), Site.from_environment(), stage
            ),
            "history",
        )


def pseudonym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enrolled users whose pseudonyms would collide at each pseudonym length."""
    return downloads.pseudonym_collisions(
        _read_latest_answers(spark, data_dir, [ROSTER]), Site.from_environment()
    )


def missing_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each selected assignment, return the enrolled users who have not submitted."""
    with staging(spark) as stage:
        responses = _read_latest_answers(
            spark, data_dir, participation.SUBMISSION_ENDPOINTS, stage
        )
        resolved_selection = selection.resolve_selection(
            _read_settings(spark, data_dir), responses
        )
        return materialise(
            participation.missing_submissions(
                resolved_selection, responses, Site.from_environment()
            )
        )


def quiz_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each selected quiz's participation rate among enrolled users, excluding failed downloads."""
    with staging(spark) as stage:
        responses = _read_latest_answers(
            spark, data_dir, participation.QUIZ_ENDPOINTS, stage
        )
        resolved_selection = selection.resolve_selection(
            _read_settings(spark, data_dir), responses
        )
        return materialise(
            participation.quiz_participation(resolved_selection, responses)
        )


def _read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "course_settings")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ws_responses")


def _read_latest_answers(
    spark: SparkSession,
    data_dir: str,
    wanted: Sequence[Endpoint],
    stage: Stage = materialise,
) -> DataFrame:
    return get_latest_responses(_read_responses(spark, data_dir), wanted, stage)


def _publish_to_new_folder(rows: DataFrame, name: str) -> DataFrame:
    return publish_table(rows, make_temp_path(rows.sparkSession, "tables"), name)


def _replay_fetch_policy(spark: SparkSession) -> FetchPolicy:
    """Return a policy that uses all cores with no delay, since a recorded service needs no throttling."""
    return FetchPolicy(
        tasks=spark.sparkContext.defaultParallelism, threads_per_task=1, pause_seconds=0
    )
