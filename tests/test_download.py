"""Test request handling against fake services. No test opens a network connection."""

import io
import threading
import time
from collections import Counter
from dataclasses import replace
from datetime import datetime, timezone
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs
from urllib.response import addinfourl

import pytest
from pyspark.errors import PythonException

from coursemetrics import cli
from coursemetrics.config import TOKEN_ENV_VAR
from coursemetrics.plans.download import run_download, quarantine_bad_tries
from coursemetrics.queries import replies as queries
from coursemetrics.sources import endpoints, service
from coursemetrics.sources.recorded import RecordedService
from coursemetrics.sources.replies import parse_responses
from coursemetrics.sources.request_queue import RequestQueue
from coursemetrics.sources.service import (
    FetchPolicy,
    HttpService,
    Response,
    send_requests,
)
from coursemetrics.sources.tables import read_table
from coursemetrics.storage.table import AppendTable
from tests import sample_site
from tests.building import make_df, make_response, table, write_tables
from tests.comparing import SITE, assert_rows, collect_sorted_rows, run_reference_query
from tests.counting import measure_jobs

# Dummy token for a nonexistent host.
TOKEN = "made-up-token"
SERVICE = HttpService("https://courses.invalid/", TOKEN)
NO_DELAY_POLICY = FetchPolicy(tasks=2, threads_per_task=3, pause_seconds=0)


def test_request_is_form_post_with_token_in_body(monkeypatch):
    calls = []

    def fake_urlopen(url, form, timeout):
        calls.append((url, parse_qs(form.decode()), timeout))
        return addinfourl(io.BytesIO('[1, "é"]'.encode()), {}, url, 200)

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    assert SERVICE.send(
        {"wsfunction": "f", "params": "ids[0]=1&ids[1]=2"}, 1, 60
    ) == Response(200, '[1, "é"]')
    form = {
        "ids[0]": "1",
        "ids[1]": "2",
        "wstoken": TOKEN,
        "wsfunction": "f",
        **service.JSON_FORMAT,
    }
    assert calls == [
        (
            "https://courses.invalid" + service.REST_PATH,
            {name: [value] for name, value in form.items()},
            60,
        )
    ]


def test_token_is_redacted_from_response_and_repr(monkeypatch):
    def raise_http_error(url, form, timeout):
        raise HTTPError(url, 500, "broken", {}, io.BytesIO(form))

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    response = SERVICE.send({"wsfunction": "f", "params": ""}, 1, 60)
    assert response.http_status == 500 and TOKEN not in response.body + repr(SERVICE)


def test_download_fails_fast_when_service_is_unreachable(monkeypatch, tmp_path, capsys):
    def raise_url_error(url, form, timeout):
        raise URLError("no route")

    retry_delays = []
    monkeypatch.setattr(service, "urlopen", raise_url_error)
    monkeypatch.setattr(service, "sleep", retry_delays.append)
    monkeypatch.setenv(TOKEN_ENV_VAR, TOKEN)
    assert (
        cli.main(
            ["download", "--input", str(tmp_path), "--service-url", SERVICE.base_url]
        )
        == 1
    )
    assert "does not answer" in capsys.readouterr().err
    assert retry_delays == [3, 3]


def test_requests_are_retried_with_bounded_concurrency(spark):
    class FlakyService:
        """Fail the number of times given in the request params, then return the number of in-flight calls."""

        def __init__(self):
            self.busy = set()

        def prepare(self, requests):
            return requests

        def send(self, request, try_no, timeout):
            self.busy.add(threading.get_ident())
            time.sleep(0.01)
            in_flight = len(self.busy)
            self.busy.remove(threading.get_ident())
            if try_no <= int(request["params"]):
                raise ConnectionResetError("dropped")
            return Response(200, str(in_flight))

    requests_df = make_df(
        spark,
        "course_id bigint, wsfunction string, params string",
        [(n, "f", str(n % 5)) for n in range(40)],
    )
    attempts = (
        send_requests(requests_df, FlakyService(), NO_DELAY_POLICY)
        .toArrow()
        .to_pandas()
    )
    assert attempts.groupby("course_id").try_no.max().tolist() == [1, 2, 3, 3, 3] * 8
    assert attempts.groupby("course_id").body.count().tolist() == [1, 1, 1, 0, 0] * 8
    assert (
        1 < attempts.body.dropna().astype(int).max() <= NO_DELAY_POLICY.threads_per_task
    )
    assert attempts.response_id.is_unique


def test_client_and_parser_agree_on_response_validity(spark, awkward_data):
    attempts = (
        parse_responses(read_table(spark, awkward_data, "ws_responses"))
        .select("http_status", "body", "reason")
        .collect()
    )
    assert all(
        Response(status, body).is_good() == (reason is None)
        for status, body, reason in attempts
    )


def test_response_is_scanned_only_if_it_may_contain_exception_key(monkeypatch):
    scanned_offsets = []
    original_members = service.JsonText.members
    monkeypatch.setattr(
        service.JsonText,
        "members",
        lambda text, offset: scanned_offsets.append(offset)
        or original_members(text, offset),
    )
    assert Response(200, '{"attempts": [{"id": 1}]}').is_good() and not scanned_offsets
    # Synthetic error responses and a truncated response.
    bodies = [
        '{"exception": "e"}',
        r'{"e\u0078ception": "e"}',
        '{"a": [',
        '{"a": {"exception": "e"}}',
    ]
    assert [Response(200, body).is_good() for body in bodies] == [
        False,
        False,
        False,
        True,
    ]


def test_each_request_has_one_outcome_regardless_of_response_body(spark, tmp_path):
    # Synthetic bodies that exercise JSON parser limits.
    bodies = [
        "[" * 1500 + "]" * 1500,
        "1" * 5000,
        '{"exception": 1e-999}',
        '{},"coursemetrics: end of body"',
    ]
    responses = [
        make_response(endpoints.ROSTER, None, course_id=n, body=body)
        for n, body in enumerate(bodies)
    ]
    outcomes_df = queries.fetch_responses(
        spark, write_tables(tmp_path, ws_responses=responses)
    )
    assert_rows(
        outcomes_df.select("course_id", "tries", "ok"),
        [(0, 1, True), (1, 1, True), (2, 1, True), (3, 3, False)],
    )


def test_download_sends_required_requests_once_and_resumes(spark, tmp_path):
    recorded_responses = sample_site.replies(1)
    required_requests = {
        (row["wsfunction"], row["params"])
        for row in recorded_responses
        if str(sample_site.LEFT) not in row["params"]
    }
    landing_table = AppendTable(spark, f"{tmp_path}/ws_responses")
    (tmp_path / "course_settings.csv").write_text(
        ",".join(sample_site.settings(1)) + '\n1,"11, 404",12,13,14,15\n'
    )

    def download(responses: list[dict], **options) -> list[tuple]:
        recorded_service = RecordedService(table(spark, "ws_responses", responses))
        attempts_df = run_download(
            read_table(spark, str(tmp_path), "course_settings"),
            recorded_service,
            landing_table,
            NO_DELAY_POLICY,
            **options,
        )
        return collect_sorted_rows(attempts_df.select("wsfunction", "params", "try_no"))

    discussions_request = (endpoints.DISCUSSIONS.function, "forumid=1")
    posts_request = (endpoints.POSTS.function, "discussionid=5")
    initial_attempts = download(
        [
            row
            for row in recorded_responses
            if row["wsfunction"] != discussions_request[0]
        ]
    )
    assert initial_attempts == sorted(
        [(*request, 1) for request in required_requests - {posts_request}]
        + [(*discussions_request, 2), (*discussions_request, 3)]
    )
    assert download(recorded_responses) == sorted(
        [(*discussions_request, 1), (*posts_request, 1)]
    )
    assert (
        read_table(spark, str(tmp_path), "ws_responses").count()
        == len(initial_attempts) + 2
    )
    assert download(recorded_responses, since=datetime.now(timezone.utc)) == sorted(
        (*request, 1) for request in required_requests
    )


def test_crash_recovery_resends_only_the_incomplete_batch(spark, tmp_path):
    request_log = tmp_path / "sent"
    policy = replace(NO_DELAY_POLICY, slice_requests=4, threads_per_task=1, max_tries=1)
    request_log.touch()

    class CrashingService(RecordedService):
        """Log each request and fail the job once `limit` requests have been sent."""

        limit = 10

        def send(self, request, try_no, timeout):
            if len(request_log.read_text().splitlines()) >= self.limit:
                raise RuntimeError("crashed for the test")
            with request_log.open("a") as file:
                file.write(f"{request['wsfunction']} {request['params']}\n")
            return super().send(request, try_no, timeout)

    # Most requests in the second wave fail; even failed requests must not be resent.
    success_prefixes = ("courseid", "forumid", "discussionid")
    recorded_responses = [
        row
        for row in sample_site.replies(1)
        if row["params"].startswith(success_prefixes)
    ]
    settings_df = table(spark, "course_settings", [sample_site.settings(1)])
    landing_table = AppendTable(spark, f"{tmp_path}/out")
    with pytest.raises(PythonException, match="crashed for the test"):
        run_download(
            settings_df,
            CrashingService(table(spark, "ws_responses", recorded_responses)),
            landing_table,
            policy,
        )
    completed_requests = {
        " ".join(request)
        for request in collect_sorted_rows(
            landing_table.read().select("wsfunction", "params")
        )
    }
    assert 5 < len(completed_requests) <= 10

    CrashingService.limit = 100
    attempts_df = run_download(
        settings_df,
        CrashingService(table(spark, "ws_responses", recorded_responses)),
        landing_table,
        policy,
    )
    send_counts = Counter(request_log.read_text().splitlines())
    resent_requests = {request for request in send_counts if send_counts[request] > 1}
    assert (
        0 < len(resent_requests) <= policy.slice_requests
        and not resent_requests & completed_requests
    )
    assert attempts_df.count() == landing_table.read().count() == len(send_counts) == 16


def test_queue_drain_uses_few_spark_jobs_and_is_idempotent(spark, tmp_path):
    responses_df = table(
        spark,
        "ws_responses",
        [make_response(endpoints.ROSTER, [n], course_id=n) for n in range(200)],
    )
    recorded_service = RecordedService(responses_df)
    policy = replace(NO_DELAY_POLICY, slice_requests=5)
    queue = RequestQueue(AppendTable(spark, str(tmp_path)), "all")
    queue.fill(responses_df, recorded_service, policy)
    measurement = measure_jobs(spark, lambda: queue.drain(recorded_service, policy))
    assert 0 < measurement.jobs <= 10
    assert_rows(
        measurement.result.select("course_id", "body"),
        [(n, f"[{n}]") for n in range(200)],
    )
    initial_rows = collect_sorted_rows(measurement.result)
    assert (
        collect_sorted_rows(queue.drain(recorded_service, replace(policy, tasks=3)))
        == initial_rows
    )


def test_replayed_download_fetches_posts_in_third_wave(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        course_settings=[sample_site.settings(n) for n in (0, 1, 2)],
        ws_responses=sample_site.replies(1),
    )
    wave_totals_df = (
        queries.fetch_live_courses(spark, data_dir)
        .groupBy("course_id", "wave")
        .sum("requests", "tries", "answered")
    )
    assert_rows(
        wave_totals_df,
        [
            (1, "lists", 5, 5, 5),
            (1, "records", 10, 10, 10),
            (1, "posts", 1, 1, 1),
            (2, "lists", 5, 15, 0),
        ],
    )


def test_every_attempt_is_either_valid_or_quarantined(spark, awkward_data, tmp_path):
    quarantine_df = quarantine_bad_tries(
        read_table(spark, awkward_data, "ws_responses"), str(tmp_path), SITE
    )
    all_ids_df = quarantine_df.select("response_id").union(
        spark.read.parquet(f"{tmp_path}/good_tries").select("response_id")
    )
    assert_rows(
        all_ids_df,
        collect_sorted_rows(
            run_reference_query(awkward_data, "tries").select(["response_id"])
        ),
    )
    assert not {"params", "body"} & set(quarantine_df.columns)
