"""Send a DataFrame of requests to the web service, in parallel and with retries."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException
from time import sleep
from typing import NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursemetrics.config import TOKEN_ENV_VAR, SettingError
from coursemetrics.sources.json_text import JsonText
from coursemetrics.sources.tables import SCHEMAS

REQUEST_COLUMNS = ["course_id", "wsfunction", "params"]
RESPONSES_SCHEMA = SCHEMAS["ws_responses"] + ", outcome string"

# The learning platform's REST API path and the form fields sent with every call.
REST_PATH = "/webservice/rest/server.php"
TOKEN_FIELD = "wstoken"
FUNCTION_FIELD = "wsfunction"
JSON_FORMAT = {"moodlewsrestformat": "json"}
SITE_INFO_FUNCTION = "core_webservice_get_site_info"

# Yield responses to Spark after this many requests to bound task memory usage.
_REQUESTS_PER_BATCH = 256


class Response(NamedTuple):
    """The result of one attempt. ``http_status`` is None if no response was received."""

    http_status: int | None = None
    body: str | None = None
    error: str | None = None
    response_id: int | None = None

    def is_good(self) -> bool:
        """Check for success using the same criteria as ``replies.parse_responses``, to decide whether to retry."""
        if self.http_status is None or self.http_status >= 400 or self.body is None:
            return False
        try:
            document = JsonText(self.body)
        except ValueError:
            return False
        # Avoid rescanning the body for its members: the key must appear literally or contain a Unicode escape.
        if '"exception"' not in self.body and "\\u" not in self.body:
            return True
        return not document.value(document.members(document.root).get("exception"))


class Service(Protocol):
    """A web service client. It is pickled and shared by multiple threads in each task."""

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Return the requests with any additional columns that ``send`` needs."""

    def send(self, request: dict, try_no: int, timeout: float) -> Response:
        """Make one attempt; may raise ``OSError`` if no response is received."""


@dataclass(frozen=True)
class HttpService:
    """HTTP client for the live service. The token appears only in the form body, never in a row or a URL."""

    base_url: str
    token: str = field(repr=False)

    def __post_init__(self) -> None:
        if not self.token:
            raise SettingError(f"an access token is required; set {TOKEN_ENV_VAR}")
        if not self.base_url.startswith(("https://", "http://")):
            raise SettingError(f"{self.base_url} is not an http or https address")

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests

    def send(self, request: dict, try_no: int, timeout: float) -> Response:
        form = dict(
            pair.partition("=")[::2] for pair in request["params"].split("&") if pair
        )
        form |= {
            TOKEN_FIELD: self.token,
            FUNCTION_FIELD: request["wsfunction"],
            **JSON_FORMAT,
        }
        try:
            response = urlopen(
                self.base_url.rstrip("/") + REST_PATH, urlencode(form).encode(), timeout
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            # Redact the token, since error pages sometimes echo the request.
            return Response(
                response.status,
                response.read().decode(errors="replace").replace(self.token, "[token]"),
            )

    def is_reachable(self, policy: FetchPolicy) -> bool:
        """Check that the service responds and accepts the token; useful before a large download."""
        attempts = _send_with_retries(
            self, policy, {"wsfunction": SITE_INFO_FUNCTION, "params": ""}
        )
        return any(outcome == "answered" for _, outcome in attempts)


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency, timeout and retry settings. At most ``tasks * threads_per_task`` requests are in flight.

    At most ``slice_requests`` requests are sent but uncommitted, which limits how many are resent after a crash.
    """

    tasks: int = 4
    threads_per_task: int = 4
    max_tries: int = 3
    timeout_seconds: float = 60
    pause_seconds: float = 3
    slice_requests: int = 10_000


def send_requests(
    requests: DataFrame, service: Service, policy: FetchPolicy
) -> DataFrame:
    """Return one ``ws_responses`` row per attempt, including failures, for requests prepared by the service.

    ``outcome`` is ``answered`` or ``failed`` for a request's final attempt, and ``retried`` for earlier ones.
    Every action on the result sends the requests, so write it once and read it back, or use a ``RequestQueue``.
    """
    schema = StructType.fromDDL(RESPONSES_SCHEMA)
    partitioned = requests.repartition(policy.tasks, *REQUEST_COLUMNS)
    return partitioned.mapInArrow(
        partial(work_through, service, policy, to_arrow_schema(schema)), schema
    )


def work_through(
    service: Service,
    policy: FetchPolicy,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send one partition's requests for ``send_requests`` and yield the attempts as record batches."""
    with ThreadPoolExecutor(policy.threads_per_task) as pool:
        map_fn = pool.map if policy.threads_per_task > 1 else map
        for batch in batches:
            for start in range(0, len(batch), _REQUESTS_PER_BATCH):
                requests = batch.slice(start, _REQUESTS_PER_BATCH).to_pylist()
                results = map_fn(partial(_rows, service, policy), requests)
                yield pa.RecordBatch.from_pylist(
                    [row for attempts in results for row in attempts], schema
                )


def _rows(service: Service, policy: FetchPolicy, request: dict) -> list[dict]:
    return [
        request
        | response._asdict()
        | {
            "try_no": try_no,
            "fetched_at": datetime.now(timezone.utc),
            "outcome": outcome,
        }
        for try_no, (response, outcome) in enumerate(
            _send_with_retries(service, policy, request), 1
        )
    ]


def _send_with_retries(
    service: Service, policy: FetchPolicy, request: dict
) -> Iterator[tuple[Response, str]]:
    """Yield each response, with an id and its outcome, until one succeeds or retries are exhausted."""
    for try_no in range(1, policy.max_tries + 1):
        if try_no > 1:
            sleep(policy.pause_seconds)
        try:
            response = service.send(request, try_no, policy.timeout_seconds)
        except (OSError, HTTPException) as error:
            response = Response(error=f"{type(error).__name__}: {error}")
        if response.response_id is None:
            response = response._replace(response_id=secrets.randbits(63))
        if response.is_good():
            yield response, "answered"
            return
        yield response, "retried" if try_no < policy.max_tries else "failed"
