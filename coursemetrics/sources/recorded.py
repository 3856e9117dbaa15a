"""Replay stored responses to dry-run a download without putting load on the live service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.operators.joins import semi_join
from coursemetrics.operators.ranking import top_per_key
from coursemetrics.sources.replies import RECENCY_COLUMNS, REQUEST_KEY, with_request_ids
from coursemetrics.sources.service import REQUEST_COLUMNS, FetchPolicy, Response

# Sorting by the hash first avoids nearly all struct comparisons.
_KEY_COLUMNS = ["key_hash", "key"]


class RecordedService:
    """A ``Service`` that returns a request's n-th recorded response on attempt n, and times out when none are left.

    Requests are matched on their exact text or, with ``by_ids``, only on the requested ids.
    Recorded responses reach the tasks through a join, so the recording can be of any size.
    """

    def __init__(
        self,
        responses: DataFrame,
        max_tries: int = FetchPolicy.max_tries,
        by_ids: bool = False,
    ):
        self.responses = responses
        self.max_tries = max_tries
        self.by_ids = by_ids

    def __getstate__(self) -> dict:
        """Pickle no state; tasks get everything they need from their input rows."""
        return {}

    def prepare(self, requests: DataFrame) -> DataFrame:
        # Each wave calls only some of the service's few functions, so filter first to avoid shuffling unused bodies.
        responses = semi_join(
            self.responses,
            F.broadcast(requests.select("wsfunction").distinct()),
            ["wsfunction"],
        )
        attempts = (
            self._with_key(responses)
            .select(*_KEY_COLUMNS, "fetched_at", *Response._fields)
            .distinct()
        )
        recorded = (
            top_per_key(attempts, _KEY_COLUMNS, RECENCY_COLUMNS, self.max_tries)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("place", *Response._fields))
                ).alias("recorded")
            )
        )
        return (
            self._with_key(requests)
            .join(recorded, _KEY_COLUMNS, "left")
            .select(*REQUEST_COLUMNS, "recorded")
        )

    def send(self, request: dict, try_no: int, timeout: float) -> Response:
        recorded = request["recorded"] or []
        if try_no > len(recorded):
            raise TimeoutError(f"no reply within {timeout:g} s")
        return Response(*(recorded[try_no - 1][name] for name in Response._fields))

    def _with_key(self, requests: DataFrame) -> DataFrame:
        if self.by_ids:
            keyed = with_request_ids(requests).withColumn("key", F.struct(*REQUEST_KEY))
        else:
            keyed = requests.withColumn("key", F.struct(*REQUEST_COLUMNS))
        return keyed.withColumn("key_hash", F.xxhash64("key"))
