"""Parse raw API responses, deduplicate them and extract their records.

Each row of ``ws_responses`` is one request attempt. An attempt is successful if its HTTP status is below
400 and its body is a single JSON value that reports no exception. A request is identified by its course,
function and requested ids (``item_id``, ``user_id``); its latest successful response is the one used.

Each body is parsed once, in the task that reads it. Only the declared record fields are retained, in a
column named after the endpoint, so people's names and messages are never shuffled or stored.
The exception is a body deferred to the fallback parser, which is staged in full.

The records of a large response are split into *slices*: rows with different ``first_position`` values.
The slice at position 0 represents the response; a regular response has only that slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.config import Site
from coursemetrics.operators.joins import (
    lookup_join,
    semi_join,
    with_shuffle_hint,
    union_all,
    anti_join,
)
from coursemetrics.operators.ranking import last_per_key
from coursemetrics.session import shuffle_partitions
from coursemetrics.sources.bodies import QUARANTINED, parse_bodies
from coursemetrics.sources.endpoints import ENDPOINTS, Endpoint
from coursemetrics.sources.long_bodies import parse_in_slices
from coursemetrics.storage.workspace import Stage, materialise, stage_and_observe

REQUEST_KEY = ["wsfunction", "course_id", "item_id", "user_id"]
RECENCY_COLUMNS = ["fetched_at", "response_id"]

_IS_DEFERRED = f"reason <=> '{QUARANTINED}'"


def with_request_ids(requests: DataFrame) -> DataFrame:
    """Add ``item_id`` and ``user_id`` from ``params``; null where absent or not an integer."""
    return requests.withColumns(
        {
            "item_id": _extract_int_parameter(
                {endpoint.function: endpoint.item_parameter for endpoint in ENDPOINTS}
            ),
            "user_id": _extract_int_parameter(
                {endpoint.function: endpoint.user_parameter for endpoint in ENDPOINTS}
            ),
        }
    )


def parse_responses(
    responses: DataFrame, endpoints: Sequence[Endpoint] = ()
) -> DataFrame:
    """Add the request ids, the failure ``reason`` and ``message``, and the endpoints' records, in slices.

    ``reason`` is null on success, else ``transport``, ``http``, ``bad_json`` or ``exception``. Nothing is
    written, so ``responses`` may be a stream. However, the fallback parser rescans the input, which
    ``parse_and_stage_responses`` avoids.
    """
    parsed = parse_bodies(with_request_ids(responses), endpoints)
    null_record_columns = {
        endpoint.name: F.lit(None).cast(parsed.schema[endpoint.name].dataType)
        for endpoint in endpoints
    }
    deferred = parsed.filter(_IS_DEFERRED).withColumns(null_record_columns)
    return parsed.filter(f"NOT {_IS_DEFERRED}").unionByName(
        parse_in_slices(deferred, endpoints)
    )


def parse_and_stage_responses(
    responses: DataFrame,
    endpoints: Sequence[Endpoint] = (),
    keep: Sequence[str] = (),
    stage: Stage = materialise,
) -> DataFrame:
    """Single-pass ``parse_responses`` that carries over only the request key, recency and ``keep`` columns."""
    jvm_parsed, slices = _parse_with_fallback(
        responses, endpoints, keep, lambda tries: tries, stage
    )
    return (
        jvm_parsed
        if slices is None
        else jvm_parsed.unionByName(_deduplicate_and_repartition(slices))
    )


def filter_by_endpoints(
    responses: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Filter responses to the given endpoints, using a predicate that is pushed down to the scan."""
    return responses.filter(
        F.col("wsfunction").isin([endpoint.function for endpoint in endpoints])
    )


def get_latest_responses(
    responses: DataFrame, endpoints: Sequence[Endpoint], stage: Stage = materialise
) -> DataFrame:
    """Stage and return the latest successful response for each request to the given endpoints."""
    return answers_and_failures(
        filter_by_endpoints(responses, endpoints), endpoints, stage
    ).filter("reason IS NULL")


def answers_and_failures(
    responses: DataFrame, endpoints: Sequence[Endpoint], stage: Stage = materialise
) -> DataFrame:
    """Stage each request's latest successful response (null ``reason``) and all distinct failures in one pass."""
    jvm_parsed, slices = _parse_with_fallback(
        responses, endpoints, (), _deduplicate_responses, stage
    )
    if slices is None:
        return jvm_parsed
    first_slices = slices.filter("first_position = 0")
    reconciled = _deduplicate_responses(
        semi_join(jvm_parsed, first_slices, REQUEST_KEY).unionByName(first_slices)
    )
    return stage(
        union_all(
            [
                anti_join(jvm_parsed, first_slices, REQUEST_KEY),
                reconciled,
                _get_remaining_slices(slices, reconciled),
            ]
        )
    )


def stream_latest_responses(
    responses: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Emit each successfully parsed slice that is the latest so far in the stream for its request and position.

    A response superseded by a shorter one leaves orphaned slices in the output; ``drop_orphaned_slices`` removes them.
    """
    # In a stream, the current timestamp is the micro-batch timestamp. Among duplicates, keep the first to arrive.
    arrival_priority = -F.unix_micros(F.current_timestamp())
    successful = parse_responses(
        filter_by_endpoints(responses, endpoints), endpoints
    ).filter("reason IS NULL")
    slices = successful.select(
        *REQUEST_KEY,
        *RECENCY_COLUMNS,
        "first_position",
        *(endpoint.name for endpoint in endpoints),
    )
    slice_key = [*REQUEST_KEY, "first_position"]
    order_columns = [*RECENCY_COLUMNS, "earliness"]
    latest_slices = last_per_key(
        slices.withColumn("earliness", arrival_priority), slice_key, order_columns
    )
    return latest_slices.filter(F.col("earliness") == arrival_priority).drop(
        "earliness"
    )


def drop_orphaned_slices(slices: DataFrame) -> DataFrame:
    """Drop the slices of responses whose first slice is missing."""
    first_slices = slices.filter("first_position = 0")
    return first_slices.unionByName(_get_remaining_slices(slices, first_slices))


def get_quarantine_records(parsed_responses: DataFrame, site: Site) -> DataFrame:
    """Return the failed attempts, without parameters, bodies or raw user ids."""
    recovered = (
        parsed_responses.filter("reason IS NULL")
        .selectExpr(*REQUEST_KEY, "true AS recovered")
        .distinct()
    )
    return lookup_join(
        parsed_responses.filter("reason IS NOT NULL"),
        with_shuffle_hint(recovered),
        REQUEST_KEY,
        "left",
    ).select(
        "response_id",
        "course_id",
        "wsfunction",
        "reason",
        "message",
        site.code("user_id").alias("anon_user"),
        F.isnotnull("recovered").alias("recovered"),
    )


def get_record_slices(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one endpoint's response slices, each with its ``records`` array."""
    endpoint_responses = responses.filter(F.col("wsfunction") == endpoint.function)
    return endpoint_responses.selectExpr(
        *REQUEST_KEY[1:], "response_id", "first_position", f"{endpoint.name} AS records"
    )


def summarise_responses(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per response from the endpoint, with a ``has_records`` flag."""
    first_slices = get_record_slices(responses, endpoint).filter("first_position = 0")
    return first_slices.selectExpr(
        "* EXCEPT (first_position, records)", "size(records) > 0 AS has_records"
    )


def extract_records(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per record, with its request ids and its ``position`` in the response."""
    return explode_records(get_record_slices(responses, endpoint)).selectExpr(
        "* EXCEPT (record)", "record.*"
    )


def explode_records(slices: DataFrame) -> DataFrame:
    """Explode each slice's ``records`` into one row per ``record``, with its ``position`` in the response."""
    exploded = slices.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (position, record)"
    )
    return exploded.withColumn("position", F.expr("first_position + position")).drop(
        "first_position"
    )


def _parse_with_fallback(
    responses: DataFrame,
    endpoints: Sequence[Endpoint],
    keep: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    stage: Stage,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the JVM-parsed attempts after ``transform``, and the slices of any deferred attempts (else ``None``).

    The staging pass retains and counts the deferred bodies, so the Python fallback parser runs only for those.
    """
    columns = [
        *REQUEST_KEY,
        *RECENCY_COLUMNS,
        *keep,
        "reason",
        "message",
        "first_position",
        *(endpoint.name for endpoint in endpoints),
    ]
    parsed = parse_bodies(with_request_ids(responses), endpoints)
    attempts = transform(
        parsed.selectExpr(*columns, f"if({_IS_DEFERRED}, body, NULL) AS body")
    )
    attempts, deferred_count = stage_and_observe(stage, attempts, F.count("body"))
    slices = (
        stage(parse_in_slices(attempts.filter(_IS_DEFERRED), endpoints).drop("body"))
        if deferred_count
        else None
    )
    return attempts.filter(f"NOT {_IS_DEFERRED}").drop("body"), slices


def _deduplicate_responses(tries: DataFrame) -> DataFrame:
    """Keep each request's latest successful attempt and one row per failed or deferred attempt."""
    with_failure_key = tries.selectExpr(
        "*", "if(reason IS NULL, NULL, response_id) AS failure"
    )
    return last_per_key(
        with_failure_key, [*REQUEST_KEY, "failure"], RECENCY_COLUMNS
    ).drop("failure")


def _get_remaining_slices(slices: DataFrame, first_slices: DataFrame) -> DataFrame:
    return _deduplicate_and_repartition(
        semi_join(slices.filter("first_position > 0"), first_slices, ["response_id"])
    )


def _deduplicate_and_repartition(slices: DataFrame) -> DataFrame:
    """Deduplicate slices and distribute them evenly across the shuffle partitions."""
    key = ["response_id", "first_position"]
    return slices.repartition(
        shuffle_partitions(slices.sparkSession), *key
    ).dropDuplicates(key)


def _extract_int_parameter(parameter_by_function: dict[str, str | None]) -> Column:
    """Extract the integer parameter that ``parameter_by_function`` specifies for the row's ``wsfunction``."""
    cases = " ".join(
        rf"WHEN '{function}' THEN regexp_extract(params, r'(?:^|&)\Q{name}\E=(-?[0-9]+)(?:&|\z)')"
        for function, name in parameter_by_function.items()
        if name
    )
    return F.expr(f"try_cast(CASE wsfunction {cases} END AS bigint)")
