"""Parse JSON response bodies in the JVM, using VARIANT to preserve each value's JSON type.

Two kinds of body are *quarantined* for ``long_bodies`` to classify: those too large for a single task to process,
and those that Spark's parser rejects but that may be valid. The parser limits nesting depth and the length of
numbers and keys, and by default it rejects objects with duplicate keys.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.functions import json_fields
from coursemetrics.sources.endpoints import Endpoint

QUARANTINED = "set_aside"
LONG_BODY_BYTES = 2 << 20

# Spark's JSON parser ignores anything after the first value, so each body is parsed as the first element
# of an array. The body was exactly one value if this unguessable sentinel is parsed as the second element.
_END_SENTINEL = secrets.token_hex(16)
# Spark 4.1 decodes VARIANT strings in the JVM's default charset, which on Java 17 is ASCII when no locale
# is set. A third element detects whether the executor corrupts text; see ``_repair_encoding_sql``.
_ENCODING_PROBE = "é"
_BODY_PATH = "$[0]"
_FALSY_JSON_VALUES = """('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')"""


def parse_bodies(
    responses: DataFrame, endpoints: Sequence[Endpoint], with_value: bool = False
) -> DataFrame:
    """Add ``reason`` and ``message`` for failed responses, and one column of parsed records per endpoint.

    Each row holds all of its response's records, so ``first_position`` is 0. If ``with_value`` is set, successful
    responses also include the full body in the VARIANT column ``value``.
    """
    parse_sql = (
        f"""try_parse_json('[' || body || ',"{_END_SENTINEL}","{_ENCODING_PROBE}"]')"""
    )
    within_size_limit = f"octet_length(body) <= {LONG_BODY_BYTES}"
    # The generator blocks predicate pushdown, which prevents filters from parsing the body a second time.
    classified = responses.selectExpr(
        "*", f"explode(array(if({within_size_limit}, {parse_sql}, NULL))) AS reply"
    ).selectExpr(
        "*",
        f"""CASE WHEN http_status IS NULL THEN 'transport'
                 WHEN http_status >= 400 THEN 'http'
                 WHEN NOT {within_size_limit} OR reply IS NULL AND {_may_be_json("body")} THEN '{QUARANTINED}'
                 WHEN NOT try_variant_get(reply, '$[1]', 'string') <=> '{_END_SENTINEL}' THEN 'bad_json'
                 WHEN to_json(try_variant_get(reply, '{_BODY_PATH}.exception')) NOT IN {_FALSY_JSON_VALUES} THEN 'exception'
            END AS reason""",
        f"try_variant_get(reply, '$[2]', 'string') != '{_ENCODING_PROBE}' AS garbled",
    )
    message_sql = _repair_encoding_sql(
        json_fields.text.sql(f"try_variant_get(reply, '{_BODY_PATH}.message')"),
        ["'$.message'"],
    )
    return classified.selectExpr(
        "* EXCEPT (reply, garbled)",
        f"CASE reason WHEN 'transport' THEN error WHEN 'exception' THEN {message_sql} END AS message",
        "0 AS first_position",
        *(
            f"CASE WHEN reason IS NULL AND wsfunction = '{endpoint.function}' THEN {_record_list_sql(endpoint)} END AS {endpoint.name}"
            for endpoint in endpoints
        ),
        *(
            [
                f"CASE WHEN reason IS NULL THEN variant_get(reply, '{_BODY_PATH}') END AS value"
            ]
            if with_value
            else []
        ),
    ).withColumn("message", mask_numbers("message"))


def mask_numbers(column: str) -> Column:
    """Replace every number in a message column with ``#``, since any of them could be a user id."""
    return F.regexp_replace(column, "[0-9]+", "#")


def _may_be_json(text_sql: str) -> str:
    """Build a heuristic SQL predicate for text that may be valid, untruncated JSON.

    Ignoring strings and literals, the text must contain only JSON characters and have balanced brackets.
    """
    stripped_sql = (
        rf"""regexp_replace({text_sql}, r'"(?:[^"\\]++|\\.)*+"|true|false|null', '0')"""
    )
    is_balanced = f"length(translate({stripped_sql}, '[{{', '')) = length(translate({stripped_sql}, ']}}', ''))"
    return (
        rf"({stripped_sql} RLIKE r'^\s*+[-+.,:0-9\[\]{{}}\sEe]++\z' AND {is_balanced})"
    )


def _record_list_sql(endpoint: Endpoint) -> str:
    """Build SQL that extracts typed records from ``reply``. An unexpected structure gives an empty array."""
    outer_key, *inner_keys = endpoint.path
    roots = [
        f".{outer_key}" if outer_key else "",
        *([""] if endpoint.or_bare_list else []),
    ]
    path_template, index_args = (
        (f"[%s].{inner_keys[0]}[%s]", "parent_no, record_no")
        if inner_keys
        else ("[%s]", "record_no")
    )

    field_exprs = {
        name: field.sql(f"record.`{name}`") for name, field in endpoint.fields.items()
    }
    for name, field in endpoint.fields.items():
        if field is json_fields.text:
            json_paths = [
                f"format_string('${root}{path_template}.{name}', {index_args})"
                for root in roots
            ]
            field_exprs[name] = _repair_encoding_sql(field_exprs[name], json_paths)
    if endpoint.parent_id:
        field_exprs[endpoint.parent_id] = json_fields.integer.sql(
            f"parent.`{endpoint.parent_id}`"
        )
    record_sql = (
        "struct("
        + ", ".join(f"{expr} AS `{name}`" for name, expr in field_exprs.items())
        + ")"
    )

    def typed_records_sql(array_sql: str) -> str:
        """Build SQL that converts an array to typed records. Non-object elements parse as null and are dropped."""
        lambda_sql = (
            f"(record, record_no) -> CASE WHEN record IS NOT NULL THEN {record_sql} END"
        )
        return f"array_compact(transform(ifnull({array_sql}, array()), {lambda_sql}))"

    schema = (
        "struct<" + ", ".join(f"`{name}`: variant" for name in endpoint.fields) + ">"
    )
    if inner_keys:
        parent_field = (
            f", `{endpoint.parent_id}`: variant" if endpoint.parent_id else ""
        )
        schema = f"struct<`{inner_keys[0]}`: array<{schema}>{parent_field}>"
    root_arrays_sql = ", ".join(
        f"try_variant_get(reply, '{_BODY_PATH}{root}', 'array<{schema}>')"
        for root in roots
    )
    if inner_keys:
        return f"flatten(transform(coalesce({root_arrays_sql}, array()), (parent, parent_no) -> {typed_records_sql(f'parent.`{inner_keys[0]}`')}))"
    return typed_records_sql(f"coalesce({root_arrays_sql})")


def _repair_encoding_sql(text_sql: str, json_paths: Sequence[str]) -> str:
    """Wrap ``text_sql`` to re-read the value from the raw body at ``json_paths`` if the executor decoded it incorrectly."""
    fallback_sql = ", ".join(f"get_json_object(body, {path})" for path in json_paths)
    return rf"if(garbled AND ({text_sql}) RLIKE r'\P{{ASCII}}', coalesce({fallback_sql}), {text_sql})"
