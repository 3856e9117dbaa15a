"""Profile API response fields and types to detect schema drift. Exports read drifted fields as null."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.functions.json_fields import text
from coursemetrics.sources.bodies import QUARANTINED, parse_bodies
from coursemetrics.sources.json_text import TYPE_BY_FIRST_CHAR, JsonText
from coursemetrics.storage.workspace import Stage, stage_and_observe

# Maximum traversal depth in the JVM. Deeper bodies fall back to the Python UDF, so this does not affect results.
_MAX_DEPTH = 16

_FIELD_COUNTS_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "json_type": pa.string(), "n": pa.int64()})
)


def reply_field_profile(responses: DataFrame, stage: Stage) -> DataFrame:
    """Profile all successful responses by web service function, JSON path and JSON type.

    Returns value, response and course counts, and first and last seen times, for paths such as
    ``$.attempts[].id``. Each response is reduced to its field counts map-side, so deduplication shuffles
    counts instead of bodies, except for those that need the Python fallback.
    """
    parsed = parse_bodies(responses, (), with_value=True).filter(
        f"reason IS NULL OR reason = '{QUARANTINED}'"
    )
    # The JVM may corrupt non-ASCII field names; see ``coursemetrics.sources.bodies``.
    needs_fallback_sql = r"reason IS NOT NULL OR size(walk.open) > 0 OR array_join(walk.seen.path, '') RLIKE r'\P{ASCII}'"
    traversed = parsed.selectExpr(
        "*", f"{_traverse_json_sql('value')} AS walk"
    ).selectExpr("*", f"{needs_fallback_sql} AS unsure")
    profiles = traversed.selectExpr(
        "response_id",
        "wsfunction",
        "course_id",
        "fetched_at",
        f"if(unsure, NULL, {_count_fields_sql('walk.seen')}) AS fields",
        "if(unsure, body, NULL) AS body",
    )
    profiles, fallback_count = stage_and_observe(
        stage, profiles.dropDuplicates(["response_id"]), F.count("body")
    )
    if fallback_count:
        count_fields_udf = F.arrow_udf(
            _count_fields, profiles.schema["fields"].dataType
        )
        profiles = profiles.union(
            profiles.filter("body IS NOT NULL").withColumn(
                "fields", count_fields_udf("body")
            )
        )
    return (
        profiles.selectExpr("wsfunction", "course_id", "fetched_at", "inline(fields)")
        .groupBy("wsfunction", "path", "json_type")
        .agg(
            F.expr("sum(n) AS n_values"),
            F.expr("count(*) AS replies"),
            F.expr("count(DISTINCT course_id) AS courses"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
    )


def _traverse_json_sql(root: str) -> str:
    """Build SQL for a breadth-first traversal of a JSON value.

    In the result, ``seen`` holds each visited node's path and type, and ``open`` holds the unvisited
    frontier at the depth limit.
    """

    def build_node_sql(path: str, value: str) -> str:
        type_exprs = {
            first_char: f"'{name}'" for first_char, name in TYPE_BY_FIRST_CHAR.items()
        }
        # Numbers that overflow a double are also serialised in quotes.
        type_exprs['"'] = (
            f"if(schema_of_variant({value}) = 'STRING', 'string', 'number')"
        )
        when_clauses = " ".join(
            f"WHEN '{first_char}' THEN {type_expr}"
            for first_char, type_expr in type_exprs.items()
        )
        json_type = f"CASE left(to_json({value}), 1) {when_clauses} ELSE 'number' END"
        return f"struct({path} AS path, {json_type} AS json_type, {value} AS value)"

    member_sql = build_node_sql("above.path || '.' || member.key", "member.value")
    element_sql = build_node_sql("above.path || '[]'", "element")
    children_sql = f"""CASE above.json_type
        WHEN 'object' THEN transform(map_entries(cast(above.value AS map<string, variant>)), member -> {member_sql})
        WHEN 'array' THEN transform(cast(above.value AS array<variant>), element -> {element_sql})
        ELSE array() END"""
    next_state_sql = f"""struct(flatten(transform(state.open, above -> {children_sql})) AS open,
        state.seen || transform(state.open, each -> struct(each.path AS path, each.json_type AS json_type)) AS seen)"""
    empty_array_sql = "cast(array() AS array<struct<path: string, json_type: string>>)"
    initial_state_sql = f"""struct(array({build_node_sql("'$'", root)}) AS open, {empty_array_sql} AS seen)"""
    return f"aggregate(sequence(1, {_MAX_DEPTH}), {initial_state_sql}, (state, level) -> if(size(state.open) = 0, state, {next_state_sql}))"


def _count_fields_sql(fields_sql: str) -> str:
    """Build SQL that counts (as ``n``) each distinct path and type by run-length encoding the sorted array."""
    run_ends_sql = "array_compact(transform(ordered, (each, at) -> if(each <=> get(ordered, at + 1), NULL, at)))"
    run_sql = """struct(ordered[last].path AS path, ordered[last].json_type AS json_type,
        bigint(last - ifnull(get(ends, number - 1), -1)) AS n)"""
    runs_sql = f"transform(array({run_ends_sql}), ends -> transform(ends, (last, number) -> {run_sql}))[0]"
    return f"transform(array(sort_array({fields_sql})), ordered -> {runs_sql})[0]"


def _count_fields(bodies: pa.Array) -> pa.Array:
    return pa.array([_fields(body.as_py()) for body in bodies], _FIELD_COUNTS_TYPE)


def _fields(body: str) -> list[tuple[str, str, int]]:
    try:
        document = JsonText(body)
    except ValueError:
        return []
    if document.value(document.members(document.root).get("exception")):
        return []
    counts, stack = Counter(), [("$", document.root)]
    while stack:
        path, node = stack.pop()
        counts[path, document.type_of(node)] += 1
        stack += [
            (f"{path}.{text.of(name)}", member)
            for name, member in document.members(node).items()
        ]
        stack += [(f"{path}[]", element) for element in document.elements(node)]
    return [(*field, count) for field, count in counts.items()]
