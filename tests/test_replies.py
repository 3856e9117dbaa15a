"""Tests for response parsing: validation, selecting the latest valid response, and record extraction."""

import json
import os
import subprocess
import sys
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import coursemetrics
from coursemetrics.queries import replies as queries
from coursemetrics.session import map_concurrently
from coursemetrics.sources import endpoints
from coursemetrics.sources.endpoints import ENDPOINTS
from coursemetrics.sources.replies import (
    get_latest_responses,
    parse_responses,
    extract_records,
)
from coursemetrics.sources.service import Response
from coursemetrics.sources.tables import read_table
from tests import sample_site
from tests.building import make_response, table, write_tables
from tests.comparing import assert_query_equals_its_sql, assert_rows


def test_classifies_response_failure_reason(spark):
    # Synthetic response bodies, deliberately malformed.
    valid = [
        "null",
        "[]",
        " 1 ",
        '{"a": 1, "a": 2}',
        '{"exception": 0.0}',
        '{"exception": {}}',
        '[{"exception": "e"}]',
    ]
    bad_json = [
        None,
        "",
        "oops",
        "{} x",
        "1] x",
        "1, 2",
        '{"a": 1',
        "NaN",
        "{'a': 1}",
        "[1,]",
    ]
    bad_json += [
        '{},"coursemetrics: end of body"',
        "[" * 50_000 + "1,]" + "]" * 49_999,
        "[" + "1," * 1000,
    ]
    valid += ["[" * 50_000 + '"]"' + "]" * 50_000, "9" * 5000]
    exceptions = [
        '{"exception": "e"}',
        '{"exception": "false"}',
        '{"exception": null, "exception": true}',
    ]
    exceptions.append('{"exception": ' + '{"cause": ' * 2000 + "0" + "}" * 2001)
    expected = [(200, body, None) for body in valid] + [
        (200, body, "bad_json") for body in bad_json
    ]
    expected += [(200, body, "exception") for body in exceptions] + [
        (None, "[]", "transport"),
        (400, "oops", "http"),
    ]
    responses = [
        make_response(endpoints.ROSTER, None, http_status=status, body=body)
        for status, body, _ in expected
    ]
    assert_rows(
        parse_responses(table(spark, "ws_responses", responses)).select(
            "http_status", "body", "reason"
        ),
        expected,
    )
    assert all(
        Response(status, body).is_good() == (reason is None)
        for status, body, reason in expected
    )


def test_extracts_records_from_response_exceeding_parser_limits(spark):
    posts = [
        {"id": 1, "subject": "Übung", "message": "x" * 20_100_000},
        {"id": 2, "subject": "y" * 20_100_000 + "é"},
    ]
    latest_df = get_latest_responses(
        table(spark, "ws_responses", [make_response(endpoints.POSTS, posts)]),
        [endpoints.POSTS],
    )
    records_df = extract_records(latest_df, endpoints.POSTS).selectExpr(
        "id", "length(subject)", "right(subject, 5)"
    )
    assert_rows(records_df, [(1, 5, "Übung"), (2, 20_100_001, "yyyyé")])


def test_extracts_all_records_when_declared_fields_exceed_variant_size_limit(spark):
    record_sql = """'{"id": 1, "subject": "' || repeat('x', 14000) || '"}'"""
    body = F.expr(
        f"'[' || repeat({record_sql} || ',', 9999 * try_no) || {record_sql} || ']'"
    )
    responses_df = (
        table(spark, "ws_responses", [make_response(endpoints.POSTS, None)])
        .repartition(1)
        .withColumn("body", body)
    )
    records_df = extract_records(
        get_latest_responses(responses_df, [endpoints.POSTS]), endpoints.POSTS
    )
    assert records_df.selectExpr("count(*)", "sum(length(subject))").first() == (
        10_000,
        140_000_000,
    )


def test_million_records_keep_positions_and_are_distributed_across_partitions(
    spark, tmp_path
):
    roster = [{"id": n} for n in range(1_000_000)]
    roster[5000:5000] = [None, "no record"]
    input_dir = write_tables(
        tmp_path, ws_responses=[make_response(endpoints.ROSTER, roster)]
    )
    records_df = extract_records(
        get_latest_responses(
            read_table(spark, input_dir, "ws_responses"), [endpoints.ROSTER]
        ),
        endpoints.ROSTER,
    )
    counts = (
        records_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(records_df.id == records_df.position))
        .collect()
    )
    assert sum(row[1] for row in counts) == sum(row[2] for row in counts) == 1_000_000
    assert (
        len(counts) >= min(spark.sparkContext.defaultParallelism, 4)
        and max(row[1] for row in counts) < 600_000
    )


def test_fallback_parser_matches_jvm_parser_on_edge_cases(spark, awkward_data):
    def collect_parsed(df) -> list[dict]:
        return (
            parse_responses(df, ENDPOINTS)
            .drop("body")
            .toArrow()
            .sort_by("response_id")
            .to_pylist()
        )

    # Spark's parser rejects duplicate keys, so adding them sends every body containing an object to the fallback parser.
    responses_df = read_table(spark, awkward_data, "ws_responses")
    duplicate_keys_df = responses_df.withColumn(
        "body", F.expr("""replace(body, '{"', '{"_": 1, "_": 2, "')""")
    )
    assert collect_parsed(duplicate_keys_df) == collect_parsed(responses_df)


def test_large_responses_are_ranked_with_regular_ones_and_deduplicated(spark, tmp_path):
    responses = [*sample_site.replies(1), *sample_site.make_large_responses(1)]
    input_dir = write_tables(
        tmp_path,
        course_settings=[sample_site.settings(1)],
        ws_responses=responses + responses[-3:],
    )
    query_names = "attempt_history export_quiz_attempts quarantine_responses quiz_participation reply_field_profile"
    map_concurrently(
        spark,
        partial(assert_query_equals_its_sql, spark, input_dir),
        [*query_names.split(), "service_health"],
    )


def test_field_profile_counts_values_at_any_depth_by_decoded_path(spark, tmp_path):
    bodies = [
        '{"a": 1, "a": [null, "2"], "A b": {}}',
        '{"a.b": true, "a": {"b": false}}',
        '{"\\u00e9": 1e999}',
        "null",
    ]
    responses = [
        make_response(endpoints.ROSTER, None, body=body)
        for body in [*bodies, "[" * 1200 + "]" * 1200, '{"a": 1e999}']
    ]
    profile_df = queries.reply_field_profile(
        spark, write_tables(tmp_path, ws_responses=responses * 2)
    )
    expected = [("$", "object", 4, 4), ("$", "null", 1, 1), ("$.a.b", "boolean", 2, 1)]
    types_seen_once = {
        "$.a": ["array", "object", "number"],
        "$.a[]": ["null", "string"],
        "$.A b": ["object"],
        "$.é": ["number"],
    }
    types_seen_once |= {"$" + "[]" * depth: ["array"] for depth in range(1200)}
    expected += [
        (path, json_type, 1, 1)
        for path in types_seen_once
        for json_type in types_seen_once[path]
    ]
    assert_rows(profile_df.select("path", "json_type", "n_values", "replies"), expected)


def test_numbers_in_messages_are_masked(spark):
    responses = [
        make_response(
            endpoints.ROSTER,
            {"exception": "e", "message": "User 770009 is not in course 4."},
        ),
        make_response(
            endpoints.ROSTER, None, http_status=None, error="no route to 10.0.0.1"
        ),
    ]
    messages_df = parse_responses(table(spark, "ws_responses", responses)).select(
        "message"
    )
    assert_rows(
        messages_df, [("User # is not in course #.",), ("no route to #.#.#.#",)]
    )


def test_selects_latest_valid_response_ignoring_non_key_params(spark):
    responses = [
        make_response(
            endpoints.ENTRIES,
            {"entries": [{"id": 2}]},
            params="page=1&databaseid=07",
            minute=2,
        ),
        make_response(
            endpoints.ENTRIES, {"entries": [{"id": 1}]}, params="databaseid=7", minute=1
        ),
        make_response(
            endpoints.ENTRIES,
            {"entries": [{"id": 3}]},
            params="databaseid=7",
            minute=3,
            http_status=500,
        ),
        make_response(endpoints.ENTRIES, [{"id": 4}], params="databaseid=8"),
    ]
    latest_df = get_latest_responses(
        table(spark, "ws_responses", responses), [endpoints.ENTRIES]
    )
    assert_rows(
        extract_records(latest_df, endpoints.ENTRIES).select("item_id", "id"), [(7, 2)]
    )


def test_field_with_wrong_type_is_parsed_as_null(spark):
    payload = [
        {"id": "007", "name": "", "grade": 2},
        "no record",
        {"id": -1, "name": 5, "grade": "2"},
        {"id": 5.0, "Name": "x", "grade": True},
        {"id": "-1", "name": ["x"], "grade": 1e-3},
    ]
    latest_df = get_latest_responses(
        table(spark, "ws_responses", [make_response(endpoints.QUIZZES, payload)]),
        [endpoints.QUIZZES],
    )
    records_df = extract_records(latest_df, endpoints.QUIZZES).select(
        "position", "id", "name", "grade"
    )
    assert_rows(
        records_df,
        [
            (0, 7, "", 2.0),
            (1, -1, None, None),
            (2, None, None, None),
            (3, None, None, 0.001),
        ],
    )


def test_preserves_unicode_names_when_jvm_default_charset_is_ascii(tmp_path):
    payload = [None, {"id": 1, "name": "Übung 練習 🧪"}]
    responses = [
        make_response(endpoints.QUIZZES, {"quizzes": payload}),
        make_response(
            endpoints.DATABASES, None, body=json.dumps(payload, ensure_ascii=False)
        ),
        make_response(
            endpoints.ASSIGNMENTS, {"courses": [{}, {"assignments": payload}]}
        ),
    ]
    input_dir = write_tables(tmp_path, ws_responses=responses)
    env_overrides = {
        "JAVA_TOOL_OPTIONS": f"{os.environ.get('JAVA_TOOL_OPTIONS', '')} -Dfile.encoding=US-ASCII",
        "PYTHONPATH": os.pathsep.join(
            [str(Path(coursemetrics.__file__).parents[1]), *sys.path]
        ),
    }
    command = [
        sys.executable,
        "-m",
        "coursemetrics",
        "query",
        "activity_settings",
        "--input",
        input_dir,
        "--output",
        ".",
    ]
    subprocess.run(
        command, cwd=tmp_path, env=os.environ | env_overrides, check=True, timeout=600
    )
    assert_rows(
        pq.read_table(tmp_path / "activity_settings", columns=["activity_name"]),
        [("Übung 練習 🧪",)] * 3,
    )
