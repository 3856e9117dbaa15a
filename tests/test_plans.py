"""Tests for the physical plan properties required to scale to large and skewed data."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.statistics import compute_activity_statistics
from coursemetrics.analysis.summaries import SUMMARY_BUILDERS
from coursemetrics.cli import QUERIES
from coursemetrics.exporting.facts import FACT_BUILDERS
from coursemetrics.exporting.selection import resolve_selection
from coursemetrics.model import ASSIGNMENT, QUIZ
from coursemetrics.operators.joins import lookup_join
from coursemetrics.sources.activity_files import files_in_table
from coursemetrics.sources.endpoints import ENDPOINTS, GRADES
from coursemetrics.sources.export_folder import scan_export_folder
from coursemetrics.sources.replies import get_latest_responses, extract_records
from coursemetrics.sources.tables import read_table
from coursemetrics.storage.store import Store
from coursemetrics.storage.workspace import Stage, materialise
from tests import sample_site
from tests.building import table
from tests.comparing import SITE, get_query_plan


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns read by each scan in the query plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    ]


def capture_query_plans(job: Callable[[Stage], DataFrame]) -> str:
    """Run ``job`` and return the concatenated query plans of its staged DataFrames and its result."""
    plans = []
    result = job(lambda df: plans.append(get_query_plan(df)) or materialise(df))
    return "".join([*plans, get_query_plan(result)])


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with automatic broadcast joins disabled and a 10 KB AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_lookup_join_between_aggregations_allows_aqe_skew_join(cluster_like):
    df = cluster_like.range(0, 300_000, 1, 8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 1000), -1) AS key", "hash(id) AS x"
    )
    means_df = df.groupBy("key").agg(F.avg("x").alias("mean"))
    result = (
        lookup_join(df, means_df, ["key"])
        .groupBy("key")
        .agg(F.expr("count_if(x > mean)"))
    )
    result.collect()
    assert "skew=true" in get_query_plan(result)


@pytest.mark.parametrize(
    "name",
    [
        "activity_heatmap",
        "approx_active_students",
        "assignment_findings",
        "assignment_grades",
        "course_scorecard",
        "deadline_profile",
        "export_changes",
        "practice_before_quiz",
        "resolve_selection",
        "score_histograms",
        "score_rollup",
        "study_sessions",
        "validate_export_files",
    ],
)
def test_reports_avoid_python_udfs_and_unbounded_broadcasts(
    cluster_like, small_data, name
):
    plan = get_query_plan(QUERIES[name](cluster_like, small_data))
    assert not re.search(
        "EvalPython|InArrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert set(re.findall(r"BroadcastExchange \(\d+\)\W+(\w+)", plan)) <= {
        "TakeOrderedAndProject"
    }


@pytest.mark.parametrize(
    "name", ["hardest_quizzes", "scatter_sample", "discussion_response_times"]
)
def test_window_group_limit_is_applied_before_shuffle(cluster_like, small_data, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(QUERIES[name](cluster_like, small_data)),
    )


def test_unused_statistics_are_not_computed(spark, small_data):
    assert get_scanned_columns(QUERIES["time_score_trend"](spark, small_data)) == [
        {"course_id", "cmid", "duration_minutes", "score_pct"}
    ]
    assert len(get_scanned_columns(QUERIES["split_shares"](spark, small_data))) == 4


def test_responses_use_filter_pushdown_and_are_parsed_once_without_udfs(
    spark, small_data
):
    responses_df = read_table(spark, small_data, "ws_responses")
    plans = capture_query_plans(
        lambda stage: extract_records(
            get_latest_responses(responses_df, [GRADES], stage), GRADES
        )
    )
    assert "EqualTo(wsfunction,mod_assign_get_grades)" in plans
    assert plans.count("parseJson(") == plans.count("ws_responses.parquet") == 1
    assert not re.search("Python|Arrow", plans)


def test_small_files_are_parsed_without_shuffle_or_udfs(cluster_like, tmp_path):
    (tmp_path / "quiz_1.csv").write_text("state\nfinished\n")
    plan = get_query_plan(
        scan_export_folder(cluster_like, str(tmp_path), course_id=1).rows(QUIZ)
    )
    assert "Scan binaryFile" in plan and not re.search(
        "hashpartitioning|Python|Arrow", plan
    )


@pytest.mark.parametrize("kind", [QUIZ, ASSIGNMENT])
def test_summary_scans_source_table_once(spark, small_data, kind):
    df = Store(spark, small_data).read(kind)
    plans = capture_query_plans(
        lambda stage: SUMMARY_BUILDERS[kind](
            compute_activity_statistics(df, kind, stage=stage)
        )
    )
    assert plans.count(f"{kind.table}.parquet") == 1


def test_single_kind_export_pushes_down_endpoint_filter(spark, small_data, monkeypatch):
    def raise_with_plan(responses_df: DataFrame, *_):
        raise InterruptedError(get_query_plan(responses_df))

    monkeypatch.setattr(
        "coursemetrics.plans.export.answers_and_failures", raise_with_plan
    )
    with pytest.raises(
        InterruptedError,
        match=r"PushedFilters: .*In\(wsfunction, \[core_course_get_contents,mod_data",
    ):
        QUERIES["export_database_entries"](spark, small_data)


def test_file_selection_prunes_content_column_and_pushes_down_filter(
    cluster_like, small_data
):
    df = files_in_table(read_table(cluster_like, small_data, "export_files")).rows(QUIZ)
    assert sum("content" in columns for columns in get_scanned_columns(df)) == 1
    assert "StringStartsWith(file_name,quiz_)" in get_query_plan(df)
    assert not re.search(r"Aggregate\nInput.*content#", get_query_plan(df))


def test_activity_title_requires_no_extra_scan(spark, small_data):
    assert len(get_scanned_columns(QUERIES["h5p_summary"](spark, small_data))) == 1


@pytest.mark.parametrize(
    ("name", "scans"), [("study_sessions", 5), ("histogram_markers", 6)]
)
def test_skew_handling_adds_no_scans_for_unskewed_data(spark, small_data, name, scans):
    assert len(get_scanned_columns(QUERIES[name](spark, small_data))) == scans


def test_export_records_are_not_broadcast_even_for_small_inputs(spark):
    responses_df = get_latest_responses(
        table(spark, "ws_responses", sample_site.replies(1)), ENDPOINTS
    )
    selection_df = materialise(
        resolve_selection(
            table(spark, "course_settings", [sample_site.settings(1)]), responses_df
        )
    )
    for build_facts in FACT_BUILDERS.values():
        assert "BroadcastExchange" not in get_query_plan(
            build_facts(selection_df, responses_df, SITE)
        )
