"""Queries that run the analysis job or derive chart data and findings directly from the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemetrics.analysis import chart_data, findings, summaries
from coursemetrics.analysis.rows import union_measures
from coursemetrics.analysis.statistics import (
    compute_activity_statistics,
    compute_basic_statistics,
    compute_value_statistics,
)
from coursemetrics.model import (
    ASSIGNMENT,
    CHARTED_KINDS,
    DATABASE,
    FORUM,
    H5P,
    KINDS,
    GRADED_KINDS,
    QUIZ,
    Kind,
)
from coursemetrics.operators.joins import union_all
from coursemetrics.plans.analysis import Report, build_activity_index, run_analysis
from coursemetrics.plans.charts import render_charts
from coursemetrics.sources.activity_files import files_in_table
from coursemetrics.sources.tables import read_table
from coursemetrics.storage.csv_files import write_posts_per_user_csv
from coursemetrics.storage.folders import publishing
from coursemetrics.storage.store import Store
from coursemetrics.storage.workspace import materialise, make_temp_path


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and analyse new files of all kinds, returning one row per activity with its generated charts."""
    return build_activity_index(_analyse_kinds(spark, data_dir, *KINDS))


def analyse_quizzes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new quiz files and summarise attempts, students, scores, pass rate and duration per quiz."""
    return _analyse_kinds(spark, data_dir, QUIZ)[QUIZ]["summary"]


def analyse_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new assignment files and summarise submissions, students, grades and timeliness per assignment."""
    return _analyse_kinds(spark, data_dir, ASSIGNMENT)[ASSIGNMENT]["summary"]


def analyse_h5p(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new H5P files and summarise passes, failures and pass rate per H5P activity."""
    return _analyse_kinds(spark, data_dir, H5P)[H5P]["summary"]


def analyse_forums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new forum files and count posts, active contributors and single-post contributors per forum."""
    return _analyse_kinds(spark, data_dir, FORUM)[FORUM]["summary"]


def analyse_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new database activity files and return each activity's name and entry count."""
    return _analyse_kinds(spark, data_dir, DATABASE)[DATABASE]["summary"]


def quiz_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored quiz without ingesting files or writing output."""
    return summaries.quiz_summary(_read_activity_statistics(spark, data_dir, QUIZ))


def assignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored assignment without ingesting files or writing output."""
    return summaries.assignment_summary(
        _read_activity_statistics(spark, data_dir, ASSIGNMENT)
    )


def h5p_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored H5P activity without ingesting files or writing output."""
    return summaries.h5p_summary(_read_basic_statistics(spark, data_dir, H5P))


def forum_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored forum without ingesting files or writing output."""
    return summaries.forum_summary(_read_basic_statistics(spark, data_dir, FORUM))


def database_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored database activity without ingesting files or writing output."""
    return summaries.database_summary(_read_basic_statistics(spark, data_dir, DATABASE))


def render_activity_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render captioned SVG charts for each stored activity and return one row per image."""
    return render_charts(
        Store(spark, data_dir).read_all(CHARTED_KINDS), make_temp_path(spark, "charts")
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of scores or grades over each activity's own value range."""
    return chart_data.score_histograms(
        union_measures(Store(spark, data_dir).read_all(GRADED_KINDS))
    )


def histogram_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, mean, median and pass threshold for each histogram."""
    return chart_data.histogram_markers(
        compute_value_statistics(Store(spark, data_dir).read_all(GRADED_KINDS))
    )


def split_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass/fail, on-time/late and active/single-post percentages."""
    return union_all(
        chart_data.split_shares(_read_basic_statistics(spark, data_dir, kind), kind)
        for kind in CHARTED_KINDS
    )


def time_score_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points for each quiz's scatter plot of duration in minutes versus score."""
    return chart_data.time_score_points(
        Store(spark, data_dir).read(QUIZ), _read_basic_statistics(spark, data_dir, QUIZ)
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of at most 200 scatter points per quiz."""
    return chart_data.scatter_sample(
        Store(spark, data_dir).read(QUIZ), _read_basic_statistics(spark, data_dir, QUIZ)
    )


def time_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and least-squares fit of score on duration in minutes for each quiz."""
    return chart_data.time_score_trend(_read_basic_statistics(spark, data_dir, QUIZ))


def trend_line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 200 evenly spaced points along each quiz's regression line."""
    return chart_data.generate_trend_line_points(
        _read_basic_statistics(spark, data_dir, QUIZ)
    )


def posts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each forum's post counts per student to a CSV file and return the counts."""
    post_counts = materialise(
        summaries.count_posts_per_author(Store(spark, data_dir).read(FORUM))
    )
    with publishing(
        spark, make_temp_path(spark, "forums"), "posts_per_user"
    ) as staging_dir:
        write_posts_per_user_csv(post_counts, staging_dir)
    return post_counts.filter("anon_user IS NOT NULL")


def quiz_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one-sentence findings on each quiz's mastery level, pass rate and effect of time spent."""
    return findings.quiz_findings(_read_activity_statistics(spark, data_dir, QUIZ))


def assignment_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one-sentence findings on each assignment's grade level, grade skewness and timeliness."""
    return findings.assignment_findings(
        _read_activity_statistics(spark, data_dir, ASSIGNMENT)
    )


def engagement_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a one-sentence finding on each H5P activity's pass rate and each forum's engagement."""
    return union_all(
        findings.FINDING_BUILDERS[kind](_read_basic_statistics(spark, data_dir, kind))
        for kind in (H5P, FORUM)
    )


def _analyse_kinds(
    spark: SparkSession, data_dir: str, *kinds: Kind
) -> dict[Kind, Report]:
    output = make_temp_path(spark, "analysis")
    files = files_in_table(read_table(spark, data_dir, "export_files"))
    return run_analysis(
        files,
        Store(spark, f"{output}/store", seed=data_dir),
        f"{output}/reports",
        kinds,
    )


def _read_activity_statistics(
    spark: SparkSession, data_dir: str, kind: Kind
) -> DataFrame:
    return compute_activity_statistics(Store(spark, data_dir).read(kind), kind)


def _read_basic_statistics(spark: SparkSession, data_dir: str, kind: Kind) -> DataFrame:
    return compute_basic_statistics(Store(spark, data_dir).read(kind), kind)
