"""The analysis job: ingest new activity files into the store and report on every stored activity.

Each kind has a folder under the output folder (``quizzes``, ``assignments``, ``h5p``, ``forums``,
``databases``) with its summary, chart data and findings as Parquet tables. Quiz and assignment
summaries are also written as CSV. A kind's folder is replaced only once the new one is complete,
and ingestion is idempotent, so the job is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis import chart_data
from coursemetrics.analysis.findings import FINDING_BUILDERS
from coursemetrics.analysis.rows import select_analysis_columns, normalise_measures
from coursemetrics.analysis.statistics import MIN_PAIRS, compute_activity_statistics
from coursemetrics.analysis.summaries import SUMMARY_BUILDERS
from coursemetrics.functions.measures import PASS_MARK
from coursemetrics.model import (
    ACTIVITY_KEY,
    ASSIGNMENT,
    CHARTED_KINDS,
    KIND_ACTIVITY_KEY,
    KINDS,
    GRADED_KINDS,
    QUIZ,
    Kind,
)
from coursemetrics.operators.joins import lookup_join, union_all, anti_join
from coursemetrics.session import map_concurrently, run_concurrently
from coursemetrics.sources.activity_files import FILE_RECENCY_ORDER, CurrentFiles
from coursemetrics.storage import folders
from coursemetrics.storage.csv_files import write_summary_csv
from coursemetrics.storage.store import Store
from coursemetrics.storage.workspace import stage_and_observe, staging

SUMMARY_FILES = {QUIZ: "quizzes_summary.csv", ASSIGNMENT: "assignments_summary.csv"}

# The output tables of one kind, by name: ``statistics``, ``summary``, ``findings`` and the chart data.
Report = dict[str, DataFrame]


def run_analysis(
    files: CurrentFiles,
    store: Store,
    output: str,
    kinds: Sequence[Kind] = KINDS,
    pass_mark: float = PASS_MARK,
) -> dict[Kind, Report]:
    """Analyse the given kinds concurrently and return their output tables."""

    def analyse_kind(kind: Kind) -> Report:
        return write_report(ingest_files(files, store, kind), kind, output, pass_mark)

    return map_concurrently(store.spark, analyse_kind, kinds)


def ingest_files(files: CurrentFiles, store: Store, kind: Kind) -> DataFrame:
    """Overwrite each activity in the store with its current file, even an empty one, and return the table.

    A file is ingested only if it is newer than the last one ingested for that activity. Rows of
    erased students are filtered out.
    """
    ingested_files = store.taken_in[kind]
    new_files = files.of(kind)
    recency = F.struct(*FILE_RECENCY_ORDER)
    if ingested_files.exists():
        last_ingested = ingested_files.read(around=new_files).select(
            *ACTIVITY_KEY, recency.alias("known")
        )
        new_files = (
            lookup_join(new_files, last_ingested, ACTIVITY_KEY, "left")
            .filter(F.isnull("known") | (recency > F.col("known")))
            .drop("known")
        )
    with staging(store.spark) as stage:
        new_files, file_count = stage_and_observe(stage, new_files, F.count("*"))
        if file_count or not ingested_files.exists():
            new_rows = files.rows(kind, new_files, stage)
            if store.erased.exists():
                new_rows = anti_join(new_rows, store.erased.read(), ["anon_user"])
            store.tables[kind].replace(new_rows, cleared=new_files)
            ingested_files.replace(new_files.select(*ACTIVITY_KEY, *FILE_RECENCY_ORDER))
    return store.read(kind)


def forget_missing(files: CurrentFiles, store: Store, kind: Kind) -> None:
    """Delete ingested activities whose source file is no longer in ``files``."""
    ingested_files = store.taken_in[kind]
    table = store.tables[kind]
    if ingested_files.exists():
        missing_files = anti_join(ingested_files.read(), files.of(kind), ACTIVITY_KEY)
        if not missing_files.isEmpty():
            table.replace(table.read().limit(0), cleared=missing_files)
            ingested_files.replace(missing_files.limit(0), cleared=missing_files)


def write_report(
    df: DataFrame, kind: Kind, output: str, pass_mark: float = PASS_MARK
) -> Report:
    """Overwrite the kind's output folder with a report computed from ``df``."""
    spark = df.sparkSession
    with staging(spark) as stage, folders.publishing(
        spark, output, kind.plural
    ) as draft_dir:
        # The report reads these columns several times; stage them so the store's changes are merged only once.
        df = stage(select_analysis_columns(df, kind))
        statistics = folders.write_table(
            compute_activity_statistics(df, kind, pass_mark, stage),
            f"{draft_dir}/statistics",
        )
        tables = _build_report_tables(df, statistics, kind)
        writers: list[Callable] = [
            partial(table.write.parquet, f"{draft_dir}/{name}")
            for name, table in tables.items()
        ]
        if kind in SUMMARY_FILES:
            writers.append(
                partial(
                    write_summary_csv, tables["summary"], draft_dir, SUMMARY_FILES[kind]
                )
            )
        run_concurrently(spark, *writers)
    return {
        name: spark.read.schema(table.schema).parquet(f"{output}/{kind.plural}/{name}")
        for name, table in (tables | {"statistics": statistics}).items()
    }


def build_activity_index(reports: dict[Kind, Report]) -> DataFrame:
    """List every analysed activity with its data source and the charts it has data for."""
    return union_all(
        report["statistics"].select(
            *KIND_ACTIVITY_KEY,
            "source",
            "n_rows",
            F.expr("n_values > 0 AS has_histogram"),
            F.expr(
                f"{' + '.join(['0', *chart_data.SPLIT_EXPRESSIONS.get(kind, {}).values()])} > 0 AS has_split"
            ),
            F.expr(f"pairs >= {MIN_PAIRS} AS has_scatter"),
        )
        for kind, report in reports.items()
    )


def union_findings(reports: dict[Kind, Report]) -> DataFrame:
    return union_all(
        report["findings"] for report in reports.values() if "findings" in report
    )


def _build_report_tables(df: DataFrame, statistics: DataFrame, kind: Kind) -> Report:
    tables = {"summary": SUMMARY_BUILDERS[kind](statistics)}
    if kind in CHARTED_KINDS:
        tables["findings"] = FINDING_BUILDERS[kind](statistics)
        tables["splits"] = chart_data.split_shares(statistics, kind)
    if kind in GRADED_KINDS:
        tables["histograms"] = chart_data.score_histograms(normalise_measures(df, kind))
        tables["histogram_markers"] = chart_data.histogram_markers(statistics)
    if kind is QUIZ:
        tables["scatter_points"] = chart_data.time_score_points(df, statistics)
        tables["trends"] = chart_data.time_score_trend(statistics)
        tables["trend_lines"] = chart_data.generate_trend_line_points(statistics)
    return tables
