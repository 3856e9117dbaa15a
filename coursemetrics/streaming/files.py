"""A live summary of the activity files that arrive in the export folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.functions.parsing import as_number
from coursemetrics.model import ASSIGNMENT, H5P, KIND_ACTIVITY_KEY, QUIZ
from coursemetrics.operators.distribution import exact_median
from coursemetrics.sources.activity_files import (
    FILE_RECENCY_ORDER,
    get_current_files,
    split_and_deduplicate_chunks,
    extract_text_rows,
    with_header,
)
from coursemetrics.storage.table import KeyedTable
from coursemetrics.storage.workspace import Stage, staging
from coursemetrics.streaming.live import LiveTable


def file_summaries(export_files: DataFrame, folder: str) -> LiveTable:
    """Compute the row count, student count, and mean and median value for each activity's latest file.

    The table itself tracks the latest file, so the stream is stateless and only newer files
    are parsed.
    """
    spark = export_files.sparkSession
    table = KeyedTable(
        spark, f"{folder}/table", KIND_ACTIVITY_KEY, partitioned_by=["course_id"]
    )
    recency = F.struct(*FILE_RECENCY_ORDER)

    def upsert_batch(batch: DataFrame, _: int) -> None:
        files = get_current_files(batch)
        if table.exists():
            existing = table.read(around=batch).select(
                *KIND_ACTIVITY_KEY, recency.alias("known")
            )
            files = files.join(existing, KIND_ACTIVITY_KEY, "left").filter(
                F.isnull("known") | (recency > F.col("known"))
            )
        with staging(spark) as stage:
            table.replace(_summarise(files, stage))

    return LiveTable(
        folder, export_files, upsert_batch, lambda: table.read().drop("written_at")
    )


def _summarise(files: DataFrame, stage: Stage) -> DataFrame:
    value_expr = f"""
        CASE WHEN kind = '{ASSIGNMENT.name}' THEN {as_number("cell_grade", negatives=False)}
             WHEN kind IN ('{QUIZ.name}', '{H5P.name}') THEN {as_number("cell_score_pct")}
        END"""
    file_key = [*KIND_ACTIVITY_KEY, *FILE_RECENCY_ORDER]
    cells = extract_text_rows(
        split_and_deduplicate_chunks(with_header(files)),
        ["anon_user", "grade", "score_pct"],
        file_key,
    )
    rows = stage(
        cells.selectExpr(
            *file_key, "row_index", "cell_anon_user", f"{value_expr} AS value"
        )
    )
    totals = rows.groupBy(*file_key).agg(
        F.expr("count(row_index) AS n_rows"),
        F.expr("count(DISTINCT cell_anon_user) AS students"),
        F.expr("count(value) AS n_values"),
        F.expr("avg(value) AS mean_value"),
    )
    return totals.join(
        exact_median(rows, KIND_ACTIVITY_KEY, "value", "median_value"),
        KIND_ACTIVITY_KEY,
        "left",
    )
