"""Write CSV exports for teachers as UTF-8, with a byte order mark for spreadsheet compatibility."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.functions.csv_text import BYTE_ORDER_MARK, format_csv_line
from coursemetrics.model import ACTIVITY_KEY, Kind
from coursemetrics.operators.skew import SKEW_THRESHOLD_ROWS, split_by_skew
from coursemetrics.session import estimate_task_count
from coursemetrics.storage.text_files import (
    write_prepartitioned_files,
    write_text_files,
    write_whole_files,
)
from coursemetrics.storage.workspace import staging

COURSE_FOLDER = "course_%s"
POSTS_PER_USER_FILE = "forum_%s_summary.csv"


def build_activity_path(file_name: str) -> Column:
    """Build the path ``course_<course_id>/<file_name>``, substituting the cmid into the file name."""
    return F.format_string(f"{COURSE_FOLDER}/{file_name}", *ACTIVITY_KEY)


def write_activity_csv(
    rows: DataFrame, kind: Kind, folder: str, max_rows: int = SKEW_THRESHOLD_ROWS
) -> None:
    """Write one CSV per non-empty activity with the kind's columns, sorting rows by ``position``."""
    _write_per_activity(
        rows,
        folder,
        kind.file_name,
        format_csv_line(kind.types),
        "position",
        kind.columns,
        max_rows,
    )


def unpack_files(files: DataFrame, kind: Kind, folder: str) -> None:
    """Write each activity's file ``content`` unchanged to an export folder. Duplicates produce a single file."""
    write_whole_files(
        files, folder, build_activity_path(kind.file_name), F.col("content")
    )


def write_posts_per_user_csv(counts: DataFrame, folder: str) -> None:
    """Write one CSV per forum, sorted by student. A row with a null student creates the file but adds no line."""
    types = {"anon_user": "string", "posts": "bigint"}
    line = F.when(F.col("anon_user").isNotNull(), format_csv_line(types)).otherwise("")
    with staging(counts.sparkSession) as stage:
        _write_per_activity(
            stage(counts),
            folder,
            POSTS_PER_USER_FILE,
            line,
            "anon_user",
            list(types),
            SKEW_THRESHOLD_ROWS,
        )


def write_summary_csv(summary: DataFrame, folder: str, file_name: str) -> None:
    """Write one CSV covering all activities, sorted by activity file name. Empty input produces no file."""
    renamed = summary.toDF(*(re.sub("_pct$", "_%", name) for name in summary.columns))
    write_csv(renamed, folder, file_name, ["course_id", F.col("cmid").cast("string")])


def write_csv(
    rows: DataFrame, folder: str, file_name: str, sort_cols: Sequence[Column | str]
) -> None:
    """Write all columns of ``rows`` to a single sorted CSV. Empty input produces no file."""
    write_text_files(
        rows,
        folder,
        F.lit(file_name),
        format_csv_line(dict(rows.dtypes)),
        sort_cols,
        _format_header(rows.columns),
    )


def _write_per_activity(
    rows: DataFrame,
    folder: str,
    file_name: str,
    line: Column,
    sort_col: str,
    columns: Sequence[str],
    max_rows: int,
) -> None:
    """Group each file's rows with a single shuffle, range-partitioning only files that exceed ``max_rows``."""
    path = build_activity_path(file_name)
    sort_cols = [*ACTIVITY_KEY, sort_col]
    header = _format_header(columns)
    non_skewed, skewed = split_by_skew(rows, ACTIVITY_KEY, max_rows)
    partitioned = non_skewed.repartition(
        estimate_task_count(non_skewed), *ACTIVITY_KEY
    ).sortWithinPartitions(*sort_cols)
    write_prepartitioned_files(partitioned, folder, path, line, header)
    if not skewed.isEmpty():
        # Staging keeps each row's sort key, and therefore its range partition, stable across task retries.
        with staging(rows.sparkSession) as stage:
            write_text_files(stage(skewed), folder, path, line, sort_cols, header)


def _format_header(columns: Sequence[str]) -> str:
    return BYTE_ORDER_MARK + ",".join(columns) + "\n"
