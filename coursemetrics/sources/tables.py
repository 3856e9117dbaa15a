"""Read the input tables, other than the store, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemetrics.config import SettingError
from coursemetrics.model import column_types
from coursemetrics.operators.columns import conform_columns
from coursemetrics.operators.joins import union_all
from coursemetrics.storage import folders
from coursemetrics.storage.table import AppendTable

SCHEMAS = {
    # One row per course to export, with a manually entered list of cmids for each activity kind.
    "course_settings": """
        course_id bigint, quiz_cmids string, assign_cmids string, forum_cmids string,
        h5p_cmids string, data_cmids string""",
    # One row per web service request attempt. Bodies contain raw user ids.
    "ws_responses": """
        response_id bigint, course_id bigint, wsfunction string, params string, try_no int,
        fetched_at timestamp, http_status int, error string, body string""",
    # One row per file that arrived in a course's export folder.
    "export_files": "file_id bigint, course_id bigint, file_name string, written_at timestamp, content string",
    # One row per request to erase a student's data.
    "erasure_requests": "request_id bigint, userid bigint, requested_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of an input table from ``data_dir``.

    Unions whichever of these sources exist: ``<name>.parquet``, a manually maintained ``<name>.csv`` with
    a header, and the ``<name>`` landing folder that downloads write to.
    """
    path = f"{data_dir}/{name}"
    landing_table = AppendTable(spark, path)
    sources = (
        [conform_columns(landing_table.read(), column_types(SCHEMAS[name]))]
        if landing_table.exists()
        else []
    )
    if folders.exists(spark, f"{path}.parquet"):
        sources.append(spark.read.schema(SCHEMAS[name]).parquet(f"{path}.parquet"))
    if folders.exists(spark, f"{path}.csv"):
        raw_csv = spark.read.csv(f"{path}.csv", header=True, escape='"')
        sources.append(conform_columns(raw_csv, column_types(SCHEMAS[name])))
    if not sources:
        raise SettingError(f"there is no table {name} in {data_dir}")
    return union_all(sources)


def read_export_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the course settings and the raw web service responses."""
    return read_table(spark, data_dir, "course_settings"), read_table(
        spark, data_dir, "ws_responses"
    )
