"""Helpers for building small test input tables."""

import hashlib
import itertools
import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coursemetrics.model import KINDS, LINEAGE_SCHEMA, Kind, column_types
from coursemetrics.sources.endpoints import Endpoint
from coursemetrics.sources.tables import SCHEMAS
from tests.comparing import SITE

START = datetime(2025, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_TABLE_SCHEMAS = SCHEMAS | {
    kind.table: f"{kind.schema}, loaded_at timestamp" for kind in KINDS
}
_response_ids = itertools.count(1)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet; tables not given in ``rows`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in _TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table([dict(zip(column_types(schema), row)) for row in rows], schema)
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS[name]))


def make_store_df(
    spark: SparkSession, kind: Kind, columns: str, rows: list[tuple]
) -> DataFrame:
    """Build a DataFrame with the store schema.

    Rows default to activity 1 in course 1, loaded at ``START``. Other unspecified columns are null.
    """
    records = [
        {"course_id": 1, "cmid": 1, "loaded_at": START}
        | dict(zip(columns.split(), row))
        for row in rows
    ]
    return spark.createDataFrame(
        _to_arrow_table(records, f"{kind.schema}, {LINEAGE_SCHEMA}")
    )


def make_response(
    endpoint: Endpoint,
    content,
    course_id: int = 1,
    params: str = "",
    minute: int = 0,
    **changes,
) -> dict:
    """Build a successful response row with ``content`` as its JSON body; ``changes`` overrides any field."""
    return {
        "response_id": next(_response_ids),
        "course_id": course_id,
        "wsfunction": endpoint.function,
        "params": params,
        "try_no": 1,
        "fetched_at": START + timedelta(minutes=minute),
        "http_status": 200,
        "body": json.dumps(content),
    } | changes


def code(user_id: int) -> str:
    return "u_" + hashlib.sha256(f"{SITE.salt}{user_id}".encode()).hexdigest()[:12]


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    columns = column_types(schema).items()
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in columns)
    )
