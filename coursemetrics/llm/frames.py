"""Shared DataFrame helpers for corpus operators: text column expressions, batched UDFs and staging."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from coursemetrics.storage.workspace import Stage, staging

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Number of active ``lean_staging`` blocks per session. The last one to exit restores the config.
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_SHUFFLE_CLEANUP_LOCK = threading.Lock()


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def text_digest() -> Column:
    """Return the text's SHA-256 digest as a shuffle key. Unlike an id, it is never null and only duplicates share it."""
    return F.unhex(F.sha2(text_bytes(), 256))


def make_batched_udf(
    function: Callable[..., Any], result_type: str
) -> Callable[..., Column]:
    """Wrap a row-level ``function`` in a UDF that processes Arrow batches.

    Tuples become structs, and lists and NumPy arrays become arrays.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns):
        return pa.array(
            [function(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    apply.__name__ = getattr(function, "func", function).__name__
    use_small_batches(SparkSession.active())
    return F.arrow_udf(apply, spark_type)


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless a limit is already set. Python workers need several times that in memory."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def release_memory() -> None:
    """Release unused memory to the OS from within a task. An idle worker would otherwise hold it until it exits."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    lookup_key: str,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which has one row per key, and add the columns from ``build_columns``.

    ``build_columns`` receives the matching row as a struct, or null if there is no match. The join is null-safe
    and has its own shuffles, so adaptive query execution can split skewed partitions.
    """
    left_key, right_key, match_col = (
        unique_column_name(df, name) for name in ("own_key", "other_key", "match")
    )
    struct_df = lookup_df.select(
        F.col(lookup_key).alias(right_key), F.struct("*").alias(match_col)
    )
    joined_df = df.withColumn(left_key, key).join(
        struct_df, F.col(left_key).eqNullSafe(F.col(right_key)), "left"
    )
    return joined_df.withColumns(build_columns(F.col(match_col))).drop(
        left_key, right_key, match_col
    )


@contextmanager
def lean_staging(spark: SparkSession) -> Iterator[Stage]:
    """Open a ``staging`` block that deletes each step's shuffle files as soon as its table is written.

    A multi-step job then only needs enough local disk for its largest step.
    """
    with _SHUFFLE_CLEANUP_LOCK:
        manages_conf = (
            bool(_shuffle_cleanup_refcounts[spark])
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if manages_conf:
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with staging(spark) as stage:
            yield stage
    finally:
        with _SHUFFLE_CLEANUP_LOCK:
            if manages_conf:
                _shuffle_cleanup_refcounts[spark] -= 1
            if manages_conf and not _shuffle_cleanup_refcounts[spark]:
                del _shuffle_cleanup_refcounts[spark]
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
