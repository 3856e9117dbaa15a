"""List and read large numbers of small files on the executors.

Spark's file sources collect every file's status on the driver and launch a task for every few dozen files,
however small. Here the listing is a regular DataFrame, and the number of files per task depends on their sizes.
Every ``path`` is relative to the folder at ``uri``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from coursemetrics.storage.folders import open_in_task

_ENTRY_SCHEMA = pa.schema(
    {
        "path": "string",
        "is_file": "bool",
        "file_size": "int64",
        "file_modification_time": pa.timestamp("us", "UTC"),
    }
)
_ENTRIES_PER_BATCH = 10_000

# Estimated cost of opening a file, expressed in bytes read.
_OPEN_COST_BYTES = 4 << 10
_BATCH_BYTES = 1 << 20
_TASK_BYTES = 32 << 20


def list_folder_entries(subfolders: DataFrame, uri: str) -> DataFrame:
    """Return the status of every entry directly under each row's ``path``. A missing folder has no entries."""
    return subfolders.select("path").mapInArrow(
        partial(_list_entry_batches, uri), from_arrow_schema(_ENTRY_SCHEMA)
    )


def with_content(
    files: DataFrame, uri: str, file_count: int, total_bytes: int
) -> DataFrame:
    """Add each file's binary ``content``. The approximate ``file_count`` and ``total_bytes`` set the partition count."""
    cost_bytes = total_bytes + file_count * _OPEN_COST_BYTES
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        cost_bytes // _TASK_BYTES + 1, min(cost_bytes // _BATCH_BYTES, parallelism)
    )
    schema = StructType(
        [*files.schema.toNullable(), StructField("content", BinaryType())]
    )
    return files.repartition(num_partitions).mapInArrow(partial(_read, uri), schema)


def modification_time(entry: arrow_fs.FileInfo) -> int:
    """Return the mtime in microseconds, truncated to milliseconds so that Arrow and Hadoop listings agree."""
    return (entry.mtime_ns or 0) // 10**6 * 1000


def _list_entry_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_in_task(uri)
    entries = (
        (
            posixpath.join(path, entry.base_name),
            entry.is_file,
            entry.size,
            modification_time(entry),
        )
        for batch in batches
        for path in batch["path"].to_pylist()
        for entry in fs.get_file_info(
            arrow_fs.FileSelector(f"{root}/{path}", allow_not_found=True)
        )
    )
    while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(
            dict(zip(_ENTRY_SCHEMA.names, zip(*rows))), schema=_ENTRY_SCHEMA
        )


def _read(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, root = open_in_task(uri)

    def read_file(path: str) -> bytes:
        with fs.open_input_file(f"{root}/{path}") as file:
            return file.read()

    for batch in batches:
        _, starts = np.unique(
            np.cumsum(batch["file_size"].to_numpy()) // _BATCH_BYTES, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            sub_batch = batch.slice(start, end - start)
            yield sub_batch.append_column(
                "content",
                pa.array(map(read_file, sub_batch["path"].to_pylist()), pa.binary()),
            )
