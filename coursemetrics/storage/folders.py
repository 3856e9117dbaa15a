"""Folder utilities for any Hadoop file system, including atomic publishing of output folders."""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from urllib.parse import quote

from pyarrow import ArrowException
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

REPLACED_FOLDER = "_replaced"


def generate_unique_name() -> str:
    """Return a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def count_files(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def count_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or folder, or 0 if the path does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if file_system.exists(hadoop_path)
        else 0
    )


def count_input_files(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without fetching each file name from the JVM."""
    return len(df._jdf.inputFiles())


def create(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}-{generate_unique_name()}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    _rename(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def escape_glob(path: str) -> str:
    """Escape the characters in ``path`` that Spark's readers treat as glob wildcards."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path`` so that it resolves identically on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def open_in_task(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path for Python workers, which cannot use the Hadoop API."""
    return arrow_fs.FileSystem.from_uri(
        quote(uri, safe=string.punctuation).replace("s3a://", "s3://", 1)
    )


def opens_in_tasks(spark: SparkSession, folder: str) -> bool:
    """Return whether ``open_in_task`` can access ``folder``; some file systems are supported only by Hadoop."""
    try:
        file_system, path = open_in_task(qualify_path(spark, folder))
        return file_system.get_file_info(path).type == arrow_fs.FileType.Directory
    except (OSError, ArrowException):
        return False


def create_session_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a folder under ``parent`` that is deleted recursively when the application exits."""
    path = f"{parent}/{prefix}-{generate_unique_name()}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a new folder under ``parent`` that is deleted recursively when the context exits."""
    path = f"{parent}/{prefix}-{generate_unique_name()}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, output: str, name: str) -> Iterator[str]:
    """Yield a draft folder that is renamed to ``output/name`` if the context exits without an error.

    Any existing folder of that name stays in place until then and is archived under ``output/_replaced``.
    """
    with temporary_folder(spark, output, "_draft") as draft:
        yield draft
        if exists(spark, f"{output}/{name}"):
            _rename(
                spark,
                f"{output}/{name}",
                f"{output}/{REPLACED_FOLDER}/{generate_unique_name()}/{name}",
            )
        _rename(spark, draft, f"{output}/{name}")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Publish ``rows`` as the Parquet table ``output/name`` and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    with publishing(spark, output, name) as draft:
        rows.write.mode("append").parquet(draft)
    return spark.read.schema(rows.schema).parquet(f"{output}/{name}")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
