"""Read activity files from an export folder.

A regular-sized file is read and parsed by a single task, with no shuffle. A larger file is split across tasks; see
``csv_pieces``. Both paths match records with the same expression, so a file's size does not affect the parsed rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.config import SettingError
from coursemetrics.model import ACTIVITY_KEY, KINDS, Facts, Kind
from coursemetrics.operators.joins import semi_join, union_all, anti_join
from coursemetrics.session import map_concurrently
from coursemetrics.sources.activity_files import (
    FILE_KEY,
    CurrentFiles,
    get_current_files,
    file_name_filter,
    with_activity,
    with_header,
)
from coursemetrics.sources.csv_pieces import LINES_PER_RUN, parse_csv_chunks
from coursemetrics.sources.many_files import (
    list_folder_entries,
    modification_time,
    with_content,
)
from coursemetrics.storage import folders
from coursemetrics.storage.csv_files import COURSE_FOLDER
from coursemetrics.storage.workspace import Stage, materialise, stage_and_observe

MAX_WHOLE_FILE_BYTES = 8 << 20

# Broadcast the join keys (three numbers per file) for up to this many files; above that, use a regular join.
_MAX_BROADCAST_FILES = 2_000_000

_FILE_STATUS_SCHEMA = pa.schema(
    {
        "file_path": "string",
        "file_size": "int64",
        "file_modification_time": pa.timestamp("us", "UTC"),
    }
)
_FILE_STATUS_COLUMNS = [f"_metadata.{name}" for name in _FILE_STATUS_SCHEMA.names]
_COURSE_FOLDER_PATTERN = COURSE_FOLDER % "-?[0-9]+"


def scan_export_folder(
    spark: SparkSession,
    folder: str,
    course_id: int | None = None,
    course_folders: DataFrame | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    lines_per_run: int = LINES_PER_RUN,
) -> CurrentFiles:
    """List the activity files in an export folder's ``course_<id>`` subfolders. Zero-byte files yield no rows.

    If ``course_id`` is given, top-level files are assigned to that course. If ``course_folders`` is given,
    only files in each row's ``subfolder`` are included, and they belong to that row's ``course_id``.
    """
    if not folders.exists(spark, folder):
        raise SettingError(
            f"the export folder {folder} does not exist; run the export first"
        )
    use_task_reader = course_id is None and folders.opens_in_tasks(spark, folder)
    reader = (_TaskReader if use_task_reader else _FileSourceReader)(
        spark, folder, course_id, whole_file_bytes, lines_per_run
    )
    files = reader.as_arrivals(reader.listing(course_folders)).filter(
        "course_id IS NOT NULL"
    )
    if course_folders is None:
        files = files.filter(F.col("subfolder").rlike(f"^({_COURSE_FOLDER_PATTERN})?$"))
    else:
        files = semi_join(files, course_folders, ["course_id", "subfolder"])
    return CurrentFiles(
        materialise(get_current_files(files).select(*FILE_KEY, "file_size", "path")),
        reader.load,
    )


def read_activity_csv(
    spark: SparkSession, folder: str, kinds: Iterable[Kind] = KINDS
) -> Facts:
    """Read all activity files of the given kinds from an export folder as typed rows."""
    return map_concurrently(spark, scan_export_folder(spark, folder).rows, list(kinds))


@dataclass
class _BaseFolderReader:
    """Base class for the two folder readers. Each file's ``path`` is relative to the folder."""

    spark: SparkSession
    folder: str
    course_id: int | None
    whole_file_bytes: int
    lines_per_run: int

    @cached_property
    def uri(self) -> str:
        return folders.qualify_path(self.spark, self.folder)

    def as_arrivals(self, files: DataFrame) -> DataFrame:
        """Derive the columns of a file arrivals table from each file's status."""
        path_course_id = F.regexp_extract(
            "path", f"{COURSE_FOLDER % '(-?[0-9]+)'}/[^/]*$", 1
        ).try_cast("long")
        return files.withColumns(
            {
                "course_id": F.when(
                    F.col("path").contains("/"), path_course_id
                ).otherwise(self.course_id),
                "subfolder": F.regexp_extract("path", "(.*)/", 1),
                "file_name": F.substring_index("path", "/", -1),
                "file_id": F.xxhash64("path", "file_size"),
                "written_at": F.col("file_modification_time"),
            }
        )

    def _with_path(self, df: DataFrame) -> DataFrame:
        depth = len(re.findall("[^/]+", self.uri))
        return df.withColumn(
            "path", F.regexp_replace("file_path", f"^([^/]++/++){{{depth}}}", "")
        )

    def _of_files(
        self, chunks: DataFrame, files: DataFrame, file_count: int
    ) -> DataFrame:
        """Filter ``chunks`` to those from the listed ``files``, broadcasting the keys if ``file_count`` allows."""
        keys = files.select(*ACTIVITY_KEY, "file_id")
        keys = F.broadcast(keys) if file_count <= _MAX_BROADCAST_FILES else keys
        return semi_join(
            with_activity(self.as_arrivals(self._with_path(chunks))), keys, keys.columns
        )


class _TaskReader(_BaseFolderReader):
    """For a whole site. Tasks list the course folders and open the files; only large ones are named to the driver."""

    def listing(self, course_folders: DataFrame | None) -> DataFrame:
        if course_folders is None:
            root_entries = list_folder_entries(
                self.spark.sql("SELECT '' AS path"), self.uri
            )
            courses = root_entries.filter(
                ~F.col("is_file") & F.col("path").rlike(f"^{_COURSE_FOLDER_PATTERN}$")
            )
        else:
            courses = course_folders.selectExpr("subfolder AS path").dropna().distinct()
        entries = list_folder_entries(
            courses.repartition(self.spark.sparkContext.defaultParallelism), self.uri
        )
        return entries.filter("is_file").drop("is_file")

    def load(self, files: DataFrame, kind: Kind, stage: Stage) -> DataFrame:
        is_large = F.col("file_size") > self.whole_file_bytes
        metrics = F.struct(
            F.count("*"),
            F.zeroifnull(F.sum(F.when(~is_large, F.col("file_size")))),
            F.count_if(is_large),
        )
        files, (file_count, small_bytes, large_count) = stage_and_observe(
            stage, files, metrics
        )
        small_files = files.filter(~is_large).select(
            *ACTIVITY_KEY, "written_at", "path", "file_size"
        )
        whole_files = with_content(small_files, self.uri, file_count, small_bytes)
        chunks = with_header(
            whole_files.withColumn("content", F.col("content").cast("string"))
        )
        if not large_count:
            return chunks
        paths = [
            folders.escape_glob(f"{self.folder}/{row.path}")
            for row in files.filter(is_large).select("path").collect()
        ]
        large_chunks = parse_csv_chunks(
            self.spark.read.text(paths, lineSep="\n"), stage, self.lines_per_run
        )
        return chunks.union(
            self._of_files(large_chunks, files.filter(is_large), large_count).select(
                *chunks.columns
            )
        )


class _FileSourceReader(_BaseFolderReader):
    """Read with Spark's file sources. Used for a single course folder, or a file system only Hadoop can open."""

    @cached_property
    def _whole(self) -> DataFrame:
        return self._scan("binaryFile")

    def listing(self, course_folders: DataFrame | None) -> DataFrame:
        statuses, file_count = stage_and_observe(
            materialise, self._whole.select(*_FILE_STATUS_COLUMNS), F.count("*")
        )
        if file_count < folders.count_input_files(self._whole):
            # Spark lists zero-byte files, but its scans skip them.
            input_files = self.spark.createDataFrame(
                pa.table({"file_path": self._whole.inputFiles()})
            )
            empty_files = anti_join(
                self._with_path(input_files),
                self._with_path(statuses).select("path"),
                ["path"],
            )
            statuses = statuses.union(
                materialise(empty_files.mapInArrow(_get_file_statuses, statuses.schema))
            )
        return self._with_path(statuses)

    def load(self, files: DataFrame, kind: Kind, stage: Stage) -> DataFrame:
        metrics = F.expr(
            "struct(count(*), unix_micros(min(written_at)), zeroifnull(max(file_size)))"
        )
        files, (file_count, min_written_at, max_size) = stage_and_observe(
            stage, files, metrics
        )
        # Filters on name, modification time and size let Spark prune files without opening them.
        is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
            F.lit(min_written_at).cast("long")
        )
        file_filter = is_recent & file_name_filter("_metadata.file_name", kind)
        is_large = F.col("_metadata.file_size") > self.whole_file_bytes
        whole_files = self._whole.filter(file_filter & ~is_large).select(
            *_FILE_STATUS_COLUMNS, F.col("content").cast("string")
        )
        chunks = [with_header(whole_files)]
        if max_size > self.whole_file_bytes:
            chunks.append(
                parse_csv_chunks(
                    self._scan("text").filter(file_filter & is_large),
                    stage,
                    self.lines_per_run,
                )
            )
        return self._of_files(union_all(chunks), files, file_count)

    def _scan(self, file_format: str) -> DataFrame:
        reader = self.spark.read.format(file_format).options(
            recursiveFileLookup=True, pathGlobFilter="*.csv", lineSep="\n"
        )
        return reader.load(folders.escape_glob(self.folder))


def _get_file_statuses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        statuses = [
            fs.get_file_info(path)
            for fs, path in map(folders.open_in_task, batch["file_path"].to_pylist())
        ]
        columns = (
            batch["file_path"],
            [status.size for status in statuses],
            list(map(modification_time, statuses)),
        )
        yield pa.record_batch(
            dict(zip(_FILE_STATUS_SCHEMA.names, columns)), schema=_FILE_STATUS_SCHEMA
        )
