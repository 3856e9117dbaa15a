"""Swap finished course folders into the export folder, many courses at a time.

A course appears whole or not at all because its folder is renamed. The export folder must
therefore be on a file system that renames folders, such as HDFS or a shared POSIX mount.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.session import force_evaluation
from coursemetrics.storage.csv_files import COURSE_FOLDER
from coursemetrics.storage.folders import create, qualify_path, open_in_task


def swap_course_folders(
    manifest: DataFrame, draft: str, live: str, replaced: str
) -> None:
    """Move the folder of each course in ``manifest`` from ``draft`` to ``live``.

    The previous folder is archived under ``replaced``, even if the course no longer has any files.
    """
    create(manifest.sparkSession, live)
    uris = [
        qualify_path(manifest.sparkSession, folder)
        for folder in (draft, live, replaced)
    ]
    courses = manifest.groupBy("course_id").agg(
        (F.count("n_rows") > 0).alias("has_files")
    )
    force_evaluation(
        courses.mapInArrow(partial(_swap_course_batches, uris), courses.schema)
    )


def _swap_course_batches(
    uris: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, _ = open_in_task(uris[0])
    roots = [open_in_task(uri)[1] for uri in uris]
    for batch in batches:
        for course in batch.to_pylist():
            name = COURSE_FOLDER % course["course_id"]
            _swap_course(
                file_system, course["has_files"], *(f"{root}/{name}" for root in roots)
            )
        yield batch


def _swap_course(
    file_system: arrow_fs.FileSystem,
    has_files: bool,
    draft: str,
    live: str,
    replaced: str,
) -> None:
    # On a task retry, a previous attempt may already have moved the draft.
    draft_exists = _exists(file_system, draft)
    if (draft_exists or not has_files) and _exists(file_system, live):
        _move_folder(file_system, live, replaced)
    if draft_exists:
        _move_folder(file_system, draft, live)
    if has_files and not _exists(file_system, live):
        raise OSError(f"{draft} went missing before it was published")


def _exists(file_system: arrow_fs.FileSystem, path: str) -> bool:
    return file_system.get_file_info(path).type != arrow_fs.FileType.NotFound


def _move_folder(file_system: arrow_fs.FileSystem, source: str, target: str) -> None:
    file_system.create_dir(target.rpartition("/")[0])
    file_system.move(source, target)
