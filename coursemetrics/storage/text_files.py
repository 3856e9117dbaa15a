"""Write rows to multiple text files with custom names, which Spark's built-in writers do not support.

Rows are range-partitioned by file and sort key, so a large file is sorted, rendered and written in
parallel. Only the first and last files in a partition can span other partitions; they are written
as part files and then concatenated with a plain byte copy.
"""

from __future__ import annotations

import posixpath
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from coursemetrics.session import force_evaluation
from coursemetrics.storage.folders import qualify_path, open_in_task, temporary_folder

_PARTS_SCHEMA = "path string, place long, piece string"
_COPY_BUFFER_BYTES = 8 << 20


def write_text_files(
    rows: DataFrame,
    folder: str,
    path: Column,
    text: Column,
    sort_cols: Sequence[Column | str],
    head: str = "",
    tail: str = "",
) -> None:
    """Write each row's ``text`` to ``folder/path``, with ``head`` as the file header and ``tail`` as the footer.

    ``sort_cols`` must start with the columns that determine the path. ``rows`` is scanned twice, once
    to sample range boundaries, so it should be read directly from storage. Each file is written under
    a temporary name first, which makes task retries safe.
    """
    spark = rows.sparkSession
    lines = (
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(path.alias("path"), text.alias("text"))
    )
    with temporary_folder(spark, folder, "_pieces") as scratch:
        make_writer = partial(
            _OutputFolder,
            qualify_path(spark, folder),
            posixpath.basename(scratch),
            head.encode(),
            tail.encode(),
        )
        part_files = lines.mapInArrow(
            lambda batches: make_writer().write_partition(batches), _PARTS_SCHEMA
        )
        force_evaluation(
            part_files.groupBy("path").applyInArrow(
                lambda group: make_writer().join_pieces(group), _PARTS_SCHEMA
            )
        )


def write_prepartitioned_files(
    rows: DataFrame, folder: str, path: Column, text: Column, head: str = ""
) -> None:
    """Like ``write_text_files``, but each file's rows must already be contiguous and sorted within one partition."""
    spark = rows.sparkSession
    lines = rows.select(path.alias("path"), text.alias("text"))
    with temporary_folder(spark, folder, "_pieces") as scratch:
        make_writer = partial(
            _OutputFolder,
            qualify_path(spark, folder),
            posixpath.basename(scratch),
            head.encode(),
            b"",
        )
        force_evaluation(
            lines.mapInArrow(
                lambda batches: make_writer().write_complete(batches), _PARTS_SCHEMA
            )
        )


def write_whole_files(
    files: DataFrame, folder: str, path: Column, text: Column
) -> None:
    """Write each row's ``text`` as the file ``folder/path`` without a shuffle. Rows sharing a path must be identical."""
    spark = files.sparkSession
    file_contents = files.select(path.alias("path"), text.alias("text"))
    with temporary_folder(spark, folder, "_pieces") as scratch:
        make_writer = partial(
            _OutputFolder,
            qualify_path(spark, folder),
            posixpath.basename(scratch),
            b"",
            b"",
        )
        force_evaluation(
            file_contents.mapInArrow(
                lambda batches: make_writer().write_each(batches), _PARTS_SCHEMA
            )
        )


class _OutputFolder:
    """Per-task writer for the output folder. Part files include the header but not the footer."""

    def __init__(self, uri: str, scratch: str, head: bytes, tail: bytes):
        self.files, self.root = open_in_task(uri)
        self.scratch = f"{self.root}/{scratch}"
        self.head = head
        self.tail = tail

    def write_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Publish this partition's complete files and yield part file metadata for those that may span partitions."""
        partition_id = TaskContext.get().partitionId()
        for file_index, (path, chunks) in enumerate(
            groupby(_mark_last(_concat_text_by_path(batches)), itemgetter(0))
        ):
            temp_path = self._new_piece()
            may_span_partitions = file_index == 0
            with self.files.open_output_stream(temp_path) as stream:
                stream.write(self.head)
                for _, content, is_last_chunk in chunks:
                    stream.write(content)
                    may_span_partitions |= is_last_chunk
                if not may_span_partitions:
                    stream.write(self.tail)
            if may_span_partitions:
                yield pa.record_batch(
                    {"path": [path], "place": [partition_id], "piece": [temp_path]}
                )
            else:
                self._put_in_place(temp_path, path)

    def write_complete(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for path, chunks in groupby(_concat_text_by_path(batches), itemgetter(0)):
            with self.files.open_output_stream(
                temp_path := self._new_piece()
            ) as stream:
                stream.write(self.head)
                stream.writelines(map(itemgetter(1), chunks))
            self._put_in_place(temp_path, path)
        return iter(())

    def write_each(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, text in (row for batch in batches for row in zip(*batch.columns)):
            with self.files.open_output_stream(
                temp_path := self._new_piece()
            ) as stream:
                stream.write(text.as_buffer())
            self._put_in_place(temp_path, path.as_py())
        return iter(())

    def join_pieces(self, part_files: pa.Table) -> pa.Table:
        merged_path = self._new_piece()
        with self.files.open_output_stream(merged_path) as stream:
            stream.write(self.head)
            for part_path in part_files.sort_by("place")["piece"].to_pylist():
                with self.files.open_input_file(part_path) as source:
                    source.seek(len(self.head))
                    shutil.copyfileobj(source, stream, _COPY_BUFFER_BYTES)
            stream.write(self.tail)
        self._put_in_place(merged_path, part_files["path"][0].as_py())
        return part_files

    def _new_piece(self) -> str:
        return f"{self.scratch}/{uuid.uuid4().hex}"

    def _put_in_place(self, temp_path: str, path: str) -> None:
        self.files.create_dir(posixpath.dirname(f"{self.root}/{path}"))
        self.files.move(temp_path, f"{self.root}/{path}")


def _concat_text_by_path(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate the text of consecutive rows with the same path within each batch."""
    for batch in batches:
        paths = pc.run_end_encode(batch["path"])
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), paths.run_ends])
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"]),
            pa.scalar("", batch["text"].type),
        )
        yield from zip(paths.values.to_pylist(), (text.as_buffer() for text in texts))


def _mark_last(
    chunks: Iterator[tuple[str, pa.Buffer]],
) -> Iterator[tuple[str, pa.Buffer, bool]]:
    chunk = next(chunks, None)
    while chunk is not None:
        next_chunk = next(chunks, None)
        yield (*chunk, next_chunk is None)
        chunk = next_chunk
