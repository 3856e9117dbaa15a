"""Select the current exported activity files and parse them into typed rows.

Kind and cmid come from the file name and the course from the file's location, regardless of its contents.
An activity's *current* file is its most recent one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.functions.csv_text import split_cells, split_records
from coursemetrics.functions.parsing import parse_as_type
from coursemetrics.model import ACTIVITY_KEY, KIND_ACTIVITY_KEY, KINDS, Kind
from coursemetrics.operators.joins import semi_join
from coursemetrics.operators.ranking import last_per_key
from coursemetrics.storage.workspace import Stage, materialise

FILE_RECENCY_ORDER = ["written_at", "file_id"]
FILE_KEY = [*KIND_ACTIVITY_KEY, *FILE_RECENCY_ORDER]

_ID_PATTERN = "([0-9]{1,18})"
_ROWS_PER_CHUNK = 4096


@dataclass(frozen=True)
class CurrentFiles:
    """A ``listing`` of each activity's current file, with a ``load`` function that reads listed files of one kind.

    ``load`` returns one or more *chunks* per file, each with the ``header`` column names, the raw text of its
    ``rows`` and its row offset in the file, ``rows_before``.
    """

    listing: DataFrame
    load: Callable[[DataFrame, Kind, Stage], DataFrame]

    def of(self, kind: Kind) -> DataFrame:
        return self.listing.filter(f"kind = '{kind.name}'")

    def rows(
        self, kind: Kind, files: DataFrame | None = None, stage: Stage = materialise
    ) -> DataFrame:
        """Return the typed rows of ``files``, which defaults to all current files of ``kind``."""
        return parse_typed_rows(
            self.load(self.of(kind) if files is None else files, kind, stage), kind
        )


def with_activity(files: DataFrame) -> DataFrame:
    """Add ``kind`` and ``cmid`` parsed from ``file_name``. Both are null for non-activity files."""
    when_clauses = " ".join(
        rf"WHEN file_name RLIKE r'^{re.escape(kind.file_name) % _ID_PATTERN}\z' THEN '{kind.name}'"
        for kind in KINDS
    )
    cmid_sql = f"CASE WHEN kind IS NOT NULL THEN try_cast(regexp_extract(file_name, '_{_ID_PATTERN}') AS bigint) END"
    return files.selectExpr("*", f"CASE {when_clauses} END AS kind").selectExpr(
        "*", f"{cmid_sql} AS cmid"
    )


def get_current_files(export_files: DataFrame) -> DataFrame:
    """Return the latest file for each activity from a table of ingested files."""
    activity_files = (
        with_activity(export_files).filter("kind IS NOT NULL").drop("file_name")
    )
    return last_per_key(activity_files, KIND_ACTIVITY_KEY, FILE_RECENCY_ORDER)


def files_in_table(export_files: DataFrame) -> CurrentFiles:
    """Select the current files from a table with one row per ingested file, without reading their content."""

    def load(files: DataFrame, kind: Kind, stage: Stage) -> DataFrame:
        return split_and_deduplicate_chunks(
            with_header(read_file_contents(export_files, files, kind))
        )

    return CurrentFiles(get_current_files(export_files).select(*FILE_KEY), load)


def read_file_contents(
    export_files: DataFrame, files: DataFrame, kind: Kind
) -> DataFrame:
    """Read the ``content`` of the listed ``files`` of one kind. Duplicate deliveries are not removed."""
    files_of_kind = with_activity(
        export_files.filter(file_name_filter("file_name", kind))
    )
    return semi_join(files_of_kind, files, FILE_KEY).select(*FILE_KEY, "content")


def with_header(files: DataFrame) -> DataFrame:
    """Convert each file to a single chunk, replacing ``content`` with ``header``, ``rows`` and ``rows_before``."""
    with_records = files.withColumn("records", split_records("content")).drop("content")
    header = F.coalesce(split_cells(F.get("records", 0)), F.array())
    rows = F.expr("slice(records, 2, size(records))")
    return with_records.withColumns(
        {"header": header, "rows": rows, "rows_before": F.expr("0L")}
    ).drop("records")


def split_and_deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Split large chunks and drop duplicates. The shuffle also distributes a large file across many tasks."""
    offsets_sql = (
        f"explode(sequence(0, greatest(size(rows) - 1, 0), {_ROWS_PER_CHUNK})) AS start"
    )
    chunk_columns = {
        "rows": F.slice("rows", F.col("start") + 1, _ROWS_PER_CHUNK),
        "rows_before": F.expr("rows_before + start"),
    }
    return (
        chunks.selectExpr("*", offsets_sql)
        .withColumns(chunk_columns)
        .drop("start")
        .distinct()
    )


def explode_cell_rows(chunks: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode ``chunks`` to one row per CSV row, with its ``cells``, ``row_index`` in the chunk and ``keep_columns``.

    An empty chunk produces one row with a null index.
    """
    lines = chunks.selectExpr(
        *keep_columns, "posexplode_outer(rows) AS (row_index, line)"
    )
    return lines.withColumn("cells", split_cells(F.col("line"))).drop("line")


def extract_text_rows(
    chunks: DataFrame, columns: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Like ``explode_cell_rows``, but extract each of ``columns`` as ``cell_<name>``, null if empty or missing."""
    indexes_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in columns
    )
    rows = explode_cell_rows(
        chunks.selectExpr("*", f"array({indexes_sql}) AS places"),
        [*keep_columns, "places"],
    )
    cell_exprs = (
        f"nullif(get(cells, places[{i}]), '') AS cell_{name}"
        for i, name in enumerate(columns)
    )
    return rows.selectExpr(*keep_columns, "row_index", *cell_exprs)


def parse_typed_rows(chunks: DataFrame, kind: Kind) -> DataFrame:
    """Parse the file chunks of one activity kind into rows with the store's schema.

    Columns are resolved by name. Missing columns, missing or empty cells and cells of the wrong
    type all become null. No rows are dropped.
    """
    column_types = {
        name: sql_type
        for name, sql_type in kind.types.items()
        if name not in ACTIVITY_KEY
    }
    flagged_chunks = chunks.selectExpr(
        "*", "NOT array_contains(header, 'anon_user') AS users_unknown"
    )
    rows = extract_text_rows(
        flagged_chunks,
        list(column_types),
        [*ACTIVITY_KEY, "written_at", "rows_before", "users_unknown"],
    )
    return rows.filter("row_index IS NOT NULL").selectExpr(
        *ACTIVITY_KEY,
        *(
            f"{parse_as_type(f'cell_{name}', sql_type)} AS {name}"
            for name, sql_type in column_types.items()
        ),
        "written_at AS loaded_at",
        "rows_before + row_index + 1 AS file_row",
        "users_unknown",
    )


def file_name_filter(column: str, kind: Kind) -> Column:
    """Return a prefix predicate that matches every file name of ``kind`` and can be pushed down to the scan."""
    return F.col(column).startswith(kind.file_name.partition("%s")[0])
