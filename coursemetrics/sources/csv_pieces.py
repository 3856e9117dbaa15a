"""Parse CSV files that are too large for one task, using lines read by Spark's text source.

Quoted cells may contain line breaks, so Spark's CSV source reads such a file in a single task. Here each task
concatenates consecutive lines into *runs* and parses each run twice, assuming it starts outside and inside a quoted
cell. A pass over only those results picks the correct one; see Ge et al. (2019), "Speculative distributed CSV data
parsing for big data analytics". Only fragments of records that span runs are shuffled; complete records are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.functions.csv_text import split_cells, split_records
from coursemetrics.storage.workspace import Stage, stage_for_join

LINES_PER_RUN = 8192

_FILE_KEY = ["file_path", "file_size", "file_modification_time"]


def parse_csv_chunks(
    lines: DataFrame, stage: Stage, lines_per_run: int = LINES_PER_RUN
) -> DataFrame:
    """Parse lines into chunks with the ``header`` column names, the raw text of ``rows`` and the offset ``rows_before``.

    ``lines`` must come directly from the text source, split on line feeds only. Each chunk includes its file's
    ``file_path``, ``file_size`` and ``file_modification_time``.
    """
    runs = stage(_with_quote_transitions(_group_lines_into_runs(lines, lines_per_run)))
    # The text source does not report whether the last line ended with a newline.
    text = F.expr(
        r"""if(starts_inside, '"', '\n') || if(unterminated, left(text, length(text) - 1), text)"""
    )
    parsed_runs = runs.join(
        stage_for_join(stage, _with_quote_state_and_offsets(runs)), "run"
    ).withColumn("records", split_records(text))
    fragments = parsed_runs.filter("starts_inside OR ends_inside").selectExpr(
        *_FILE_KEY,
        "struct(file_block_start, run) AS place",
        """stack(2, records_before - 1, if(starts_inside, substring(records[0], 2), NULL),
                    records_before + begun - 1, if(ends_inside AND begun > 0, element_at(records, -1), NULL)
           ) AS (records_before, fragment)""",
    )
    concat_expr = F.expr(
        "array(concat_ws('', sort_array(collect_list(struct(place, fragment))).fragment)) AS records"
    )
    reassembled = stage(
        fragments.filter("fragment IS NOT NULL")
        .groupBy(*_FILE_KEY, "records_before")
        .agg(concat_expr)
    )
    complete_records_sql = "slice(records, 1 + int(starts_inside), greatest(size(records) - int(starts_inside) - int(ends_inside), 0))"
    chunks = parsed_runs.selectExpr(
        *_FILE_KEY, "records_before", f"{complete_records_sql} AS records"
    ).union(reassembled)

    raw_headers = chunks.filter("records_before = 0").selectExpr(
        "file_path", "explode(slice(records, 1, 1)) AS header"
    )
    headers = stage_for_join(
        stage, raw_headers.withColumn("header", split_cells(F.col("header")))
    )
    return chunks.join(headers, "file_path").selectExpr(
        *_FILE_KEY,
        "header",
        "slice(records, if(records_before = 0, 2, 1), size(records)) AS rows",
        "greatest(records_before - 1, 0) AS rows_before",
    )


def _group_lines_into_runs(lines: DataFrame, lines_per_run: int) -> DataFrame:
    with_metadata = lines.selectExpr(
        *(f"_metadata.{name}" for name in [*_FILE_KEY, "file_block_start"]),
        "binary(value) value",
    )
    runs = with_metadata.mapInArrow(
        partial(_concat_line_batches, lines_per_run), with_metadata.schema.toNullable()
    )
    return runs.selectExpr(
        "* EXCEPT (value)",
        r"string(value) || '\n' text",
        "monotonically_increasing_id() run",
    )


def _concat_line_batches(
    lines_per_run: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate adjacent lines into runs. Uses Arrow because no built-in operator does this without a shuffle."""
    for batch in batches:
        block_ends = [
            pc.run_end_encode(batch[name]).run_ends
            for name in ("file_path", "file_block_start")
        ]
        offsets = np.unique(
            np.concatenate([np.arange(0, len(batch), lines_per_run), *block_ends])
        )
        runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), batch["value"])
        run_texts = pc.binary_join(runs, pa.scalar(b"\n", batch["value"].type))
        yield batch.drop_columns("value").take(offsets[:-1]).append_column(
            "value", run_texts
        )


def _with_quote_transitions(runs: DataFrame) -> DataFrame:
    """For both initial quote states, add how many records start in each run and whether it ends inside quotes."""
    records_by_state = {
        "outside": split_records(F.expr(r"'\n' || text")),
        "inside": split_records(F.expr("""'"' || text""")),
    }
    transition_exprs = (
        rf"struct(size({state}) - {num_continued} AS records, endswith(try_element_at({state}, -1), '\n') IS TRUE AS open)"
        f" AS {state}"
        for num_continued, state in enumerate(records_by_state)
    )
    return runs.withColumns(records_by_state).selectExpr(
        *runs.columns, "octet_length(text) AS size", *transition_exprs
    )


def _with_quote_state_and_offsets(runs: DataFrame) -> DataFrame:
    """Resolve whether each run starts and ends inside quotes, and count the records that start in and before it.

    A run either resets the quote state (it ends the same way for both initial states), preserves it or flips it.
    """
    file_window = Window.partitionBy("file_path").orderBy("file_block_start", "run")
    is_flipped = (
        F.count_if(F.expr("outside.open AND NOT inside.open")).over(file_window) % 2
        == 1
    )
    last_reset_state = F.last(
        F.expr("if(outside.open = inside.open, inside.open != flipped, NULL)"), True
    ).over(file_window)
    states = (
        runs.withColumn("flipped", is_flipped)
        .withColumn(
            "ends_inside",
            F.coalesce(last_reset_state, F.lit(False)) != F.col("flipped"),
        )
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(file_window))
        .withColumn(
            "begun", F.expr("if(starts_inside, inside.records, outside.records)")
        )
    )
    # Compare sizes modulo 3 because the lines exclude the three-byte BOM, if the file has one.
    extra_bytes = F.pmod(F.sum("size").over(file_window) - F.col("file_size"), F.lit(3))
    return states.select(
        "run",
        "starts_inside",
        "ends_inside",
        "begun",
        (F.sum("begun").over(file_window) - F.col("begun")).alias("records_before"),
        (F.lead("size").over(file_window).isNull() & (extra_bytes == 1)).alias(
            "unterminated"
        ),
    )
