"""Fallback parser for response bodies that Spark's parser cannot or should not handle; see ``bodies``.

Each body is validated, then parsed one record at a time. Records are emitted in bounded slices as soon as each
is full, so a task holds little more than the body's text in memory, and later steps can repartition the slices.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from coursemetrics.functions.json_fields import integer, text
from coursemetrics.sources.bodies import mask_numbers
from coursemetrics.sources.endpoints import Endpoint
from coursemetrics.sources.json_text import JsonText

RECORDS_PER_SLICE = 4096


def parse_in_slices(attempts: DataFrame, endpoints: Sequence[Endpoint]) -> DataFrame:
    """Parse the attempts deferred by ``parse_bodies`` into one row per slice of records, at least one per attempt.

    A slice's records start at its ``first_position``. Only the first slice keeps the ``body``.
    """
    slice_batches = partial(
        _slice_batches,
        {endpoint.function: endpoint for endpoint in endpoints},
        RECORDS_PER_SLICE,
    )
    return attempts.mapInArrow(slice_batches, attempts.schema.toNullable()).withColumn(
        "message", mask_numbers("message")
    )


def _slice_batches(
    endpoints: dict[str, Endpoint], size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        for updates in _slice_body(
            row["body"][0], endpoints.get(row["wsfunction"][0].as_py()), size
        ):
            updated_columns = {
                name: pa.array([value], row[name].type)
                for name, value in updates.items()
            }
            yield pa.record_batch(
                {
                    name: updated_columns.get(name, row[name])
                    for name in row.column_names
                }
            )


def _slice_body(
    body: pa.StringScalar, endpoint: Endpoint | None, size: int
) -> Iterator[dict]:
    """For each slice, yield the column values that override those of the input row."""
    try:
        document = JsonText(str(body.as_buffer(), errors="replace"))
    except ValueError:
        yield {"reason": "bad_json"}
        return
    envelope = document.members(document.root)
    if document.value(envelope.get("exception")):
        yield {
            "reason": "exception",
            "message": text.of(document.value(envelope.get("message"))),
        }
    elif endpoint is None:
        yield {"reason": None}
    else:
        records = _extract_records(document, envelope, endpoint)
        yield {"reason": None, endpoint.name: list(islice(records, size))}
        for position, slice_records in zip(
            count(size, size), iter(lambda: list(islice(records, size)), [])
        ):
            yield {
                "reason": None,
                "body": None,
                "first_position": position,
                endpoint.name: slice_records,
            }


def _extract_records(
    document: JsonText, envelope: dict[str, int], endpoint: Endpoint
) -> Iterator[dict]:
    def parse_records(
        array_offset: int | None, **parent_fields: int | None
    ) -> Iterator[dict]:
        for record in (
            document.value(offset)
            for offset in document.elements(array_offset)
            if document.type_of(offset) == "object"
        ):
            yield {
                name: field.of(record.get(name))
                for name, field in endpoint.fields.items()
            } | parent_fields

    outer_key, *inner_keys = endpoint.path
    default_offset = document.root if endpoint.or_bare_list else None
    outer_offset = (
        envelope.get(outer_key, default_offset) if outer_key else document.root
    )
    if not inner_keys:
        yield from parse_records(outer_offset)
        return
    for parent in map(document.members, document.elements(outer_offset)):
        parent_fields = {
            name: integer.of(document.value(parent.get(name)))
            for name in filter(None, [endpoint.parent_id])
        }
        yield from parse_records(parent.get(inner_keys[0]), **parent_fields)
