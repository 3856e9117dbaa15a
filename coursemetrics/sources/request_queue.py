"""Persist requests in slices before sending any, so that an interrupted download loses at most one slice."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from coursemetrics.session import force_evaluation
from coursemetrics.sources.service import (
    REQUEST_COLUMNS,
    RESPONSES_SCHEMA,
    FetchPolicy,
    Service,
    work_through,
)
from coursemetrics.storage import folders
from coursemetrics.storage.table import AppendTable
from coursemetrics.storage.workspace import stage_and_observe, staging

QUEUES_FOLDER = "_queues"

# Large enough to amortise job startup, while bounding how much each task has to sort.
_SLICES_PER_JOB = 32


class RequestQueue:
    """A durable queue stored under the ``landed`` responses table. Like the responses, its requests hold raw user ids.

    The queue is immutable. Each slice is split round-robin into one *shard* per partition (*lane*). A task writes
    its shard of one slice before starting the next, without waiting for other tasks. A shard is complete once
    its file is in the table, so writing the responses and acknowledging the requests are a single commit.
    """

    def __init__(self, responses_table: AppendTable, name: str):
        self.landed, self.name = responses_table, name
        self._spark = responses_table.spark
        self._folder = f"{responses_table.path}/{QUEUES_FOLDER}/{name}"
        self._note = f"{self._folder}/slices.json"

    def is_filled(self) -> bool:
        return folders.exists(self._spark, self._note)

    def fill(self, requests: DataFrame, service: Service, policy: FetchPolicy) -> None:
        """Persist the requests, unless a previous run already did."""
        if self.is_filled():
            return
        write_id = folders.generate_unique_name()
        with staging(self._spark) as stage:
            requests, request_count = stage_and_observe(
                stage, requests.select(*REQUEST_COLUMNS), F.count("*")
            )
            sliced = service.prepare(requests).repartition(
                request_count // policy.slice_requests + 1
            )
            sliced.write.option("maxRecordsPerFile", policy.slice_requests).parquet(
                f"{self._folder}/{write_id}"
            )
        names = folders.children(self._spark, f"{self._folder}/{write_id}")
        files = [f"{write_id}/{name}" for name in names if name.endswith(".parquet")]
        manifest = {
            "schema": sliced.schema.toDDL(),
            "files": files,
            "lanes": policy.tasks,
        }
        folders.write_text_atomic(self._spark, self._note, json.dumps(manifest))

    def drain(self, service: Service, policy: FetchPolicy) -> DataFrame:
        """Fetch and write all pending shards, then return the attempts from every slice."""
        manifest = json.loads(folders.read_text(self._spark, self._note))
        empty_responses = self._spark.createDataFrame([], RESPONSES_SCHEMA).limit(0)
        batch_uri = folders.qualify_path(
            self._spark, self.landed.begin(empty_responses, f"{self.name}.tries")
        )
        fetch_and_write = partial(
            _fetch_and_write_shards,
            service,
            policy,
            to_arrow_schema(empty_responses.schema),
            batch_uri,
        )
        partition_id = (F.col("_metadata.row_index") % manifest["lanes"]).cast("int")
        shard = F.format_string("lane-%s-%s", partition_id, "_metadata.file_name")
        for start in range(0, len(manifest["files"]), _SLICES_PER_JOB):
            slice_paths = (
                f"{self._folder}/{file}"
                for file in manifest["files"][start : start + _SLICES_PER_JOB]
            )
            requests = self._spark.read.schema(manifest["schema"]).parquet(*slice_paths)
            partitioned = requests.withColumns(
                {"_lane": partition_id, "_share": shard}
            ).repartitionById(policy.tasks, "_lane")
            force_evaluation(
                partitioned.drop("_lane")
                .sortWithinPartitions("_share")
                .mapInArrow(fetch_and_write, empty_responses.schema)
            )
        return self.landed.read(f"{self.name}.")


def _fetch_and_write_shards(
    service: Service,
    policy: FetchPolicy,
    schema: pa.Schema,
    uri: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Fetch each pending shard and write it atomically by renaming a temporary file that readers ignore."""
    fs, folder = folders.open_in_task(uri)
    for shard, group in groupby(_group_by_shard(batches), itemgetter(0)):
        if fs.get_file_info(f"{folder}/{shard}").is_file:
            continue
        response_batches = work_through(
            service, policy, schema, map(itemgetter(1), group)
        )
        temp_path = f"{folder}/_{folders.generate_unique_name()}"
        with pq.ParquetWriter(temp_path, schema, filesystem=fs) as writer:
            for batch in response_batches:
                writer.write_batch(batch)
        fs.move(temp_path, f"{folder}/{shard}")
    return iter(())


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(shard, requests)`` for each run of consecutive requests in the same shard."""
    for batch in batches:
        shards = pc.run_end_encode(batch["_share"])
        requests = batch.drop_columns("_share")
        for shard, (start, end) in zip(
            shards.values.to_pylist(), pairwise([0, *shards.run_ends.to_pylist()])
        ):
            yield shard, requests.slice(start, end - start)
