"""Streaming table sinks, and a helper that replays a stored table as a stream."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursemetrics.operators.joins import lookup_join, semi_join
from coursemetrics.storage import folders
from coursemetrics.storage.table import KeyedTable
from coursemetrics.storage.workspace import get_checkpoint_folder, staging

# Keep partitions small: a micro-batch reads all detail rows of every partition it updates.
STATE_PARTITION_BYTES = 16 << 20


@dataclass(frozen=True)
class LiveTable:
    """A stream of ``changes``, its ``foreachBatch`` handler, and a reader for the output table.

    On restart, Spark calls ``apply`` again with the uncommitted micro-batch. Every ``apply`` is idempotent:
    it either upserts by key or appends under the batch ID, so a retry never drops or duplicates rows.
    """

    folder: str
    changes: DataFrame
    apply: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query checkpointed in ``folder``, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = self.changes.writeStream.outputMode("update").foreachBatch(self.apply)
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], salt_buckets: int = 64
) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side combine, so duplicates from different input
    partitions are first reduced by a salted key, in up to ``salt_buckets`` separate tasks.
    """
    salted_df = stream_df.withColumn("_lane", F.spark_partition_id() % salt_buckets)
    return (
        salted_df.dropDuplicates([*keys, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(keys))
    )


def build_upsert_table(
    changes_df: DataFrame, folder: str, keys: Sequence[str]
) -> LiveTable:
    """Build a live table for a streaming aggregation by ``keys``; each micro-batch upserts only changed rows."""
    table = KeyedTable(
        changes_df.sparkSession, f"{folder}/table", keys, partitioned_by=keys
    )
    return LiveTable(
        folder, changes_df, lambda batch_df, _: table.replace(batch_df), table.read
    )


def build_running_totals_table(
    changes_df: DataFrame,
    folder: str,
    group_keys: Sequence[str],
    deltas: Mapping[str, Column],
    add_derived_columns: Callable[[DataFrame], DataFrame],
    levels: Sequence[Column] = (),
) -> LiveTable:
    """Build a live table of running totals by ``group_keys``.

    Each micro-batch adds the ``deltas`` aggregates to the stored totals and overwrites the ``levels`` aggregates.
    A negative delta retracts a key's earlier contribution, so a batch reads only totals, never per-key history.
    Each total records its last batch ID, which prevents a retried batch from being counted twice.
    """
    table = KeyedTable(
        changes_df.sparkSession,
        f"{folder}/table",
        group_keys,
        partitioned_by=group_keys,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staging(changes_df.sparkSession) as stage:
            totals_df = stage(
                batch_df.groupBy(*group_keys).agg(
                    *levels, *(delta.alias(name) for name, delta in deltas.items())
                )
            )
            if table.exists():
                stored_df = table.read(around=totals_df).select(
                    *group_keys, F.struct("_batch", *deltas).alias("stored")
                )
                pending_df = lookup_join(
                    totals_df, stored_df, group_keys, "left"
                ).filter(f"NOT stored._batch <=> {batch_id}")
                totals_df = pending_df.withColumns(
                    {c: F.expr(f"{c} + zeroifnull(stored.{c})") for c in deltas}
                ).drop("stored")
            table.replace(
                add_derived_columns(totals_df).withColumn(
                    "_batch", F.lit(batch_id).cast("long")
                )
            )

    return LiveTable(
        folder, changes_df, process_batch, lambda: table.read().drop("_batch")
    )


def track_max_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """For each key in a micro-batch, return its maximum version before (``old``) and after (``new``) the batch."""
    arrival = F.struct(
        F.struct(*version_cols).alias("version"), _batch_time().alias("batch")
    )
    versions_df = (
        df.withColumn("arrival", arrival)
        .groupBy(*keys)
        .agg(F.collect_set("arrival").alias("arrivals"))
    )
    prior_arrivals = F.filter("arrivals", lambda x: x["batch"] != F.col("now"))
    return versions_df.withColumn("now", _batch_time()).select(
        *keys,
        F.array_max(prior_arrivals)["version"].alias("old"),
        F.array_max("arrivals")["version"].alias("new"),
    )


def track_running_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key in a micro-batch, return its running ``count`` and its prior count capped at 2 (``before``).

    State is three numbers per key, regardless of row count. The batch timestamps of all rows except the first
    sum to ``count - 1`` times the current batch timestamp only if all of those rows are in the current batch.
    """
    batch_millis = F.unix_millis(_batch_time()).cast("decimal(18)")
    grouped = df.withColumn("stamp", batch_millis).groupBy(*keys)
    state_df = grouped.agg(
        F.count("*").alias("count"),
        F.min("stamp").alias("first"),
        F.sum("stamp").alias("total"),
    )
    prior_count_sql = "CASE WHEN first = now THEN 0 WHEN total - first = (count - 1) * now THEN 1 ELSE 2 END AS before"
    return state_df.withColumn("now", batch_millis).selectExpr(
        *keys, "count", prior_count_sql
    )


def build_summary_table(
    changes_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    group_keys: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
    rereads: bool = False,
    partition_bytes: int = STATE_PARTITION_BYTES,
) -> LiveTable:
    """Build a live table that rolls up a streaming aggregation by ``keys`` to the coarser ``group_keys``.

    Spark cannot chain two aggregations in update mode, so the first is stored as a detail table and each
    micro-batch applies ``summarise`` to the affected groups; a group may produce any number of rows.
    Only those groups' partitions are read. If ``summarise`` scans its input more than once, set ``rereads``
    to stage the input first.
    """
    make_table = partial(KeyedTable, changes_df.sparkSession, partitioned_by=group_keys)
    detail_table = make_table(
        f"{folder}/details", keys, partition_bytes=partition_bytes
    )
    summary_table = make_table(f"{folder}/table", group_keys)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_groups_df = (
            detail_table.replace(batch_df).select(*group_keys).distinct()
        )
        detail_df = semi_join(
            detail_table.read(around=affected_groups_df), affected_groups_df, group_keys
        )
        with staging(changes_df.sparkSession) as stage:
            summary_table.replace(
                summarise(stage(detail_df) if rereads else detail_df),
                cleared=affected_groups_df,
            )

    return LiveTable(folder, changes_df, process_batch, summary_table.read)


def replay(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay ``df`` as a stream of ``num_batches`` micro-batches, or slightly more, to backfill a live table."""
    spark = df.sparkSession
    folder = folders.create_session_folder(
        spark, get_checkpoint_folder(spark), "arrivals"
    )
    df.write.mode("append").option(
        "maxRecordsPerFile", -(-df.count() // num_batches)
    ).parquet(folder)
    num_files = folders.count_files(spark, folder) - folders.exists(
        spark, f"{folder}/_SUCCESS"
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", max(num_files // num_batches, 1))
        .parquet(folder)
    )


def _batch_time() -> Column:
    """Return the micro-batch timestamp. In a stream, ``current_timestamp`` is fixed per batch, even across retries."""
    return F.current_timestamp()
