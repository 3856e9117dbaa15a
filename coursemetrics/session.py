"""SparkSession setup for the CLI, and helpers for submitting jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

ROWS_PER_TASK = 250_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Live tables never evict their state, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Above this threshold Spark runs one listing task per directory, which only pays off well above the default of 32.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # A single job generates more classes than the default cache holds, and streams reuse theirs in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and any overrides. Master and sizing come from spark-submit."""
    merged_settings = RECOMMENDED_SETTINGS | (settings or {})
    return (
        SparkSession.builder.appName("coursemetrics")
        .config(map=merged_settings)
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for small but expensive rows that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Count ``df`` and return the tasks needed at ``rows_per_task`` each, or up to 25 times as many to use idle cores."""
    row_count = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        row_count // rows_per_task + 1, min(25 * row_count // rows_per_task, num_cores)
    )


def force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` for its side effects and discard the output."""
    df.write.format("noop").mode("append").save()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run a few independent jobs concurrently so that they share the executors."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Apply ``job`` to all items concurrently and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, *(partial(job, item) for item in items)))
    )
