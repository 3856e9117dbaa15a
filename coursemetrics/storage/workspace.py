"""Stage intermediate results in the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coursemetrics.config import SettingError
from coursemetrics.storage.folders import (
    create_session_folder,
    temporary_folder,
    generate_unique_name,
    write_table,
)

Stage = Callable[..., DataFrame]

_MAX_BROADCAST_BYTES = 128 << 20


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise SettingError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="coursemetrics-"))
    return context.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{generate_unique_name()}"


def materialise(
    rows: DataFrame, folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. Without a ``folder``, the copy is deleted on application exit.

    Unlike an RDD checkpoint, a Parquet copy supports downstream column and partition pruning and
    gives the optimiser accurate size statistics.
    """
    spark = rows.sparkSession
    folder = folder or create_session_folder(
        spark, get_checkpoint_folder(spark), "result"
    )
    return write_table(rows, f"{folder}/rows-{generate_unique_name()}", partition_by)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``materialise`` function whose output is deleted when the context exits."""
    with temporary_folder(spark, get_checkpoint_folder(spark), "staging") as folder:
        yield partial(materialise, folder=folder)


def stage_and_observe(
    stage: Stage, rows: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    """Stage ``rows`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    staged = stage(rows.observe(observation, metric.alias("measure")))
    return staged, observation.get["measure"]


def stage_for_join(stage: Stage, rows: DataFrame) -> DataFrame:
    """Stage ``rows`` and add a broadcast hint if their size as JSON, a conservative estimate, is at most 128 MB."""
    staged, size_bytes = stage_and_observe(
        stage,
        rows,
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))),
    )
    return F.broadcast(staged) if size_bytes <= _MAX_BROADCAST_BYTES else staged
