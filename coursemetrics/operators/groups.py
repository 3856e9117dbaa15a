"""Iterative algorithms over many independent groups of very different sizes.

A distributed algorithm shuffles all rows on every iteration, which is wasteful for groups that fit in
one task. Groups up to a size threshold are bucketed together and solved with NumPy after one shuffle,
and only larger groups use iterative joins. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.session import shuffle_partitions
from coursemetrics.storage.workspace import Stage, materialise, staging

MAX_ROWS_PER_TASK = 500_000
_MAX_ROWS_PACKED = MAX_ROWS_PER_TASK // 10


def solve_per_group(
    df: DataFrame,
    keys: Sequence[str],
    local_solver: Callable[[pd.DataFrame], pd.DataFrame],
    distributed_solver: Callable[[DataFrame, Stage], DataFrame],
    result_schema: str,
    max_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Solve every group and return the keys plus the columns in ``result_schema``.

    Both solvers receive multiple complete groups per call.
    """
    spark = df.sparkSession
    df = materialise(df)
    group_sizes = df.groupBy(*keys).count()
    max_group_size, total_rows = group_sizes.selectExpr(
        "zeroifnull(max(count))", "zeroifnull(sum(count))"
    ).first()
    num_buckets = max(shuffle_partitions(spark), total_rows // MAX_ROWS_PER_TASK)
    schema = f"{df.select(*keys).schema.toDDL()}, {result_schema}"

    def solve_bucketed(small_df: DataFrame) -> DataFrame:
        """Run the local solver per hash bucket. Hashing only balances small groups, so larger ones get their own bucket."""
        bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
        if max_group_size > _MAX_ROWS_PACKED:
            small_df = small_df.join(
                group_sizes.selectExpr(*keys, f"count > {_MAX_ROWS_PACKED} AS _alone"),
                list(keys),
            )
            bucket = F.when(F.col("_alone"), F.xxhash64(*keys)).otherwise(bucket)
        return small_df.groupBy(bucket).applyInPandas(
            lambda pdf: local_solver(pdf), schema
        )

    if max_group_size <= max_rows:
        return solve_bucketed(df)
    oversized_groups = materialise(group_sizes.where(F.col("count") > max_rows))
    with staging(spark) as stage:
        distributed_result = materialise(
            distributed_solver(
                stage(df.join(oversized_groups, list(keys), "left_semi")), stage
            )
        )
    return solve_bucketed(
        df.join(oversized_groups, list(keys), "left_anti")
    ).unionByName(distributed_result)


def index_nodes(
    edges: pd.DataFrame, keys: list[str]
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the sorted ``(keys, node)`` table for a batch of graphs, and each edge's source and target index into it."""
    endpoints = pd.concat(
        edges[[*keys, endpoint]].rename(columns={endpoint: "node"})
        for endpoint in ("source", "target")
    )
    by_node = endpoints.groupby([*keys, "node"])
    source, target = np.split(by_node.ngroup().to_numpy(), 2)
    return by_node.size().index.to_frame(index=False), source, target
