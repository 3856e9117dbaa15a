"""Distributed prefix sums over groups of any size, using only built-in operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.operators.joins import lookup_join
from coursemetrics.storage.workspace import Stage


def with_sums_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    stage: Stage,
) -> DataFrame:
    """Add ``<column>_before`` for each of ``value_cols``: its sum over the preceding rows of the same group.

    Rows are range-partitioned, so a large group spans many partitions. Each partition computes local prefix
    sums and adds the totals of the preceding partitions; only those totals are gathered in a single task.
    Staging fixes the sampled partition boundaries, which must be the same in both steps.
    """

    def exclusive_prefix_sum(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    partitioned = stage(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*group_cols, "_range"]
    partition_totals = partitioned.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in value_cols)
    )
    offsets = F.struct(
        *(
            exclusive_prefix_sum(column, group_cols, ["_range"]).alias(column)
            for column in value_cols
        )
    )
    local_sums = partitioned.withColumns(
        {
            f"{column}_before": exclusive_prefix_sum(column, keys, order_cols)
            for column in value_cols
        }
    )
    joined = lookup_join(
        local_sums, partition_totals.select(*keys, offsets.alias("_carried")), keys
    )
    global_sums = {
        f"{column}_before": F.col(f"{column}_before") + F.col("_carried")[column]
        for column in value_cols
    }
    return joined.withColumns(global_sums).drop("_range", "_carried")
