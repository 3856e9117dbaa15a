"""Reproducible simple random sampling per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.operators.ranking import top_per_key


def sample_per_key(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per key, uniformly and without replacement. Smaller groups are kept whole.

    Each row gets an exponentially distributed arrival time derived from a hash, and the earliest rows
    are selected, so the sample does not depend on partitioning. Duplicate rows are counted rather than
    numbered: the gaps between the order statistics of ``n`` such times are exponential with rates ``n``,
    ``n - 1``, ... (Renyi 1953), and at most ``sample_size`` of them can be selected.
    """
    columns = df.columns
    copies = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(sample_size)))),
        )
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns, "_copy"), 11) / 2.0**53
    )
    interarrival_time = -F.log1p(-uniform) / F.expr("_copies - _copy + 1")
    arrivals = copies.withColumn(
        "_arrival",
        F.sum(interarrival_time).over(Window.partitionBy(*columns).orderBy("_copy")),
    )
    return top_per_key(arrivals, keys, ["_arrival"], sample_size, "_place").select(
        *columns
    )
