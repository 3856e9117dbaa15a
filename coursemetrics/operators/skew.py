"""Detection of skewed groups, so that only they incur the cost of skew handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.operators.joins import semi_join, anti_join

SKEW_THRESHOLD_ROWS = 50_000

# Caps the skewed keys that are collected and broadcast at a few megabytes.
_MAX_SKEWED_GROUPS = 200_000


def split_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int = SKEW_THRESHOLD_ROWS,
    row_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ``(non_skewed, skewed)`` rows, where a skewed group has more than ``max_rows`` rows.

    If more than 200,000 groups exceed the threshold, the smallest are treated as non-skewed; none of
    those can hold more than 1/200,000 of the rows.

    Group sizes are computed eagerly, so plans that reuse either result do not recompute them. If no
    group is skewed, the optimiser prunes all work on the second result. Passing a known total
    ``row_count`` skips the aggregation when it is at most ``max_rows``.
    """
    if not keys:
        return df.limit(0), df
    if row_count is not None and row_count <= max_rows:
        return df, df.limit(0)
    group_sizes = (
        df.groupBy(*keys).agg(F.expr("count(*) AS _size")).filter(f"_size > {max_rows}")
    )
    largest_groups = group_sizes.orderBy(F.desc("_size"), *keys).limit(
        _MAX_SKEWED_GROUPS
    )
    collected_groups = largest_groups.toArrow()
    if not collected_groups.num_rows:
        return df, df.limit(0)
    skewed_keys = F.broadcast(
        df.sparkSession.createDataFrame(collected_groups, largest_groups.schema)
    )
    return anti_join(df, skewed_keys, keys), semi_join(df, skewed_keys, keys)
