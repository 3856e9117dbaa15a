"""Select the last row or the top N rows per group. Both operators reduce map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), plus ``aggregates`` over all of the key's rows."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    sort_key = f"struct({', '.join(order_by)})"
    # Use two aggregates so Spark can prune the other columns when only the ordering columns are selected.
    last_row_exprs = {
        "_order": f"max({sort_key})",
        "_rest": f"max_by(struct({', '.join(other_cols)}), {sort_key})",
    }
    all_aggregates = {
        name: F.expr(expr) for name, expr in last_row_exprs.items()
    } | aggregates
    last_df = df.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in all_aggregates.items())
    )
    return last_df.selectExpr(*keys, "_order.*", "_rest.*", *aggregates)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``top_n`` rows per key, numbered from 1 in ``rank_col``.

    For ``top_n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark keeps only
    ``top_n`` rows per key in each map task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= top_n)
