"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent broadcasting when both sides grow with the size of the site.

    Spark estimates a side's size from its files. Exploded arrays and repeated values take many times
    more space as rows, and a broadcast would collect them all to the driver.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe, many-to-one join of ``df`` to ``lookup_df``.

    Adaptive query execution (AQE) only splits a hot key if the join has its own shuffles. A plain join
    before or after an aggregation on the same key reuses that shuffle, sending all rows for the key to
    one task. A null-safe join partitions on different expressions, so it never shares the shuffle.
    """
    renamed_df = lookup_df.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    joined_df = df.join(
        renamed_df,
        F.expr(" AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys)),
        how,
    )
    return joined_df.drop(*(f"_other_{key}" for key in keys))


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other_df``, using null-safe equality."""
    return lookup_join(df, other_df, keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in ``other_df``, using null-safe equality."""
    return lookup_join(df, other_df, keys, "left_anti")


def replace_groups(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Drop rows from ``existing_df`` whose key is in ``groups_df``, then append ``incoming_df``."""
    return anti_join(existing_df, groups_df, keys).unionByName(incoming_df)


def salted_join(
    small_df: DataFrame,
    large_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    num_salts: int = 32,
) -> DataFrame:
    """Perform an inner join salted by ``large_df[spread_by]``, for output much larger than the inputs.

    Adaptive query execution splits partitions by input size, so it would miss this skew.
    """
    salted_df = large_df.withColumn(
        "_lane", F.pmod(F.hash(spread_by), F.lit(num_salts))
    )
    replicated_df = small_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return replicated_df.join(salted_df, [*keys, "_lane"]).drop("_lane")
