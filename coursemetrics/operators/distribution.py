"""Exact medians and histograms for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.operators.joins import lookup_join
from coursemetrics.operators.skew import SKEW_THRESHOLD_ROWS, split_by_skew

# A band is a log-scale bucket whose width is about 1/1024 of its values' magnitude.
_BANDS_PER_LOG_UNIT = 1024


def magnitude_band(column: str) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing over finite values."""
    return F.expr(
        f"floor(signum(`{column}`) * log1p(abs(`{column}`)) * {_BANDS_PER_LOG_UNIT})"
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str = "median",
    max_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Compute the median of each group's non-null values, averaging the middle two for an even count.

    Spark's ``median`` holds a whole group in one task's memory, so it is only used for non-skewed groups.
    """
    values = df.selectExpr(*keys, f"double(`{value_col}`) AS value")
    regular_df, skewed_df = (
        part.filter("value IS NOT NULL")
        for part in split_by_skew(values, keys, max_rows)
    )
    # Repartition first: raw rows are cheaper to shuffle than the partial aggregates of ``median``.
    medians = (
        regular_df.repartition(*keys)
        .groupBy(*keys)
        .agg(F.expr("median(value) AS value"))
    )
    counts = skewed_df.groupBy(*keys, "value").agg(F.expr("count(*) AS n"))
    return medians.unionByName(median_of_counts(counts, keys)).withColumnRenamed(
        "value", output_col
    )


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int = 10
) -> DataFrame:
    """Count values in ``bins`` equal-width bins over each group's range, including empty bins.

    Bin edges match NumPy's: the last bin is closed, and a zero-width range is extended by 0.5 on each side.
    """
    values = df.selectExpr(*keys, f"double(`{value_col}`) AS value")
    ranges = (
        values.groupBy(*keys)
        .agg(F.expr("min(value) AS lo"), F.expr("max(value) AS hi"))
        .filter("lo IS NOT NULL")
        .selectExpr(
            *keys,
            "if(lo = hi, lo - 0.5D, lo) AS lo",
            "if(lo = hi, hi + 0.5D, hi) AS hi",
        )
    )

    def build_edge_expr(bin_index: int | str) -> str:
        return f"lo + {bin_index} * ((hi - lo) / {bins})"

    # Compare against the edges directly; dividing by the bin width would put values near an edge in the wrong bin.
    cumulative_counts = [
        "count(value)",
        *(f"count_if(value >= {build_edge_expr(i)})" for i in range(1, bins)),
        "0",
    ]
    return (
        lookup_join(values, ranges, keys)
        .groupBy(*keys, "lo", "hi")
        .agg(F.expr(f"array({', '.join(cumulative_counts)}) AS reaching"))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            *keys,
            "bin",
            f"{build_edge_expr('bin')} AS bin_lo",
            f"if(bin = {bins - 1}, hi, {build_edge_expr('(bin + 1)')}) AS bin_hi",
            "reaching[bin] - reaching[bin + 1] AS n",
        )
    )


def median_of_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's median ``value`` from its distinct values and their frequencies ``n``.

    Values are bucketed into narrow bands by magnitude. A single task only has to hold a group's band
    totals, whose number is bounded by the range of a double, and then the distinct values in its median band.
    """
    band_keys = [*keys, "band"]
    group_window = Window.partitionBy(*keys)
    contains_median = "2 * (up_to - n) <= total AND total <= 2 * up_to"
    counts = counts.withColumn("band", magnitude_band("value"))
    median_bands = (
        counts.groupBy(*band_keys)
        .agg(F.expr("sum(n) AS n"))
        .withColumns(
            {
                "up_to": F.sum("n").over(group_window.orderBy("band")),
                "total": F.sum("n").over(group_window),
            }
        )
        .filter(contains_median)
        .selectExpr(*band_keys, "total", "up_to - n AS below")
    )
    return (
        lookup_join(counts, median_bands, band_keys)
        .withColumn(
            "up_to",
            F.col("below")
            + F.sum("n").over(Window.partitionBy(*band_keys).orderBy("value")),
        )
        .filter(contains_median)
        .groupBy(*keys)
        .agg(F.expr("min(value) / 2 + max(value) / 2 AS value"))
    )
