"""Running aggregates and sessionisation that avoid sorting all rows of a hot key in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coursemetrics.functions.times import period_index
from coursemetrics.operators.joins import lookup_join, union_all
from coursemetrics.operators.skew import SKEW_THRESHOLD_ROWS, split_by_skew
from coursemetrics.session import ROWS_PER_TASK, estimate_task_count


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    segment: Column,
    sums: Mapping[str, Column],
    latest: Mapping[str, Column] | None = None,
    max_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key, excluding the current row.

    ``sums`` are cumulative sums starting from 0. ``latest`` holds structs whose leading fields are the
    ordering columns; their running maximum can serve as ``lag`` or as the right side of an as-of join.

    Non-skewed keys use a plain window. Skewed keys are split by ``segment``, which must be non-decreasing
    in sort order; each segment is sorted separately and seeded with the aggregates of earlier segments.
    """
    agg_specs = [(name, F.sum, value) for name, value in sums.items()]
    agg_specs += [(name, F.max, value) for name, value in (latest or {}).items()]

    def with_running_aggregates(
        seeded_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        """Compute running aggregates, starting from the initial values in ``seeded_df``."""
        window = _preceding_window(partition_cols, order_by)
        window_aggs = {
            name: agg_fn(value).over(window) for name, agg_fn, value in agg_specs
        }
        return seeded_df.withColumns(
            {
                name: (
                    F.zeroifnull(value) + F.zeroifnull(name)
                    if name in sums
                    else F.coalesce(value, name)
                )
                for name, value in window_aggs.items()
            }
        )

    regular_df, skewed_df = split_by_skew(df, keys, max_rows)
    segment_keys = [*keys, "_segment"]
    skewed_df = skewed_df.withColumn("_segment", segment)
    segment_seeds = (
        skewed_df.groupBy(*segment_keys)
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in agg_specs))
        .select(
            *segment_keys,
            *(
                agg_fn(name).over(_preceding_window(keys, ["_segment"])).alias(name)
                for name, agg_fn, _ in agg_specs
            ),
        )
    )
    regular_seeded = regular_df.withColumns(
        {name: F.lit(None) for name, _, _ in agg_specs}
    )
    skewed_result = with_running_aggregates(
        lookup_join(skewed_df, segment_seeds, segment_keys), segment_keys
    ).drop("_segment")
    return with_running_aggregates(regular_seeded, keys).unionByName(skewed_result)


def sessionise(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    aggregates: Sequence[Column],
    max_rows: int = SKEW_THRESHOLD_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Group each key's deduplicated rows into sessions and return ``session_start`` and ``aggregates``.

    A gap of more than ``max_gap`` seconds starts a new session. Within a time bucket of that length, only
    the first row can start a session, so skewed keys only need one row sorted per non-empty bucket.

    There can be nearly as many sessions as rows, so a task may hold several times its input in memory.
    The partition count therefore scales with the row count, which is computed eagerly.
    """

    def with_session_start(
        intervals: DataFrame, start_col: str, end_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(start_col)
        gap = F.col(start_col) - F.lag(end_col).over(window)
        marked_df = intervals.withColumn(
            "session_start", F.when(gap.isNull() | (gap > max_gap), F.col(start_col))
        )
        return marked_df.withColumn(
            "session_start", F.max("session_start").over(window)
        )

    regular_df, skewed_df = split_by_skew(df, keys, max_rows)
    bucket_keys = [*keys, "_slot"]
    skewed_df = skewed_df.withColumn("_slot", period_index(time_col, max_gap))
    bucket_bounds = skewed_df.groupBy(*bucket_keys).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    num_partitions = max(
        estimate_task_count(regular_df, rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    parts = [
        # Deduplication, the window and the aggregation all reuse one shuffle by key.
        with_session_start(
            regular_df.repartition(num_partitions, *keys).distinct(), time_col, time_col
        ),
        lookup_join(
            skewed_df.distinct(),
            with_session_start(bucket_bounds, "_first", "_last"),
            bucket_keys,
        ),
    ]
    return union_all(
        part.groupBy(*keys, "session_start").agg(*aggregates) for part in parts
    )


def with_historical_sums(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    step: int,
) -> DataFrame:
    """Add point-in-time ``sums`` of each key's ``events`` over the ``step``-second buckets completed by the row's ``time``.

    Both inputs need a ``time`` column in epoch seconds. Events in the row's own bucket are excluded
    to prevent leakage of current or future data. Only one row per key and bucket is sorted.
    """
    bucket_keys = [*keys, "_step"]
    df = df.withColumn("_step", period_index("time", step))
    values = [value.alias(name) for name, value in sums.items()]
    timeline = events.select(
        *keys, period_index("time", step).alias("_step"), *values
    ).unionByName(
        df.select(*bucket_keys, F.lit(True).alias("_asked")), allowMissingColumns=True
    )
    window = _preceding_window(keys, ["_step"])
    history = (
        timeline.groupBy(*bucket_keys)
        .agg(
            F.bool_or("_asked").alias("_asked"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .select(
            *bucket_keys,
            "_asked",
            *(F.zeroifnull(F.sum(name).over(window)).alias(name) for name in sums),
        )
        .filter("_asked")
    )
    return df.join(history, bucket_keys).drop("_step", "_asked")


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
