"""Compute one row of unrounded statistics per activity. Input rows are not deduplicated.

Summaries, chart markers, splits, trends and findings are all projections of this table. Summaries need
a single scan of the input. Only quiz trends need a second scan, which the optimiser prunes
when the trend columns are not selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.rows import (
    STUDENT_ACTIVITY_KEY,
    union_measures,
    select_analysis_columns,
    normalise_measures,
)
from coursemetrics.functions.measures import PASS_MARK, is_passing
from coursemetrics.functions.rounding import (
    round_exact,
    round_scaled,
    rounded_mean,
    rounded_percentage,
)
from coursemetrics.model import (
    ACTIVITY_KEY,
    FORUM,
    KIND_ACTIVITY_KEY,
    QUIZ,
    Facts,
    Kind,
)
from coursemetrics.operators.distribution import exact_median, median_of_counts
from coursemetrics.operators.joins import union_all
from coursemetrics.operators.skew import SKEW_THRESHOLD_ROWS, split_by_skew
from coursemetrics.storage.workspace import Stage, materialise, stage_and_observe

# Minimum number of posts for a student to count as active in a forum.
MIN_ACTIVE_POSTS = 2
# Minimum number of attempts with both a duration and a score for a quiz to get a scatter plot or trend.
MIN_PAIRS = 3

# Output column -> (aggregate expression, function that merges an activity's partial aggregates).
_AGGREGATES = {
    "from_file": ("count(file_row) > 0", "bool_or"),
    "n_rows": ("count(*)", "sum"),
    "n_values": ("count(value)", "sum"),
    "n_pass": ("count_if(passed)", "sum"),
    "total_value": ("sum(value)", "sum"),
    "min_value": ("min(value)", "min"),
    "max_value": ("max(value)", "max"),
    "n_minutes": ("count(minutes)", "sum"),
    "total_minutes": ("sum(minutes)", "sum"),
    "n_ontime": ("count_if(on_time)", "sum"),
    "n_late": ("count_if(NOT on_time)", "sum"),
}
# Regression of score (y) on minutes (x), over rows where both are non-null.
_REGRESSION_AGGREGATES = {
    "pairs": "regr_count(value, minutes)",
    "mean_x": "regr_avgx(value, minutes)",
    "mean_y": "regr_avgy(value, minutes)",
    "sxx": "regr_sxx(value, minutes)",
    "syy": "regr_syy(value, minutes)",
    "sxy": "regr_sxy(value, minutes)",
    "min_x": "min(minutes) FILTER (WHERE value IS NOT NULL)",
    "max_x": "max(minutes) FILTER (WHERE value IS NOT NULL)",
    "min_y": "min(value) FILTER (WHERE minutes IS NOT NULL)",
    "max_y": "max(value) FILTER (WHERE minutes IS NOT NULL)",
}
_STUDENT_AGGREGATES = {"users_unknown": "bool_or(users_unknown)"}
# These expect one row per student. ``students`` is null if the activity's file had no user column.
_STUDENT_COUNTS = {
    "students": "if(bool_or(users_unknown), NULL, count(anon_user))",
    "n_active": f"count_if(anon_user IS NOT NULL AND n_rows >= {MIN_ACTIVE_POSTS})",
    "n_single": f"count_if(anon_user IS NOT NULL AND n_rows < {MIN_ACTIVE_POSTS})",
}


def compute_activity_statistics(
    df: DataFrame,
    kind: Kind,
    pass_mark: float = PASS_MARK,
    stage: Stage = materialise,
    max_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Compute statistics for every activity in ``df``, which may hold stored or newly exported rows."""
    measures = _prepare_measures(df, kind, pass_mark)
    partials_df, row_count = stage_and_observe(
        stage, _aggregate_grouping_sets(measures), F.count("*")
    )
    student_counts = (
        F.max(F.when(F.col("by_student"), F.col(name))).alias(name)
        for name in _STUDENT_COUNTS
    )
    merge_exprs = [*_merge_aggregates("by_title"), *student_counts]
    # Spark's exact percentile buffers an activity's distinct values in one task, so use it only for non-skewed keys.
    non_skewed_df, skewed_df = split_by_skew(
        partials_df, ACTIVITY_KEY, max_rows, row_count
    )
    medians = median_of_counts(
        skewed_df.selectExpr(*ACTIVITY_KEY, "level AS value", "n_rows AS n").dropna(),
        ACTIVITY_KEY,
    )
    statistics = _aggregate_totals(
        non_skewed_df,
        [*merge_exprs, F.expr("percentile(level, 0.5, n_rows) AS median_value")],
    ).unionByName(
        _aggregate_totals(skewed_df, merge_exprs).join(
            medians.withColumnRenamed("value", "median_value"), ACTIVITY_KEY, "left"
        )
    )
    trends = (
        (measures if kind is QUIZ else measures.limit(0))
        .groupBy(*ACTIVITY_KEY)
        .agg(*_alias_aggregates(_REGRESSION_AGGREGATES))
    )
    return _with_kind_and_pass_mark(
        statistics.join(trends, ACTIVITY_KEY, "left").fillna({"pairs": 0}),
        kind,
        pass_mark,
    )


def compute_basic_statistics(
    df: DataFrame, kind: Kind, pass_mark: float = PASS_MARK
) -> DataFrame:
    """Compute the subset of ``compute_activity_statistics`` needed for rates, splits and trends, without staging."""
    measures = _prepare_measures(df, kind, pass_mark)
    if kind is not FORUM:
        return _with_kind_and_pass_mark(
            _aggregate_totals(
                measures,
                [*_base_aggregates(), *_alias_aggregates(_REGRESSION_AGGREGATES)],
            ),
            kind,
            pass_mark,
        )
    students = measures.groupBy(*STUDENT_ACTIVITY_KEY).agg(
        *_alias_aggregates(_STUDENT_AGGREGATES), F.expr("count(*) AS n_rows")
    )
    counts = students.groupBy(*ACTIVITY_KEY).agg(
        F.expr("sum(n_rows) AS n_rows"), *_alias_aggregates(_STUDENT_COUNTS)
    )
    return _with_kind_and_pass_mark(counts, kind, pass_mark)


def compute_value_statistics(facts: Facts, pass_mark: float = PASS_MARK) -> DataFrame:
    """Compute basic statistics and medians for multiple activity kinds that have scores or grades."""
    basic_statistics = union_all(
        compute_basic_statistics(df, kind, pass_mark) for kind, df in facts.items()
    )
    medians = exact_median(
        union_measures(facts), KIND_ACTIVITY_KEY, "value", "median_value"
    )
    return basic_statistics.join(medians, KIND_ACTIVITY_KEY, "left")


def mean_value(digits: int) -> Column:
    return rounded_mean(F.col("total_value"), F.col("n_values"), digits)


def median_value(digits: int) -> Column:
    return round_scaled(F.col("median_value"), digits)


def pass_rate() -> Column:
    """Return the percentage of scored attempts (not students) that pass."""
    return rounded_percentage(F.col("n_pass"), F.col("n_values"))


def on_time_rate() -> Column:
    return rounded_percentage(F.col("n_ontime"), F.expr("n_ontime + n_late"))


def active_rate() -> Column:
    return rounded_percentage(F.col("n_active"), F.expr("n_active + n_single"))


def correlation() -> Column:
    """Return Pearson's r between duration and score, rounded to two decimals, or null if either is constant."""
    r = F.expr(
        "CASE WHEN min_x < max_x AND min_y < max_y THEN try_divide(sxy, sqrt(sxx) * sqrt(syy)) END"
    )
    return round_exact(r, 2)


def _prepare_measures(df: DataFrame, kind: Kind, pass_mark: float) -> DataFrame:
    """Normalise measures and add ``title``, ``passed`` and the sort key ``seen`` (file row, or load time if null)."""
    sort_key_sql = "ifnull(file_row, unix_micros(loaded_at)) AS seen"
    title_sql = f"{kind.title_column} AS title"
    measures = normalise_measures(
        select_analysis_columns(df, kind),
        kind,
        "file_row",
        "users_unknown",
        sort_key_sql,
        title_sql,
    )
    return measures.withColumn("passed", is_passing("value", pass_mark))


def _aggregate_grouping_sets(measures: DataFrame) -> DataFrame:
    """Compute each activity's student counts and partial aggregates by title and by value (``level``).

    Title is a grouping key rather than an aggregate, so all aggregates stay numeric and avoid a sort.
    """
    grouping_cols = ["title", "anon_user", "level"]
    aggregated_df = (
        measures.withColumns(
            {"level": F.col("value"), "seen": F.expr(f"ifnull(seen, {-(2**63)}L)")}
        )
        .groupingSets(
            [[*ACTIVITY_KEY, name] for name in grouping_cols],
            *ACTIVITY_KEY,
            *grouping_cols,
        )
        .agg(
            F.expr("grouping(title) = 0 AS by_title"),
            F.expr("grouping(anon_user) = 0 AS by_student"),
            F.expr("min(seen) AS seen"),
            *_base_aggregates(),
            *_alias_aggregates(_STUDENT_AGGREGATES),
        )
    )
    student_rollup = aggregated_df.groupBy(
        *ACTIVITY_KEY, "by_title", "by_student", "title", "level"
    )
    return student_rollup.agg(
        F.expr("min(seen) AS seen"),
        *_merge_aggregates(),
        *_alias_aggregates(_STUDENT_COUNTS),
    )


def _aggregate_totals(df: DataFrame, aggregates: list[Column]) -> DataFrame:
    """Aggregate to one row per activity, taking the first non-empty ``title`` in ``seen`` order."""
    first_title = F.expr(
        "min(if(title != '', struct(seen, title), NULL)).title AS title"
    )
    totals = df.groupBy(*ACTIVITY_KEY).agg(first_title, *aggregates)
    return totals.selectExpr(
        "* EXCEPT (from_file)", "if(from_file, 'file', 'stored') AS source"
    )


def _with_kind_and_pass_mark(
    statistics: DataFrame, kind: Kind, pass_mark: float
) -> DataFrame:
    if "title" in statistics.columns:
        statistics = statistics.withColumn(
            "title", F.coalesce("title", F.lit(kind.untitled))
        )
    return statistics.selectExpr(
        f"'{kind.name}' AS kind", "*", f"double({pass_mark}) AS pass_mark"
    )


def _base_aggregates() -> list[Column]:
    return _alias_aggregates(
        {name: agg_sql for name, (agg_sql, _) in _AGGREGATES.items()}
    )


def _merge_aggregates(condition: str = "true") -> list[Column]:
    return _alias_aggregates(
        {
            name: f"{merge_fn}({name}) FILTER (WHERE {condition})"
            for name, (_, merge_fn) in _AGGREGATES.items()
        }
    )


def _alias_aggregates(aggregates: dict[str, str]) -> list[Column]:
    return [F.expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregates.items()]
