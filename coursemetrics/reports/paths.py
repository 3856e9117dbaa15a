"""Report on student transitions between the activities of a course."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.rows import get_distinct_actions
from coursemetrics.functions.rounding import percentage
from coursemetrics.functions.times import HOUR, period_index
from coursemetrics.model import ENROLMENT_KEY, Facts
from coursemetrics.operators.distribution import exact_median
from coursemetrics.operators.joins import lookup_join
from coursemetrics.operators.ordered import with_preceding_aggregates
from coursemetrics.operators.skew import SKEW_THRESHOLD_ROWS
from coursemetrics.storage.workspace import materialise, staging

_SOURCE_KEY = ["course_id", "from_kind", "from_cmid"]
_TRANSITION_KEY = [*_SOURCE_KEY, "to_kind", "to_cmid"]


def activity_paths(
    facts: Facts, skew_threshold: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Compute the transition count and median time gap for each ordered pair of activities in a course.

    A transition is two consecutive actions by a student on different activities of a course. ``share_pct``
    is the pair's share of all transitions from its source activity. Students or pairs with more than
    ``skew_threshold`` rows are split to mitigate skew.
    """
    order_by = ["time", "cmid", "kind"]
    actions = get_distinct_actions(facts)
    with staging(actions.sparkSession) as stage:
        with_previous = with_preceding_aggregates(
            stage(actions),
            ENROLMENT_KEY,
            order_by,
            period_index("time", HOUR),
            {},
            {"last": F.struct(*order_by)},
            skew_threshold,
        )
        transitions = materialise(
            with_previous.filter("last.kind != kind OR last.cmid != cmid").selectExpr(
                *ENROLMENT_KEY,
                "last.kind AS from_kind",
                "last.cmid AS from_cmid",
                "kind AS to_kind",
                "cmid AS to_cmid",
                "time - last.time AS gap",
            )
        )
    counts = transitions.groupBy(*_TRANSITION_KEY).agg(
        F.expr("count(*) AS moves"), F.expr("count(DISTINCT anon_user) AS students")
    )
    with_medians = counts.join(
        exact_median(
            transitions, _TRANSITION_KEY, "gap", "median_gap_seconds", skew_threshold
        ),
        _TRANSITION_KEY,
    )
    with_totals = lookup_join(
        with_medians,
        transitions.groupBy(*_SOURCE_KEY).agg(F.expr("count(*) AS leaving")),
        _SOURCE_KEY,
    )
    return with_totals.withColumn(
        "share_pct", percentage(F.col("moves"), F.col("leaving"))
    ).drop("leaving")
