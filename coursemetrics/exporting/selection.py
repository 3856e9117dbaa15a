"""Parse the manually entered lists of activities to export and validate them against each course's modules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.functions.parsing import parse_id_list
from coursemetrics.model import ACTIVITY_KEY, KINDS, Kind
from coursemetrics.operators.joins import with_shuffle_hint
from coursemetrics.sources.endpoints import MODULES
from coursemetrics.sources.entities import scan_modules
from coursemetrics.sources.replies import summarise_responses


def filter_configured_courses(settings: DataFrame) -> DataFrame:
    """Keep settings rows that have a course id. An id of 0 means the form was left empty."""
    return settings.filter("course_id != 0")


def select_activities(settings: DataFrame, kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """Return one row per course, kind and listed cmid, with the 1-based position of its last occurrence."""
    stack_args = ", ".join(f"'{kind.name}', {kind.selection_column}" for kind in kinds)
    return (
        filter_configured_courses(settings)
        .selectExpr("course_id", f"stack({len(kinds)}, {stack_args}) AS (kind, cmids)")
        .selectExpr(
            "course_id",
            "kind",
            f"posexplode({parse_id_list('cmids')}) AS (position, cmid)",
        )
        .groupBy("course_id", "kind", "cmid")
        .agg((F.max("position") + 1).alias("list_position"))
    )


def resolve_selection(
    settings: DataFrame, responses: DataFrame, kinds: Sequence[Kind] = KINDS
) -> DataFrame:
    """Assign each listed cmid a ``verdict``: ``ok``, ``wrong_kind``, ``unknown`` or ``no_catalogue``.

    ``instance`` and ``module_name`` are populated only for ``ok`` rows.
    """
    catalogued_courses = summarise_responses(responses, MODULES).selectExpr(
        "course_id", "true AS catalogued"
    )
    verdict = (
        F.when(F.isnull("catalogued"), "no_catalogue")
        .when(F.isnull("listings"), "unknown")
        .when(F.col("modname") == F.col("kind"), "ok")
        .otherwise("wrong_kind")
    )
    return (
        select_activities(settings, kinds)
        .join(catalogued_courses, "course_id", "left")
        .join(with_shuffle_hint(scan_modules(responses)), ACTIVITY_KEY, "left")
        .withColumn("verdict", verdict)
        .selectExpr(
            "course_id",
            "kind",
            "cmid",
            "list_position",
            "verdict",
            "if(verdict = 'ok', instance, NULL) AS instance",
            "if(verdict = 'ok', module_name, NULL) AS module_name",
        )
    )


def get_selected_activities(selection: DataFrame, kind: Kind) -> DataFrame:
    """Return the activities of the given kind whose verdict is ``ok``."""
    return selection.filter(f"verdict = 'ok' AND kind = '{kind.name}'").drop(
        "verdict", "kind"
    )


def get_rejected_selection(selection: DataFrame) -> DataFrame:
    """Return the listed cmids that cannot be exported, with the reason in ``verdict``."""
    return selection.filter("verdict != 'ok'").select(
        "course_id", "kind", "cmid", "verdict"
    )
