"""The chart job: render one captioned SVG image per activity and chart type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.drawing import SVG_HEADER, SVG_FOOTER, build_chart_elements
from coursemetrics.analysis.statistics import compute_activity_statistics
from coursemetrics.functions.measures import PASS_MARK
from coursemetrics.model import KIND_ACTIVITY_KEY, Facts, Kind
from coursemetrics.operators.joins import union_all
from coursemetrics.session import map_concurrently
from coursemetrics.storage import folders
from coursemetrics.storage.csv_files import COURSE_FOLDER
from coursemetrics.storage.text_files import write_text_files
from coursemetrics.storage.workspace import staging


def render_charts(facts: Facts, output: str, pass_mark: float = PASS_MARK) -> DataFrame:
    """Overwrite ``output/charts`` with the charts of all activities and return an index of their relative paths."""
    spark = next(iter(facts.values())).sparkSession
    path = F.format_string(f"{COURSE_FOLDER}/%s", "course_id", "file_name").alias(
        "path"
    )
    with staging(spark) as stage:

        def stage_chart_elements(kind: Kind) -> DataFrame:
            statistics = stage(
                compute_activity_statistics(facts[kind], kind, pass_mark, stage)
            )
            return stage(build_chart_elements(facts[kind], statistics, kind))

        elements = union_all(
            map_concurrently(spark, stage_chart_elements, facts).values()
        )
        with folders.publishing(spark, output, "charts") as draft_dir:
            sort_columns = ["course_id", "file_name", "layer", "markup"]
            write_text_files(
                elements,
                draft_dir,
                path,
                F.col("markup"),
                sort_columns,
                SVG_HEADER,
                SVG_FOOTER,
            )
        chart_index = elements.select(*KIND_ACTIVITY_KEY, "chart", path).distinct()
        return folders.publish_table(chart_index, output, "chart_index")
