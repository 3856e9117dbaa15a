"""The end-to-end pipeline: run the export, then analyse the exported files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from coursemetrics.config import Site
from coursemetrics.functions.measures import PASS_MARK
from coursemetrics.model import KINDS, Kind
from coursemetrics.plans.analysis import Report, forget_missing, run_analysis
from coursemetrics.plans.export import exported_files, run_export
from coursemetrics.session import map_concurrently
from coursemetrics.storage.store import Store

STORE_FOLDER = "store"
REPORTS_FOLDER = "reports"


def run_flow(
    settings: DataFrame,
    responses: DataFrame,
    output: str,
    site: Site,
    waves: int = 1,
    pass_mark: float = PASS_MARK,
) -> dict[Kind, Report]:
    """Run the export and the analysis, writing ``store`` and ``reports`` alongside the export in ``output``.

    The store mirrors the exported files, so an incremental run produces the same reports as a run from scratch.
    """
    spark = settings.sparkSession
    run_export(settings, responses, output, site, waves=waves)
    files = exported_files(spark, output)
    store = Store(spark, f"{output}/{STORE_FOLDER}")
    map_concurrently(spark, partial(forget_missing, files, store), KINDS)
    return run_analysis(files, store, f"{output}/{REPORTS_FOLDER}", pass_mark=pass_mark)
