"""Download, export and analyse student activity in online courses."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coursemetrics.config import (
    SALT_ENV_VAR,
    TIME_ZONE_ENV_VAR,
    TOKEN_ENV_VAR,
    SettingError,
    Site,
    get_configured_time_zone,
)
from coursemetrics.functions.measures import PASS_MARK
from coursemetrics.functions.privacy import PSEUDONYM_DIGITS
from coursemetrics.model import CHARTED_KINDS, KINDS, Kind
from coursemetrics.plans import flow
from coursemetrics.plans.analysis import Report, run_analysis
from coursemetrics.plans.charts import render_charts
from coursemetrics.plans.download import run_download, wave_totals
from coursemetrics.plans.export import (
    exported_files,
    uses_manifest_layout,
    read_manifest,
    run_export,
)
from coursemetrics.plans.upkeep import erase_students
from coursemetrics.queries import (
    analyses,
    exports,
    models,
    replies,
    reports,
    streams,
    upkeep,
)
from coursemetrics.session import build_session
from coursemetrics.sources.export_folder import scan_export_folder
from coursemetrics.sources.service import FetchPolicy, HttpService
from coursemetrics.sources.tables import read_export_inputs, read_table
from coursemetrics.storage.folders import publish_table
from coursemetrics.storage.store import Store
from coursemetrics.storage.table import AppendTable

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (exports, replies, analyses, upkeep, reports, streams, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_log = logging.getLogger("coursemetrics")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; a missing setting or input gives a message and the exit status 1."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="[%(asctime)s] %(message)s", datefmt="%Y-%m-%dT%H:%M:%S")
    _log.setLevel(logging.INFO)
    try:
        options.command(options)
    except SettingError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def download(options: argparse.Namespace) -> None:
    """Fetch all that the selected activities still need, and land it in INPUT/ws_responses."""
    service = HttpService(options.service_url, os.environ.get(TOKEN_ENV_VAR, ""))
    waits = {"timeout_seconds": options.timeout, "pause_seconds": options.pause}
    policy = FetchPolicy(
        options.tasks, options.threads, slice_requests=options.slice, **waits
    )
    if not service.is_reachable(policy):
        raise SettingError(
            f"{options.service_url} does not answer or does not accept the token"
        )
    spark = build_session()
    landed = AppendTable(spark, f"{options.input}/ws_responses")
    tries = run_download(
        read_table(spark, options.input, "course_settings"),
        service,
        landed,
        policy,
        options.since,
    )
    totals = (
        wave_totals(tries)
        .selectExpr("zeroifnull(sum(answered))", "zeroifnull(sum(requests))")
        .first()
    )
    _log.info("%d of %d requests were answered", *totals)


def export(options: argparse.Namespace) -> None:
    """Turn course settings and landed replies into pseudonymised activity files."""
    site = _build_site_config(options)
    spark = build_session()
    inputs = read_export_inputs(spark, options.input)
    run_export(
        *inputs,
        options.output,
        site,
        _get_selected_kinds(options),
        options.waves,
        by_manifest=options.by_manifest,
    )
    _log_statuses(spark, options.output)


def analyse(options: argparse.Namespace) -> None:
    """Take activity files into the store, and write summaries, findings and charts."""
    spark = build_session()
    if uses_manifest_layout(spark, options.exports):
        files = exported_files(spark, options.exports)
    else:
        files = scan_export_folder(spark, options.exports, options.course_id)
    store = Store(spark, options.store)
    written = run_analysis(
        files, store, options.output, _get_selected_kinds(options), options.pass_mark
    )
    _log_counts_and_render_charts(written, store, options.output, options)


def run(options: argparse.Namespace) -> None:
    """Export and then analyse, all below one output folder."""
    site = _build_site_config(options)
    spark = build_session()
    written = flow.run_flow(
        *read_export_inputs(spark, options.input),
        options.output,
        site,
        options.waves,
        options.pass_mark,
    )
    _log_statuses(spark, options.output)
    _log_counts_and_render_charts(
        written,
        Store(spark, f"{options.output}/{flow.STORE_FOLDER}"),
        f"{options.output}/{flow.REPORTS_FOLDER}",
        options,
    )


def erase(options: argparse.Namespace) -> None:
    """Rewrite the store without the students in INPUT/erasure_requests."""
    site = _build_site_config(options)
    spark = build_session()
    store = Store(spark, options.store)
    account = erase_students(
        store, read_table(spark, options.input, "erasure_requests"), site
    )
    written = publish_table(account, options.output, "erasure")
    _log.info(
        "erased %d rows", *written.selectExpr("zeroifnull(sum(rows_erased))").first()
    )
    for folder in store.superseded():
        _log.info("to complete the erasure, delete the earlier copy %s", folder)


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query; without a name, list them."""
    if not options.name:
        print(
            "\n".join(
                f"{name:30} {inspect.getdoc(each).splitlines()[0]}"
                for name, each in QUERIES.items()
            )
        )
        return
    if not options.input:
        raise SettingError("a query needs --input")
    result = QUERIES[options.name](build_session(), options.input)
    if options.output:
        publish_table(result, options.output, options.name)
    else:
        result.show(truncate=False)


def _build_site_config(options: argparse.Namespace) -> Site:
    return Site(
        options.salt or os.environ.get(SALT_ENV_VAR, ""),
        options.time_zone,
        options.code_digits,
    )


def _get_selected_kinds(options: argparse.Namespace) -> list[Kind]:
    return [kind for kind in KINDS if not options.kinds or kind.name in options.kinds]


def _log_statuses(spark: SparkSession, output: str) -> None:
    counts = (
        f"count(DISTINCT if(status = '{status}', course_id, NULL))"
        for status in ("done", "rejected", "invalid")
    )
    _log.info(
        "courses: %d done, %d rejected, %d invalid",
        *read_manifest(spark, output).selectExpr(*counts).first(),
    )


def _log_counts_and_render_charts(
    written: dict[Kind, Report], store: Store, output: str, options: argparse.Namespace
) -> None:
    for kind, report in written.items():
        _log.info(
            "%s/%s: %d activities", output, kind.plural, report["summary"].count()
        )
    charted = [kind for kind in written if kind in CHARTED_KINDS]
    if options.charts and charted:
        images = render_charts(store.read_all(charted), output, options.pass_mark)
        _log.info("%s/charts: %d images", output, images.count())


def _build_parser() -> argparse.ArgumentParser:
    source, target, site, waves, kinds, report = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument(
        "--input", required=True, help="the folder with the input tables"
    )
    target.add_argument("--output", required=True, help="the folder to write to")
    site.add_argument(
        "--salt",
        help=f"the secret behind the user codes; better given as ${SALT_ENV_VAR}",
    )
    site.add_argument(
        "--time-zone",
        default=get_configured_time_zone(),
        help=f"default: ${TIME_ZONE_ENV_VAR} or UTC",
    )
    site.add_argument(
        "--code-digits",
        type=int,
        default=PSEUDONYM_DIGITS,
        help="hex digits of a user code",
    )
    waves.add_argument(
        "--waves",
        type=int,
        default=1,
        help="publish and record the courses in this many groups",
    )
    kinds.add_argument(
        "--kinds", nargs="+", choices=[kind.name for kind in KINDS], help="default: all"
    )
    report.add_argument(
        "--pass-mark",
        type=float,
        default=PASS_MARK,
        help="the least percentage that passes",
    )
    report.add_argument(
        "--charts",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="draw SVG charts",
    )

    parser = argparse.ArgumentParser(prog="coursemetrics", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *shared: argparse.ArgumentParser) -> Callable:
        own = commands.add_parser(
            command.__name__,
            parents=shared,
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        return own.add_argument

    argument = add(download, source)
    argument(
        "--service-url",
        required=True,
        help=f"the platform's base URL; the token is read from ${TOKEN_ENV_VAR}",
    )
    argument(
        "--tasks",
        type=int,
        default=FetchPolicy.tasks,
        help="Spark tasks that send requests",
    )
    argument(
        "--threads",
        type=int,
        default=FetchPolicy.threads_per_task,
        help="requests in flight per task",
    )
    argument(
        "--timeout",
        type=float,
        default=FetchPolicy.timeout_seconds,
        help="seconds to wait for a reply",
    )
    argument(
        "--pause",
        type=float,
        default=FetchPolicy.pause_seconds,
        help="seconds between two tries",
    )
    argument(
        "--slice",
        type=int,
        default=FetchPolicy.slice_requests,
        help="requests whose replies are landed together",
    )
    argument(
        "--since",
        type=datetime.fromisoformat,
        help="ask again for what was answered before this time",
    )

    argument = add(export, source, target, site, waves, kinds)
    argument(
        "--by-manifest",
        action="store_true",
        help="rename no folder, and list the files' paths in the manifest",
    )

    argument = add(analyse, target, kinds, report)
    argument(
        "--exports",
        required=True,
        help="the folder of the course_<id> folders, or an export by manifest",
    )
    argument("--store", required=True, help="the folder of the stored tables")
    argument(
        "--course-id",
        type=int,
        help="the course of files that lie directly in the export folder",
    )

    add(run, source, target, site, waves, report)

    argument = add(erase, source, target, site)
    argument("--store", required=True, help="the folder of the stored tables")

    argument = add(query)
    argument("name", nargs="?", choices=list(QUERIES), metavar="name")
    argument("--input", help="the folder with the input tables")
    argument(
        "--output",
        help="write the result as the Parquet table OUTPUT/<name> instead of showing its start",
    )
    return parser
