"""The export job: build pseudonymised activity files from course settings and landed responses.

Output layout::

    exports/course_<id>/    one CSV per non-empty activity, and the posts per user of each forum
    manifest/manifest.csv   every course's status and the row count of each of its files
    runs/<run>/             the log, the quarantined attempts, and the run's fact tables as Parquet
    _ledger/                the completed courses, with the run and input digests of each

Where folders cannot be renamed, as in an object store, the export uses the *manifest layout* instead. Each run
writes its courses directly to ``exports/<run>/course_<id>/``. They are committed once the ledger references that run, and
``manifest/<version>/manifest.csv`` lists the path of every committed file. The latest version with a marker is current.

A course is re-exported only if its settings, the job's options or the successful responses it depends on have
changed. Rerunning the same command therefore resumes an interrupted export, refreshes a stale one, or is a no-op.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.analysis.summaries import count_posts_per_author
from coursemetrics.config import SettingError, Site
from coursemetrics.exporting import events
from coursemetrics.exporting.facts import FACT_BUILDERS
from coursemetrics.exporting.requests import find_unanswered_requests
from coursemetrics.exporting.selection import resolve_selection
from coursemetrics.exporting.status import with_course_status, build_export_manifest
from coursemetrics.functions.parsing import parse_id_list
from coursemetrics.model import FORUM, KINDS, Facts, Kind
from coursemetrics.operators.joins import with_shuffle_hint, union_all
from coursemetrics.session import map_concurrently, run_concurrently
from coursemetrics.sources.activity_files import CurrentFiles
from coursemetrics.sources.endpoints import ENDPOINTS_BY_KIND, MODULES, Endpoint
from coursemetrics.sources.export_folder import scan_export_folder
from coursemetrics.sources.replies import (
    answers_and_failures,
    filter_by_endpoints,
    get_quarantine_records,
)
from coursemetrics.storage import csv_files, folders
from coursemetrics.storage.course_folders import swap_course_folders
from coursemetrics.storage.run_log import RunLog, read_logs
from coursemetrics.storage.table import KeyedTable
from coursemetrics.storage.workspace import Stage, stage_and_observe, staging

EXPORTS_FOLDER = "exports"
_MANIFEST_LAYOUT_MARKER = "_ledger/_by_manifest"

# Broadcast up to this many course ids (8 bytes each) to filter responses; above that, use a regular join.
_MAX_BROADCAST_COURSES = 2_000_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """Result of an export run. ``facts`` covers the courses it processed; ``finished`` is false if it was stopped."""

    run: str
    facts: Facts
    finished: bool


def run_export(
    settings: DataFrame,
    responses: DataFrame,
    output: str,
    site: Site,
    kinds: Sequence[Kind] = KINDS,
    waves: int = 1,
    should_stop: Callable[[int], bool] = lambda wave: False,
    by_manifest: bool = False,
) -> ExportResult:
    """Export the courses that are not up to date in ``output``.

    Courses are parsed, published and committed in ``waves`` sequential batches, so a crash loses at most
    one batch of work. ``should_stop`` is called with the wave number just before each wave is published.
    An output created with ``by_manifest`` keeps that layout in later runs.
    """
    if waves < 1:
        raise SettingError("an export needs at least one wave")
    spark = settings.sparkSession
    if by_manifest:
        _mark_manifest_layout(spark, output)
    _register_kinds(spark, output, kinds)
    run = _ExportRun(spark, output, site, kinds)
    responses = filter_by_endpoints(responses, run.endpoints)
    assigned_wave = F.pmod(F.xxhash64("course_id"), F.lit(waves))
    with staging(spark) as stage:
        count_per_wave = F.array(
            *(F.count_if(assigned_wave == wave) for wave in range(waves))
        )
        candidates, counts = stage_and_observe(
            stage, run.suspects(settings, responses), count_per_wave
        )
        _log.info(
            "export %s: %d courses are new or unfinished, or may have changed",
            run.name,
            sum(counts),
        )
        for wave in (wave for wave in range(waves) if counts[wave]):
            courses = candidates.filter(assigned_wave == wave)
            course_ids = (
                F.broadcast(courses.select("course_id"))
                if counts[wave] <= _MAX_BROADCAST_COURSES
                else courses
            )
            wave_responses = responses.filter(assigned_wave == wave).join(
                course_ids, "course_id", "left_semi"
            )
            if not run.export_wave(courses, wave_responses, wave, should_stop):
                return run.result(finished=False)
            _log.info("export %s: wave %d of %d is finished", run.name, wave + 1, waves)
        if not run.ledger.exists():
            run.export_wave(candidates, responses.limit(0), 0, lambda wave: False)
    if _publish_manifest(spark, output):
        run.log.note("run_completed")
    return run.result(finished=True)


def exported_files(spark: SparkSession, output: str) -> CurrentFiles:
    """Return the published activity files of an export, in either layout."""
    if not uses_manifest_layout(spark, output):
        return scan_export_folder(spark, f"{output}/{EXPORTS_FOLDER}")
    published_folders = read_ledger(spark, output).select(
        "course_id", _course_folder().alias("subfolder")
    )
    return scan_export_folder(
        spark, f"{output}/{EXPORTS_FOLDER}", course_folders=published_folders
    )


def uses_manifest_layout(spark: SparkSession, output: str) -> bool:
    return folders.exists(spark, f"{output}/{_MANIFEST_LAYOUT_MARKER}")


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read the manifest entries along with each course's export ``run`` and input digests."""
    return _ledger(spark, output).read()


def read_manifest(spark: SparkSession, output: str) -> DataFrame:
    """Read the completed courses across all runs, with one row per activity file."""
    return read_ledger(spark, output).select(
        "course_id", "status", "modules", "kind", "cmid", "n_rows"
    )


def read_log(spark: SparkSession, output: str, run: str = "*") -> DataFrame:
    """Read the log of one run, or of all runs. Unless a run was stopped, its log ends with ``run_completed``."""
    return read_logs(spark, f"{folders.escape_glob(output)}/runs/{run}/log")


class _ExportRun:
    """State and steps of a single export run."""

    def __init__(
        self, spark: SparkSession, output: str, site: Site, kinds: Sequence[Kind]
    ):
        self.spark = spark
        self.output = output
        self.site = site
        self.kinds = kinds
        self.endpoints = [
            MODULES,
            *(endpoint for kind in kinds for endpoint in ENDPOINTS_BY_KIND[kind.name]),
        ]
        self.name = folders.generate_unique_name()
        self.by_manifest = uses_manifest_layout(spark, output)
        self.folder = f"{output}/runs/{self.name}"
        self.log = RunLog(spark, f"{self.folder}/log")
        self.ledger = _ledger(spark, output)
        self._facts: list[Facts] = []

    def result(self, finished: bool) -> ExportResult:
        facts = {
            kind: union_all(wave_facts[kind] for wave_facts in self._facts)
            for kind in self.kinds
            if self._facts
        }
        return ExportResult(self.name, facts, finished)

    def suspects(self, settings: DataFrame, responses: DataFrame) -> DataFrame:
        """Return the settings of courses whose ``tries`` digest is not in the ledger, without reading response bodies."""
        attempts = responses.select("course_id", "wsfunction", "response_id").distinct()
        return self._unrecorded(self._with_digest(settings, attempts, "tries"), "tries")

    def export_wave(
        self,
        candidates: DataFrame,
        responses: DataFrame,
        wave: int,
        should_stop: Callable[[int], bool],
    ) -> bool:
        """Export the ``candidates`` whose ``answers`` digest has changed. Return false if stopped before publishing."""
        if not self._facts:
            self.log.note("run_started")
        with staging(self.spark) as stage, self._draft() as draft_dir:
            outcomes = answers_and_failures(
                responses, self.endpoints, partial(stage, partition_by=["wsfunction"])
            )
            checked_courses = self._with_digest(
                candidates,
                outcomes.filter("reason IS NULL AND first_position = 0"),
                "answers",
            )
            statuses, facts = self._build(
                stage(self._unrecorded(checked_courses, "answers")),
                outcomes,
                wave,
                stage,
            )
            self._facts.append(facts)

            writers = [
                partial(csv_files.write_activity_csv, df, kind, draft_dir)
                for kind, df in facts.items()
            ]
            if FORUM in facts:
                writers.append(
                    partial(
                        csv_files.write_posts_per_user_csv,
                        count_posts_per_author(facts[FORUM]),
                        draft_dir,
                    )
                )
            entries = build_export_manifest(
                statuses.withColumn("run", F.lit(self.name)), facts
            )
            entries = run_concurrently(self.spark, partial(stage, entries), *writers)[0]
            if should_stop(wave):
                return False
            self._publish(entries, checked_courses, draft_dir)
            self.log.add(events.build_final_status_events(statuses))
        return True

    def _draft(self) -> AbstractContextManager[str]:
        if self.by_manifest:
            return nullcontext(f"{self.output}/{EXPORTS_FOLDER}/{self.name}")
        return folders.temporary_folder(self.spark, self.output, "_draft")

    def _build(
        self, courses: DataFrame, outcomes: DataFrame, wave: int, stage: Stage
    ) -> tuple[DataFrame, Facts]:
        """Write the wave's partitions to the run folder and return the course statuses and fact tables."""
        valid_responses = outcomes.filter("reason IS NULL")
        _, _, selection = run_concurrently(
            self.spark,
            lambda: self.log.add(events.build_started_events(courses)),
            # Service messages may contain personal data, so they are never exported, even when masked.
            lambda: get_quarantine_records(outcomes, self.site)
            .drop("message")
            .write.parquet(self._part("quarantine", wave)),
            lambda: stage(resolve_selection(courses, valid_responses, self.kinds)),
        )
        unanswered = stage(
            find_unanswered_requests(courses, selection, outcomes, self.kinds)
        )
        statuses = stage(
            with_course_status(
                courses.select("course_id", "tries", "answers"),
                valid_responses,
                unanswered,
            )
        )
        exportable = selection.join(
            statuses.filter("status = 'done'"), "course_id", "left_semi"
        )

        def write_fact_table(kind: Kind) -> DataFrame:
            return folders.write_table(
                FACT_BUILDERS[kind](exportable, valid_responses, self.site),
                self._part(kind.plural, wave),
            )

        facts, _ = run_concurrently(
            self.spark,
            lambda: map_concurrently(self.spark, write_fact_table, self.kinds),
            lambda: self.log.add(
                events.build_discovery_events(
                    statuses, selection, unanswered, self.kinds, self.site
                )
            ),
        )
        return statuses, facts

    def _publish(
        self, entries: DataFrame, checked_courses: DataFrame, draft_dir: str
    ) -> None:
        """Publish the course folders, and only then commit them to the ledger.

        Checked courses with an unchanged ``answers`` digest get their ``tries`` digest updated to avoid reparsing.
        """
        if not self.by_manifest:
            backup_dir = f"{self.output}/{folders.REPLACED_FOLDER}/{self.name}"
            swap_course_folders(
                entries, draft_dir, f"{self.output}/{EXPORTS_FOLDER}", backup_dir
            )
        self.log.add(events.build_saved_events(entries))
        if self.ledger.exists():
            digests = with_shuffle_hint(
                checked_courses.select("course_id", "tries", "answers")
            )
            entries = entries.unionByName(
                self.ledger.read().drop("tries").join(digests, ["course_id", "answers"])
            )
        self.ledger.replace(entries)

    def _part(self, table: str, wave: int) -> str:
        return f"{self.folder}/{table}/wave={wave}"

    def _unrecorded(self, courses: DataFrame, digest_column: str) -> DataFrame:
        if not self.ledger.exists():
            return courses
        return courses.join(
            with_shuffle_hint(self.ledger.read()),
            ["course_id", digest_column],
            "left_anti",
        )

    def _with_digest(
        self, settings: DataFrame, responses: DataFrame, name: str
    ) -> DataFrame:
        """Add a digest of the job options, the course's settings and the ``responses`` those settings require."""

        def xor_checksum(endpoints: Sequence[Endpoint]) -> Column:
            matches_endpoint = F.col("wsfunction").isin(
                [endpoint.function for endpoint in endpoints]
            )
            return F.bit_xor(F.when(matches_endpoint, F.xxhash64("response_id")))

        kinds = [kind for kind in KINDS if kind in self.kinds]
        endpoint_groups = {"modules": [MODULES]} | {
            kind.name: ENDPOINTS_BY_KIND[kind.name] for kind in kinds
        }
        checksums = F.struct(
            *(
                xor_checksum(endpoints).alias(group)
                for group, endpoints in endpoint_groups.items()
            )
        )
        selection_conditions = {
            kind.name: f"size({parse_id_list(kind.selection_column)}) > 0"
            for kind in kinds
        }
        selected_checksums = [
            f"if({is_selected}, sums.{group}, NULL) AS {group}"
            for group, is_selected in selection_conditions.items()
        ]
        inputs = F.struct(
            *(kind.selection_column for kind in kinds),
            "sums.modules",
            *map(F.expr, selected_checksums),
        )
        options_hash = hashlib.sha256(
            repr((*astuple(self.site), [kind.name for kind in kinds])).encode()
        ).hexdigest()
        course_checksums = (
            responses.filter("course_id != 0")
            .groupBy("course_id")
            .agg(checksums.alias("sums"))
        )
        digest = F.sha2(F.concat(F.lit(options_hash), F.to_json(inputs)), 256)
        return (
            settings.join(course_checksums, "course_id", "left")
            .withColumn(name, digest)
            .drop("sums")
        )


def _ledger(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/_ledger", ["course_id"])


def _register_kinds(spark: SparkSession, output: str, kinds: Sequence[Kind]) -> None:
    """Register the kinds exported to ``output``, raising if a previously registered kind is omitted.

    Course folders are replaced as a whole, so omitting a kind would drop its files.
    """
    folder = f"{output}/_ledger/_kinds"
    requested = {kind.name for kind in kinds}
    registered = set(folders.children(spark, folder))
    if registered - requested:
        raise SettingError(
            f"{output} also holds {', '.join(sorted(registered - requested))}; export these too, or elsewhere"
        )
    for name in requested - registered:
        folders.touch(spark, f"{folder}/{name}")


def _mark_manifest_layout(spark: SparkSession, output: str) -> None:
    if uses_manifest_layout(spark, output):
        return
    if _ledger(spark, output).exists():
        raise SettingError(
            f"{output} holds an export in course folders; publish by manifest elsewhere"
        )
    folders.touch(spark, f"{output}/{_MANIFEST_LAYOUT_MARKER}")


def _course_folder() -> Column:
    return F.format_string(f"%s/{csv_files.COURSE_FOLDER}", "run", "course_id")


def _publish_manifest(spark: SparkSession, output: str) -> bool:
    """Write the manifest unless it already matches the ledger version. Return whether it was written."""
    version = _ledger(spark, output).version()
    entries = read_manifest(spark, output)
    if uses_manifest_layout(spark, output):
        file_names = (
            F.when(F.col("kind") == kind.name, F.format_string(kind.file_name, "cmid"))
            for kind in KINDS
        )
        path = F.concat(
            F.lit(f"{EXPORTS_FOLDER}/"),
            _course_folder(),
            F.lit("/"),
            F.coalesce(*file_names),
        )
        entries = read_ledger(spark, output).select(
            *entries.columns, path.alias("path")
        )
        folder = f"{output}/manifest/{version}"
        target = nullcontext(folder)
    else:
        folder = f"{output}/manifest"
        target = folders.publishing(spark, output, "manifest")
    if folders.exists(spark, f"{folder}/_ledger_{version}"):
        return False
    with target as draft_dir:
        csv_files.write_csv(
            entries, draft_dir, "manifest.csv", ["course_id", "kind", "cmid"]
        )
        folders.touch(spark, f"{draft_dir}/_ledger_{version}")
    return True
