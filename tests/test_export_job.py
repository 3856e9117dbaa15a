"""Tests for the export job's output files and its resume and incremental refresh behaviour."""

import csv
import json
import os
import re
import shutil
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from coursemetrics import cli
from coursemetrics.config import SALT_ENV_VAR, SettingError, Site
from coursemetrics.model import DATABASE, KINDS, QUIZ
from coursemetrics.plans import export as export_plan
from coursemetrics.plans.analysis import union_findings
from coursemetrics.plans.export import exported_files, read_manifest, run_export
from coursemetrics.plans.flow import run_flow
from coursemetrics.queries import exports
from coursemetrics.sources import endpoints
from coursemetrics.sources.tables import read_export_inputs
from coursemetrics.storage import folders
from tests import sample_site
from tests.building import code, make_response, table, write_tables
from tests.comparing import (
    SITE,
    assert_rows,
    get_query_plan,
    collect_sorted_rows,
    run_reference_query,
)
from tests.sample_site import ANNA, BEN, LEFT


def read_lines(path: Path) -> list[str]:
    assert path.read_bytes().startswith(b"\xef\xbb\xbf")
    return path.read_text(encoding="utf-8-sig").splitlines()


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Map each file's relative path to its modification time in nanoseconds."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }


def read_run_log(run_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in sorted(run_dir.glob("log/*/*.json"))
        for line in path.read_text().splitlines()
    ]


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    """Run the full pipeline and return its output directory.

    The roster request fails for course 2, and one user's attempt requests fail for course 3.
    """
    folder = tmp_path_factory.mktemp("flow")
    responses = [
        row for course_id in (1, 2, 3) for row in sample_site.replies(course_id)
    ]
    for row in responses:
        if (row["course_id"], row["wsfunction"]) == (2, endpoints.ROSTER.function) or (
            row["course_id"] == 3 and str(BEN) in row["params"]
        ):
            row["http_status"] = 503
    params = f"quizid=1&userid={ANNA}"
    responses += [
        make_response(
            endpoints.QUIZ_ATTEMPTS,
            {"exception": "e", "message": f"Anna Example ({ANNA}) is away"},
            1,
            params,
        ),
        make_response(
            endpoints.QUIZ_ATTEMPTS,
            None,
            1,
            params,
            http_status=None,
            error=f"timed out on userid={ANNA}",
        ),
    ]
    settings = [
        sample_site.settings(1, quiz_cmids="11, 12, 404"),
        *map(sample_site.settings, (0, 2, 3)),
    ]
    input_dir = write_tables(
        folder / "in", course_settings=settings, ws_responses=responses
    )
    assert cli.main(["run", "--input", input_dir, "--output", str(folder / "out")]) == 0
    return folder / "out"


def test_writes_one_file_per_activity_for_completed_courses(output):
    file_names = [
        "assign_12.csv",
        "data_15.csv",
        "forum_14_posts.csv",
        "forum_14_summary.csv",
        "h5p_13.csv",
        "quiz_11.csv",
    ]
    assert sorted(get_file_mtimes(output / "exports")) == [
        f"course_{course_id}/{name}" for course_id in (1, 3) for name in file_names
    ]


def test_quiz_file_lists_enrolled_users_in_roster_order(output):
    time_fields = (
        "2025-10-10 10:00:39,2025-10-10 10:03:13,1760083239,1760083393,154,2.567"
    )
    assert read_lines(output / "exports/course_1/quiz_11.csv") == [
        ",".join(QUIZ.columns),
        f"1,11,1,First quiz,{code(BEN)},2,1,finished,{time_fields},2.25,9.0,9.0,25.0,2.25,,,,",
        f"1,11,1,First quiz,{code(ANNA)},1,1,finished,{time_fields},5.75,9.0,9.0,63.889,5.75,,,,",
    ]


def test_preserves_grade_strings_and_counts_posts_per_user(output):
    assert read_lines(output / "exports/course_1/assign_12.csv")[1].endswith(
        ",2969189,824.775,-1.00000"
    )
    assert read_lines(output / "exports/course_1/forum_14_summary.csv") == [
        "anon_user,posts",
        *sorted([f"{code(ANNA)},2", f"{code(BEN)},1"]),
    ]


def test_manifest_lists_all_courses_and_files(output):
    manifest = read_lines(output / "manifest/manifest.csv")
    assert manifest[:3] == [
        "course_id,status,modules,kind,cmid,n_rows",
        "0,invalid,0,,,",
        "1,done,5,assign,12,1",
    ]
    assert {"1,done,5,quiz,11,2", "2,rejected,0,,,", "3,done,5,quiz,11,1"} <= set(
        manifest
    ) and len(manifest) == 13


def test_log_records_skipped_items_and_ends_with_run_completed(output):
    log = read_run_log(next(output.glob("runs/*")))
    skipped = {
        tuple(entry.get(field) for field in ("course_id", "event", "cmid", "detail"))
        for entry in log
        if entry["event"] in ("invalid", "rejected", "cmid_skipped", "no_answer")
    }
    assert skipped == {
        (0, "invalid", None, None),
        (1, "cmid_skipped", 12, "wrong_kind"),
        (1, "cmid_skipped", 404, "unknown"),
        (2, "no_answer", None, endpoints.ROSTER.function),
        (2, "rejected", None, None),
        (
            3,
            "no_answer",
            None,
            f"{endpoints.QUIZ_ATTEMPTS.function} for id 1 and user {code(BEN)}",
        ),
    }
    assert (log[0]["event"], log[-1]["event"]) == ("run_started", "run_completed")
    timestamps = [datetime.fromisoformat(entry["time"]).timestamp() for entry in log]
    assert timestamps == sorted(timestamps) and len(set(timestamps)) == 6
    latest_mtime = max(get_file_mtimes(output / "exports").values()) / 1e9
    assert all(
        ts >= latest_mtime
        for ts, entry in zip(timestamps, log)
        if entry["event"] in ("saved", "completed")
    )


def test_log_orders_course_events_from_start_to_terminal_status(spark, awkward_data):
    entries = exports.export_log(spark, awkward_data).toArrow()
    assert_rows(
        entries.drop("entry_no"),
        collect_sorted_rows(run_reference_query(awkward_data, "logged_events")),
    )
    for _, course_log in (
        entries.to_pandas().sort_values("entry_no").groupby("course_id")
    ):
        assert course_log.entry_no.tolist() == list(range(1, len(course_log) + 1))
        assert course_log.event.iloc[0] == "started" and course_log.event.iloc[-1] in (
            "completed",
            "rejected",
            "invalid",
        )


def test_failed_requests_are_quarantined(output):
    quarantine = pq.read_table(
        next(output.glob("runs/*/quarantine")),
        columns=["course_id", "reason", "anon_user"],
    )
    anna_failures = [(1, reason, code(ANNA)) for reason in ("exception", "transport")]
    assert_rows(quarantine, [(2, "http", None), (3, "http", code(BEN)), *anna_failures])


def test_outputs_contain_no_pii_or_salt(output):
    sensitive_pattern = re.compile(
        rf"\b({ANNA}|{BEN}|{LEFT})\b|Example|private words|{SITE.salt}"
    )
    for path in (output / name for name in get_file_mtimes(output)):
        text = (
            str(pq.ParquetFile(path).read().to_pylist())
            if path.suffix == ".parquet"
            else path.read_text(errors="replace")
        )
        assert not sensitive_pattern.search(text), path


def test_pipeline_builds_reports_from_exported_files(output):
    assert (
        read_lines(output / "reports/quizzes/quizzes_summary.csv")[1]
        == "1,First quiz,11,2,2,44.44,44.44,50.0,2.57"
    )
    assert (output / "reports/charts/course_3/forum_14_posts_engagement.svg").exists()


def test_export_resumes_after_interruption_and_refreshes_incrementally(spark, tmp_path):
    course_ids = range(1, 9)
    settings = [sample_site.settings(course_id) for course_id in course_ids]
    responses = [
        row for course_id in course_ids for row in sample_site.replies(course_id)
    ]

    def export(**options) -> dict[str, int]:
        inputs = table(spark, "course_settings", settings), table(
            spark, "ws_responses", responses
        )
        run_export(*inputs, str(tmp_path), SITE, [DATABASE], waves=2, **options)
        return get_file_mtimes(tmp_path / "exports")

    partial_mtimes = export(should_stop=lambda batch: batch == 1)
    assert (
        0
        < len(partial_mtimes)
        == read_manifest(spark, str(tmp_path)).count()
        < len(course_ids)
    )
    events = [entry["event"] for entry in read_run_log(next(tmp_path.glob("runs/*")))]
    assert (
        events.count("completed") == events.count("saved") == len(partial_mtimes)
        and "run_completed" not in events
    )
    assert "started" in events[events.index("completed") :]

    completed_mtimes = export()
    assert partial_mtimes.items() < completed_mtimes.items() and len(
        completed_mtimes
    ) == len(course_ids)
    assert len(read_lines(tmp_path / "manifest/manifest.csv")) == 1 + len(course_ids)

    all_mtimes = get_file_mtimes(tmp_path)
    export()
    assert get_file_mtimes(tmp_path) == all_mtimes

    settings[0]["data_cmids"] = ""
    responses.append(
        make_response(
            endpoints.ENTRIES,
            {"entries": [{"id": 8}, {"id": 9}]},
            2,
            "databaseid=1",
            minute=5,
        )
    )
    refreshed_mtimes = export()
    assert {
        name for name, _ in completed_mtimes.items() - refreshed_mtimes.items()
    } == {
        "course_1/data_15.csv",
        "course_2/data_15.csv",
    }
    assert "course_1/data_15.csv" not in refreshed_mtimes
    assert len(read_lines(tmp_path / "exports/course_2/data_15.csv")) == 3


def test_manifest_mode_resumes_and_refreshes_without_directory_renames(
    spark, tmp_path, monkeypatch
):
    settings = [sample_site.settings(course_id) for course_id in range(1, 9)]
    responses = [
        row for course_id in range(1, 9) for row in sample_site.replies(course_id)
    ]
    output_dir = str(tmp_path)
    original_rename = folders._rename
    original_swap = export_plan.swap_course_folders

    def forbid_directory_rename(func):
        def wrapper(first_arg, source, *args):
            assert not (source.startswith(output_dir) and Path(source).is_dir())
            return func(first_arg, source, *args)

        return wrapper

    monkeypatch.setattr(folders, "_rename", forbid_directory_rename(original_rename))
    monkeypatch.setattr(
        export_plan, "swap_course_folders", forbid_directory_rename(original_swap)
    )

    def export(**options) -> list[tuple]:
        inputs = table(spark, "course_settings", settings), table(
            spark, "ws_responses", responses
        )
        run_export(*inputs, output_dir, SITE, [DATABASE], **options)
        return collect_sorted_rows(
            exported_files(spark, output_dir)
            .rows(DATABASE)
            .groupBy("course_id")
            .count()
        )

    partial_counts = export(
        by_manifest=True, waves=2, should_stop=lambda batch: batch == 1
    )
    initial_mtimes = get_file_mtimes(tmp_path / "exports")
    assert (
        0 < len(partial_counts) < len(initial_mtimes) == 8
        and not (tmp_path / "manifest").exists()
    )
    assert export() == [(course_id, 1) for course_id in range(1, 9)]
    assert len(get_file_mtimes(tmp_path / "exports")) == 16 - len(partial_counts)

    settings[0]["data_cmids"] = ""
    responses.append(
        make_response(
            endpoints.ENTRIES,
            {"entries": [{"id": 8}, {"id": 9}]},
            2,
            "databaseid=1",
            minute=5,
        )
    )
    assert export() == [(2, 2), *((course_id, 1) for course_id in range(3, 9))]
    assert initial_mtimes.items() < get_file_mtimes(tmp_path / "exports").items()
    deselected_entry, *file_entries = csv.DictReader(
        read_lines(max(tmp_path.glob("manifest/*/_ledger_*")).with_name("manifest.csv"))
    )
    assert deselected_entry["path"] == "" and len(file_entries) == 7
    assert all(
        len(read_lines(tmp_path / entry["path"])) == 1 + int(entry["n_rows"])
        for entry in file_entries
    )


def test_manifest_mode_rejects_existing_course_folder_export(spark, output):
    with pytest.raises(SettingError, match="course folders"):
        run_export(
            *read_export_inputs(spark, str(output.parent / "in")),
            str(output),
            SITE,
            by_manifest=True,
        )


def test_refresh_reprocesses_only_courses_whose_required_responses_changed(
    spark, tmp_path
):
    database_only = dict.fromkeys(
        ["quiz_cmids", "assign_cmids", "h5p_cmids", "forum_cmids"], "junk"
    )
    responses = [
        row
        for course_id in range(7)
        for row in sample_site.replies(course_id)
        if course_id != 5
    ]
    late_arrival = {"fetched_at": exports.FIRST_EXPORT_UNTIL}
    responses += [
        *[row for row in responses if row["course_id"] == 1],
        make_response(endpoints.MODULES, [], 0, **late_arrival),
        make_response(
            endpoints.ENTRIES, None, 2, "databaseid=1", http_status=500, **late_arrival
        ),
        make_response(endpoints.ROSTER, [], 3, **late_arrival),
        make_response(
            endpoints.ENTRIES,
            {"entries": [{"id": 8}, {"id": 8}]},
            4,
            "databaseid=1",
            **late_arrival,
        ),
        *(row | late_arrival for row in sample_site.replies(5)),
        make_response(
            endpoints.ENTRIES, {"entries": []}, 6, "databaseid=1", **late_arrival
        ),
    ]
    settings = [
        sample_site.settings(course_id, **database_only) for course_id in range(7)
    ]
    assert_rows(
        exports.export_refresh(
            spark,
            write_tables(tmp_path, course_settings=settings, ws_responses=responses),
        ),
        [
            (0, "invalid", "invalid", False, 0, 0),
            *((course_id, "done", "done", False, 1, 1) for course_id in (1, 2, 3)),
            (4, "done", "done", True, 1, 2),
            (5, "rejected", "done", True, 1, 1),
            (6, "done", "done", True, 0, 0),
        ],
    )


def test_rerun_handles_crash_duplicate_responses_and_changed_kinds_or_salt(
    spark, tmp_path
):
    responses = sample_site.replies(1)

    def export(site: Site = SITE, kinds: tuple = (DATABASE,)) -> dict[str, int]:
        inputs = table(spark, "course_settings", [sample_site.settings(1)]), table(
            spark, "ws_responses", responses
        )
        run_export(*inputs, str(tmp_path), site, kinds)
        return get_file_mtimes(tmp_path)

    # Block the ledger's commit directory with a file so the job fails right after swapping in the course folder.
    (tmp_path / "_ledger").mkdir()
    (tmp_path / "_ledger/_commits").touch()
    with pytest.raises(Py4JJavaError):
        export()
    assert (tmp_path / "exports/course_1/data_15.csv").exists() and not (
        tmp_path / "manifest"
    ).exists()
    (tmp_path / "_ledger/_commits").unlink()
    completed_mtimes = export()
    assert read_lines(tmp_path / "manifest/manifest.csv")[1:] == ["1,done,5,data,15,1"]

    responses += [*responses, make_response(endpoints.ROSTER, [], minute=9)]
    assert export() == completed_mtimes
    with pytest.raises(SettingError, match="also holds data"):
        export(kinds=(QUIZ,))
    assert get_file_mtimes(tmp_path) == completed_mtimes

    export(Site("another made-up salt", SITE.time_zone))
    assert code(BEN) not in read_lines(tmp_path / "exports/course_1/data_15.csv")[1]


def test_pipeline_rerun_drops_deselected_activity(spark, output, tmp_path):
    shutil.copytree(output, tmp_path, dirs_exist_ok=True)
    settings_df, responses_df = read_export_inputs(spark, str(output.parent / "in"))
    updated_settings_df = settings_df.withColumn(
        "quiz_cmids", F.expr("if(course_id = 1, NULL, quiz_cmids)")
    )
    findings_df = union_findings(
        run_flow(updated_settings_df, responses_df, str(tmp_path), SITE)
    )
    assert_rows(
        findings_df.where("cmid < 13").select("course_id", "cmid").distinct(),
        [(1, 12), (3, 11), (3, 12)],
    )


def test_missing_input_fails_without_writing_output(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "export",
                "--input",
                str(tmp_path / "nowhere"),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "no table course_settings" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_missing_salt_fails_without_writing_output(tmp_path, small_data):
    command = [
        sys.executable,
        "-m",
        "coursemetrics",
        "export",
        "--input",
        small_data,
        "--output",
        str(tmp_path),
    ]
    result = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        env=os.environ | {SALT_ENV_VAR: ""},
        capture_output=True,
        text=True,
    )
    assert result.returncode == 1 and "salt is required" in result.stderr
    assert not list(tmp_path.iterdir())


def test_pipeline_handles_empty_input(spark, empty_data):
    assert exports.export_and_analyse(spark, empty_data).count() == 0


def test_change_detection_does_not_broadcast_ledger(spark, output):
    settings_df, responses_df = read_export_inputs(spark, str(output.parent / "in"))
    updated_settings_df = settings_df.withColumn(
        "quiz_cmids", F.expr("if(course_id = 3, '', quiz_cmids)")
    )
    candidates_df = export_plan._ExportRun(spark, str(output), SITE, KINDS).suspects(
        updated_settings_df, responses_df
    )
    assert re.findall(
        r"(\w+) LeftAnti", get_query_plan(candidates_df).partition("\n\n")[0]
    ) == ["SortMergeJoin"]
    assert_rows(candidates_df.select("course_id"), [(3,)])
