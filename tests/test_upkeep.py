"""Tests that maintenance jobs on stored tables are idempotent."""

import pytest
from pyspark.sql import functions as F

from coursemetrics import cli
from coursemetrics.model import ACTIVITY_KEY, ASSIGNMENT, FORUM, QUIZ
from coursemetrics.plans import upkeep
from coursemetrics.storage.store import Store
from coursemetrics.storage.table import AppendTable, KeyedTable
from tests import awkward
from tests.building import code, write_tables
from tests.comparing import (
    assert_rows,
    assert_same_table,
    collect_sorted_rows,
    run_reference_query,
)


def test_upsert_handles_duplicate_and_out_of_order_batches(
    spark, awkward_data, tmp_path
):
    submissions_df = Store(spark, awkward_data).read(ASSIGNMENT)
    latest_table = KeyedTable(spark, f"{tmp_path}/latest", upkeep.SUBMISSION_KEY)
    quarantine_table = AppendTable(spark, f"{tmp_path}/aside")
    batches = upkeep.split_backfill_batches(submissions_df, 3)
    for batch_id in (2, 0, 2, 1):
        upkeep.upsert_submissions(
            batches[batch_id], str(batch_id), latest_table, quarantine_table
        )
    expected = run_reference_query(awkward_data, "upsert_submissions")
    assert_same_table(latest_table.read().select(*expected.column_names), expected)
    assert_rows(
        quarantine_table.read(),
        collect_sorted_rows(submissions_df.filter("submissionid IS NULL")),
    )


def test_incremental_refresh_writes_only_quizzes_with_new_rows(
    spark, small_data, tmp_path
):
    attempts_df = Store(spark, small_data).read(QUIZ)
    is_new = F.unix_seconds("loaded_at") >= 1_745_000_000
    summary_table = KeyedTable(spark, str(tmp_path), ACTIVITY_KEY)
    upkeep.refresh_quiz_summary(attempts_df.filter(~is_new), summary_table)
    upkeep.refresh_quiz_summary(attempts_df, summary_table)
    refreshed_version = summary_table.version()
    written_keys_df = spark.read.parquet(f"{tmp_path}/{refreshed_version}").select(
        *ACTIVITY_KEY
    )
    assert_rows(
        written_keys_df,
        collect_sorted_rows(
            attempts_df.filter(is_new).select(*ACTIVITY_KEY).distinct()
        ),
    )
    upkeep.refresh_quiz_summary(attempts_df, summary_table)
    assert summary_table.version() == refreshed_version


def test_erasure_preserves_other_rows_and_logs_superseded_copies(
    spark, tmp_path, caplog
):
    folder = write_tables(tmp_path / "site", **awkward.tables(seed=2))
    posts = collect_sorted_rows(Store(spark, folder).read(FORUM))
    command = ["erase", "--input", folder, "--store", folder, "--output", str(tmp_path)]
    assert cli.main(command) == 0
    assert_rows(
        Store(spark, folder).read(FORUM),
        [post for post in posts if not {code(0), code(2)} & set(post)],
    )
    assert f"delete the earlier copy {folder}/stored_posts.parquet" in caplog.text
    assert cli.main(command) == 0
    assert "erased 0 rows" in caplog.text


def test_cli_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    assert cli.main(["query"]) == 0
    assert "grading_backlog" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "grading_backlog",
                "--input",
                small_data,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/grading_backlog"),
        run_reference_query(small_data, "grading_backlog"),
    )
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query"])
