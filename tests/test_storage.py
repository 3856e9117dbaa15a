import csv
import json
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from coursemetrics.config import SettingError
from coursemetrics.functions.measures import null_if_empty
from coursemetrics.model import ASSIGNMENT, FORUM, KINDS, QUIZ
from coursemetrics.plans.analysis import ingest_files
from coursemetrics.plans.upkeep import write_activity_files
from coursemetrics.sources.export_folder import scan_export_folder, read_activity_csv
from coursemetrics.storage import folders, workspace
from coursemetrics.storage.csv_files import write_activity_csv
from coursemetrics.storage.store import Store
from coursemetrics.storage.table import AppendTable, KeyedTable
from coursemetrics.storage.text_files import write_text_files
from tests.building import START, code, make_df, make_store_df, write_tables
from tests.comparing import assert_rows, get_query_plan, collect_sorted_rows
from tests.counting import measure_jobs


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "key int, value string", pairs)


@pytest.mark.parametrize("max_changes", [2, 16])
def test_keyed_table_replaces_all_rows_per_key(spark, tmp_path, rows, max_changes):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=max_changes)
    table.replace(
        rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"), (5, "kept"))
    )
    table.replace(
        rows((1, "x"), (1, "x"), (None, "y")), cleared=rows((1, ""), (2, ""), (3, ""))
    )
    table.replace(rows((2, "back"), (4, "new")))
    table.replace(rows(), cleared=rows((4, "")))
    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert_rows(
        reopened.read(), [(1, "x"), (1, "x"), (None, "y"), (2, "back"), (5, "kept")]
    )
    assert len(reopened.superseded()) == (3 if max_changes == 2 else 0)


def test_single_key_update_reads_and_compacts_only_its_partition(spark, tmp_path, rows):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        max_changes=2,
        partitioned_by=["key"],
        seed_bytes=lambda: 10**9,
    )
    table.write(rows(*((key, "old") for key in range(80))))
    all_files, partition_files = (
        set(table.read(keys_df).inputFiles()) for keys_df in (None, rows((7, "")))
    )
    assert len(partition_files) == 1 and len(all_files) == 8

    table.replace(rows((7, "new")))
    table.replace(rows((7, "newer")))
    files_after_compaction = set(table.read().inputFiles())
    assert (
        all_files - files_after_compaction == partition_files
        and len(files_after_compaction - all_files) == 1
    )
    table.replace(rows(), cleared=rows((0, "")))
    assert_rows(
        table.read(), [(key, "newer" if key == 7 else "old") for key in range(1, 80)]
    )


def test_repeated_activity_updates_rewrite_only_one_partition_of_seeded_store(
    spark, tmp_path
):
    history = [
        {"course_id": n % 200, "cmid": 1, "anon_user": code(n), "loaded_at": START}
        for n in range(20_000)
    ]
    seed_dir = write_tables(tmp_path / "seed", stored_submissions=history)
    store = Store(spark, f"{tmp_path}/store", seed_dir, partition_bytes=80_000)
    for i in range(16):
        update_df = make_store_df(
            spark, ASSIGNMENT, "course_id anon_user", [(7, f"change {i}")]
        )
        store.tables[ASSIGNMENT].replace(update_df)

    partition_dirs = list(tmp_path.glob("store/stored_submissions/0*/partition=*"))
    assert (
        len(partition_dirs) == 17
        and len({folder.name for folder in partition_dirs}) == 1
    )
    assert spark.read.parquet(*map(str, partition_dirs)).count() < len(history) / 2
    assert f"{seed_dir}/stored_submissions.parquet" not in store.superseded()
    unchanged_rows = [
        (row["course_id"], row["anon_user"]) for row in history if row["course_id"] != 7
    ]
    reloaded_df = Store(spark, f"{tmp_path}/store", seed_dir).read(ASSIGNMENT)
    assert_rows(
        reloaded_df.select("course_id", "anon_user"),
        [(7, "change 15"), *unchanged_rows],
    )


def test_update_io_does_not_grow_with_table_size(spark, tmp_path, rows):
    io_row_counts = []
    for size in (4_000, 40_000):
        options = {
            "max_changes": 1,
            "partitioned_by": ["key"],
            "partition_bytes": 100_000,
        }
        table = KeyedTable(spark, f"{tmp_path}/{size}", ["key"], **options)
        table.replace(rows((7, "first")))
        table.replace(
            spark.range(size).selectExpr(
                "int(id) AS key", "sha2(string(id), 256) AS value"
            )
        )
        rows_read = table.read(around=rows((7, ""))).count()
        table.replace(rows((7, "last")))
        io_row_counts.append(
            (rows_read, spark.read.parquet(f"{table.path}/{table.version()}").count())
        )
        assert table.read().selectExpr(
            "count(DISTINCT key)", "count(*)", "max(value)"
        ).first() == (size, size, "last")
    assert all(large < 2 * small <= 4_400 for small, large in zip(*io_row_counts))


def test_partition_split_keeps_latest_rows_per_key_and_lists_superseded_files(
    spark, tmp_path, rows
):
    rng, expected = random.Random(0), {
        key: ["seed"] for key in [None, *range(0, 60, 2)]
    }
    seed_df = rows(*((key, "seed") for key in expected))
    options = {"max_changes": 2, "partitioned_by": ["key"], "partition_bytes": 2500}
    for _ in range(6):
        table = KeyedTable(
            spark, str(tmp_path), ["key"], lambda: seed_df, lambda: 6000, **options
        )
        keys = rng.sample([None, *range(60)], rng.choice([1, 25]))
        updates = {
            key: [rng.randbytes(300).hex() for _ in range(rng.randrange(4))]
            for key in keys
        }
        table.replace(
            rows(*((key, value) for key in keys for value in updates[key])),
            rows(*zip(keys)),
        )
        expected |= updates
        assert_rows(
            table.read(), [(key, value) for key in expected for value in expected[key]]
        )

    assert json.loads(max(tmp_path.glob("_commits/*.json")).read_text())["split"]
    active_files = {
        Path(file.removeprefix("file://")) for file in table.read().inputFiles()
    }
    superseded_files = {
        file
        for folder in table.superseded()
        for file in Path(folder).rglob("*.parquet")
    }
    assert active_files.isdisjoint(
        superseded_files
    ) and active_files | superseded_files == set(tmp_path.rglob("*.parquet"))


def test_partition_with_single_skewed_key_is_not_split_repeatedly(
    spark, tmp_path, rows
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        max_changes=1,
        partitioned_by=["key"],
        partition_bytes=5000,
    )
    for _ in range(3):
        table.replace(rows((1, random.Random(0).randbytes(12_000).hex())))
    assert (
        len(
            {
                tuple(json.loads(commit_file.read_text())["split"])
                for commit_file in tmp_path.glob("_commits/*.json")
            }
        )
        == 2
    )


def test_latest_commit_lookup_does_not_scan_commit_log(spark, tmp_path, rows):
    KeyedTable(spark, str(tmp_path), ["key"]).write(rows((1, "a")))
    first_commit = json.loads((tmp_path / "_commits/00000001.json").read_text())
    for number in range(2, 3001):
        (tmp_path / f"_commits/{number:08d}.json").write_text(
            json.dumps(first_commit | {"number": number, "name": number})
        )
    probes = []

    class SpyKeyedTable(KeyedTable):
        def _entry(self, number: int) -> str:
            probes.append(number)
            return super()._entry(number)

    table = SpyKeyedTable(spark, str(tmp_path), ["key"])
    assert table.version() == 3000 and len(probes) <= 25
    probes.clear()
    assert table.version() == 3000 and len(probes) == 1


def test_uncommitted_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], seed=lambda: rows((1, "seed"), (2, "seed"))
    )
    # Simulate the orphan files left by a job that is killed between writing and committing.
    rows((1, "half done")).withColumn("_removed", F.lit(False)).write.parquet(
        f"{tmp_path}/00000001_change"
    )
    assert_rows(table.read(), [(1, "seed"), (2, "seed")])
    table.replace(rows((2, "changed")))
    assert_rows(table.read(), [(1, "seed"), (2, "changed")])


def test_reading_missing_table_raises_configuration_error(spark, tmp_path):
    with pytest.raises(SettingError, match="stored_quiz_attempts"):
        Store(spark, str(tmp_path)).read(QUIZ)


def test_batch_append_is_idempotent(spark, tmp_path, rows):
    for batch_id in (1, 11, 1):
        AppendTable(spark, str(tmp_path)).append(rows((batch_id, "row")), batch_id)
    assert_rows(AppendTable(spark, str(tmp_path)).read(), [(1, "row"), (11, "row")])


def test_publish_discards_partial_output_and_archives_previous_output(
    spark, tmp_path, rows
):
    folders.publish_table(rows((1, "first")), str(tmp_path), "result")
    with pytest.raises(InterruptedError), folders.publishing(
        spark, str(tmp_path), "result"
    ) as staging_dir:
        folders.touch(spark, f"{staging_dir}/partial")
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["result"]
    assert_rows(
        folders.publish_table(rows((2, "second")), str(tmp_path), "result"),
        [(2, "second")],
    )
    assert_rows(
        spark.read.parquet(str(next(tmp_path.glob("_replaced/*/result")))),
        [(1, "first")],
    )


def test_staging_writes_to_checkpoint_folder_and_cleans_up_on_exit(spark, rows):
    with workspace.staging(spark) as stage:
        path = stage(rows((1, "a"))).inputFiles()[0]
        assert workspace.get_checkpoint_folder(spark).removeprefix("file:") in path
    assert not folders.exists(spark, path)


def test_large_file_written_by_multiple_tasks_preserves_line_order(spark, tmp_path):
    folder = tmp_path / "with space ü%20"
    lines_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 25, id % 50) AS file", "id"
    )
    path_col = F.format_string("sub/%s.txt", "file")
    text_col = F.format_string("%s\n", "id")
    write_text_files(
        lines_df,
        str(folder),
        path_col,
        text_col,
        ["file", "id"],
        head="head\n",
        tail="tail\n",
    )
    assert [entry.name for entry in folder.iterdir()] == ["sub"]
    for file_id in range(50):
        expected_lines = [
            str(n) for n in range(30_000) if (25 if n % 3 == 0 else n % 50) == file_id
        ]
        assert (folder / f"sub/{file_id}.txt").read_text().split() == [
            "head",
            *expected_lines,
            "tail",
        ]


def test_files_are_complete_when_every_write_task_is_retried(spark, tmp_path):
    lines_df = spark.range(200_000).selectExpr("id DIV 1000 AS file", "id")

    @F.arrow_udf("string")
    def flaky_format_lines(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in id_batches:
            yield pa.array([f"{number}\n" for number in batch.to_pylist()])
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, for the test")

    write_text_files(
        lines_df,
        str(tmp_path),
        F.format_string("%03d", "file"),
        flaky_format_lines("id"),
        ["file", "id"],
    )
    assert "".join(
        path.read_text() for path in sorted(tmp_path.iterdir())
    ).split() == list(map(str, range(200_000)))


def test_csv_round_trip_preserves_values(spark, tmp_path, awkward_data):
    facts = Store(spark, awkward_data).read_all()
    reloaded = read_activity_csv(spark, write_activity_files(facts, str(tmp_path)))
    for kind in KINDS:
        # The CSV files do not distinguish empty strings from nulls.
        columns = [
            null_if_empty(name) if sql_type == "string" else name
            for name, sql_type in kind.types.items()
        ]
        assert collect_sorted_rows(
            reloaded[kind].select(*kind.columns)
        ) == collect_sorted_rows(facts[kind].select(*columns))
    header = (
        (tmp_path / "activities/course_1/quiz_1.csv").read_bytes().partition(b"\n")[0]
    )
    assert header == b"\xef\xbb\xbf" + ",".join(QUIZ.columns).encode()


def reference_csv_rows(path: Path) -> list[tuple]:
    """Parse a file with two string columns using Python's csv module and return its numbered data rows."""
    with open(path, encoding="utf-8-sig", newline="") as file:
        _, *data_rows = filter(None, csv.reader(file))
    return [
        (row_number, *(cell or None for cell in [*row, ""][:2]))
        for row_number, row in enumerate(data_rows, 1)
    ]


@pytest.mark.parametrize(
    "whole_file_bytes, lines_per_run", [(0, 1), (0, 3), (300, 10_000), (1 << 20, 1)]
)
def test_whole_file_and_chunked_reads_match_python_csv_reader(
    spark, tmp_path, whole_file_bytes, lines_per_run
):
    # Synthetic files, deliberately malformed: stray quotes, unclosed quotes and no trailing newline.
    rng = random.Random(0)
    tokens = ["é", "🧪", ",", '"', ',"', '""', "\n", "\r\n", "\n\n", "word", "\ufeff"]
    folder = tmp_path / "odd [name] ü*" / "course_7"
    folder.mkdir(parents=True)
    for cmid in range(30):
        body = "".join(rng.choices(tokens, k=10 * cmid))
        prefix = "\ufeff" * (cmid % 2) + "\n" * (cmid % 5)
        (folder / f"forum_{cmid}_posts.csv").write_bytes(
            f"{prefix}anon_user,subject\r\n{body}".encode()
        )
    posts_df = scan_export_folder(
        spark, str(folder.parent), None, None, whole_file_bytes, lines_per_run
    ).rows(FORUM)
    expected = [
        (7, cmid, *row)
        for cmid in range(30)
        for row in reference_csv_rows(folder / f"forum_{cmid}_posts.csv")
    ]
    assert_rows(
        posts_df.select("course_id", "cmid", "file_row", "anon_user", "subject"),
        expected,
    )


def test_file_read_by_multiple_tasks_matches_python_csv_reader(spark, tmp_path):
    subjects = {0: '5" disk', 1: '"two\nlines, ""quoted"""'}
    csv_rows = (
        f"s{n},{subjects.get(n % 9_001, subjects[1] if n % 3 == 0 else 'x' * 300)}\n"
        for n in range(90_000)
    )
    path = tmp_path / "forum_1_posts.csv"
    path.write_text("anon_user,subject\n" + "".join(csv_rows))
    assert path.stat().st_size > 16 << 20
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    posts_df = scan_export_folder(session, str(tmp_path), course_id=7).rows(FORUM)
    assert_rows(
        posts_df.select("file_row", "anon_user", "subject"), reference_csv_rows(path)
    )
    assert "hashpartitioning" not in get_query_plan(posts_df)
    assert posts_df.select(F.spark_partition_id()).distinct().count() > 4


def test_zero_byte_file_clears_its_activity(spark, tmp_path):
    course_dir = tmp_path / "exports ü/course_1"
    course_dir.mkdir(parents=True)

    def write_and_ingest(**files: str) -> list[tuple]:
        for name, content in files.items():
            (course_dir / f"{name}.csv").write_text(content)
        exports = scan_export_folder(spark, str(course_dir.parent))
        return collect_sorted_rows(
            ingest_files(exports, Store(spark, f"{tmp_path}/store"), QUIZ).select(
                "cmid", "state"
            )
        )

    assert write_and_ingest(quiz_1="state\nopen", quiz_2="state\nopen") == [
        (1, "open"),
        (2, "open"),
    ]
    assert write_and_ingest(quiz_1="") == [(2, "open")]


def write_course_folders(folder: Path, num_courses: int) -> str:
    for course_id in range(num_courses):
        (folder / f"course_{course_id}").mkdir(parents=True)
        (folder / f"course_{course_id}/quiz_1.csv").write_text(
            f"attemptid\n{course_id}\n"
        )
    return str(folder)


def test_reading_many_small_files_uses_few_tasks(spark, tmp_path):
    folder = write_course_folders(tmp_path, 1500)
    metrics = measure_jobs(
        spark,
        lambda: collect_sorted_rows(
            scan_export_folder(spark, folder)
            .rows(QUIZ)
            .select("course_id", "attemptid")
        ),
    )
    assert sorted(metrics.result) == [
        (course_id, course_id) for course_id in range(1500)
    ]
    assert 0 < metrics.tasks < 20 + 6 * spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("in_tasks", [True, False])
def test_file_listing_is_identical_on_driver_and_executors(
    spark, tmp_path, monkeypatch, in_tasks
):
    monkeypatch.setattr(
        folders,
        "opens_in_tasks",
        lambda spark, folder: in_tasks or folder != str(tmp_path),
    )
    ignored_files = [
        "quiz_3.csv",
        "_draft/course_1/quiz_4.csv",
        "course_1/old/quiz_5.csv",
        "course_x/quiz_6.csv",
    ]
    for name in [
        "course_1/quiz_1.csv",
        "course_1/quiz_2.csv",
        "course_1/quiz_7.txt",
        *ignored_files,
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("" if "quiz_2" in name else "state\nopen\n")
    exports = scan_export_folder(spark, str(tmp_path))
    mtimes = [
        (
            cmid,
            (tmp_path / f"course_1/quiz_{cmid}.csv").stat().st_mtime_ns // 10**6 * 1000,
        )
        for cmid in (1, 2)
    ]
    assert (
        sorted(
            map(
                tuple,
                exports.listing.selectExpr("cmid", "unix_micros(written_at)").collect(),
            )
        )
        == mtimes
    )
    assert_rows(
        exports.rows(QUIZ).select("course_id", "cmid", "state"), [(1, 1, "open")]
    )


def test_activity_csv_preserves_row_order_for_small_and_large_activities(
    spark, tmp_path
):
    attempts = [(1 + (n % 10 == 0), n) for n in range(200)]
    attempts_df = make_store_df(spark, QUIZ, "cmid attemptid", attempts).withColumn(
        "position", -F.col("attemptid")
    )
    write_activity_csv(attempts_df.repartition(3), QUIZ, str(tmp_path), max_rows=50)
    assert sorted(path.name for path in tmp_path.rglob("*")) == [
        "course_1",
        "quiz_1.csv",
        "quiz_2.csv",
    ]
    for cmid in (1, 2):
        with open(
            tmp_path / f"course_1/quiz_{cmid}.csv", encoding="utf-8-sig", newline=""
        ) as file:
            written_ids = [int(row["attemptid"]) for row in csv.DictReader(file)]
        assert written_ids == [
            n for attempt_cmid, n in reversed(attempts) if attempt_cmid == cmid
        ]


def test_ingest_selects_small_files_once_and_coalesces_output(spark, tmp_path):
    exports = scan_export_folder(spark, write_course_folders(tmp_path / "exports", 400))
    assert "Aggregate" not in get_query_plan(exports.of(QUIZ))
    attempts_df = ingest_files(exports, Store(spark, f"{tmp_path}/store"), QUIZ)
    assert attempts_df.count() == 400 and len(attempts_df.inputFiles()) == 1
