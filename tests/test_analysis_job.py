"""Test the analysis job on worked examples, and its findings and charts on the test datasets."""

from datetime import timedelta
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from coursemetrics import cli
from coursemetrics.analysis.drawing import LEFT, NAME_WIDTH
from coursemetrics.analysis.findings import FINDING_BUILDERS
from coursemetrics.analysis.statistics import compute_activity_statistics
from coursemetrics.analysis.summaries import assignment_summary, quiz_summary
from coursemetrics.model import ASSIGNMENT, CHARTED_KINDS, DATABASE, KINDS, QUIZ
from coursemetrics.operators.joins import union_all
from coursemetrics.plans.analysis import run_analysis, ingest_files
from coursemetrics.plans.charts import render_charts
from coursemetrics.plans.upkeep import erase_students
from coursemetrics.queries import analyses, exports
from coursemetrics.sources.activity_files import files_in_table
from coursemetrics.sources.export_folder import scan_export_folder
from coursemetrics.storage.store import Store
from tests.building import START, code, make_df, make_store_df, table, write_tables
from tests.comparing import SITE, assert_rows, collect_sorted_rows, run_reference_query

SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"

# Two quizzes and two assignments with known statistics.
FILES = {
    "quiz_9.csv": """anon_user,duration_minutes,score_pct,quiz_name
a,2.567,63.889,
b,2.033,88.889,Odd count
c,1.283,38.889,Renamed
d,1.783,25.0,Renamed
d,1.6,52.778,Renamed
""",
    "quiz_10.csv": """score_pct,anon_user,duration_minutes
60.0,a,1.367
40.0,b,1.45
53.333,c,1.35
0.0,c,60.0
40.0,d,1.167
100.0,d,1.65
""",
    "assign_1.csv": """assign_name,anon_user,submitted_unix,duedate,grade
Ungraded,d,1758005189,1755640800,-1.00000
Ungraded,e,1760347795,1755640800,
""",
    "assign_2.csv": "assign_name,submitted_unix,duedate\nNo deadline,1759132985,0\n",
    "quiz_9.csv.bak": "score_pct\n1\n",
    "notes.txt": "not a table",
}


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("analysis")
    (base_dir / "exports").mkdir()
    for name, content in FILES.items():
        (base_dir / "exports" / name).write_text(content, encoding="utf-8-sig")
    path_args = [
        f"--{name}={base_dir / name}" for name in ("exports", "store", "output")
    ]
    assert (
        cli.main(["analyse", *path_args, "--course-id=5", "--kinds", "quiz", "assign"])
        == 0
    )
    return base_dir / "output"


def test_quiz_summary_is_sorted_by_file_name(output):
    assert (output / "quizzes/quizzes_summary.csv").read_text(
        encoding="utf-8"
    ).splitlines() == [
        "\ufeffcourse_id,quiz_name,cmid,attempts,unique_students,"
        "mean_score_%,median_score_%,pass_rate_%,mean_duration_min",
        "5,Unknown Quiz,10,6,4,48.89,46.67,50.0,11.16",
        "5,Odd count,9,5,4,53.89,52.78,60.0,1.85",
    ]


def test_assignment_summary_leaves_null_metrics_empty(output):
    assert (output / "assignments/assignments_summary.csv").read_text(
        encoding="utf-8"
    ).splitlines()[1:] == [
        "5,Ungraded,1,2,2,,,0.0,0,2",
        "5,No deadline,2,1,,,,,0,0",
    ]


def test_chart_data_and_findings_are_written(output):
    trends = pq.read_table(output / "quizzes/trends")
    assert_rows(
        trends,
        [(5, 9, 5, 0.51, 25.954261, 5.790563), (5, 10, 6, -0.73, -0.996157, 60.009931)],
        tolerance=1e-6,
    )
    bins = collect_sorted_rows(
        pq.read_table(output / "quizzes/histograms", columns=["cmid", "bin", "n"])
    )
    assert [n for *_, n in bins] == [1, 0, 1, 0, 1, 0, 1, 0, 0, 1] + [
        1,
        0,
        0,
        0,
        2,
        1,
        1,
        0,
        0,
        1,
    ]
    bands = collect_sorted_rows(
        pq.read_table(output / "quizzes/findings", columns=["cmid", "rule", "band"])
    )
    assert [band for *_, band in bands] == [
        "marginal",
        "concern",
        "positive",
        "marginal",
        "concern",
        "negative",
    ]


def test_charts_show_data_and_findings(output):
    histogram = ElementTree.parse(
        output / "charts/course_5/quiz_10_score_histogram.svg"
    ).getroot()
    bars = sorted(
        (float(bar.get("x")), float(bar.get("height")))
        for bar in histogram.findall(f"{SVG_NAMESPACE}rect[@class='first']")
    )
    assert [height / 130 for _, height in bars] == [1, 0, 0, 0, 2, 1, 1, 0, 0, 1]
    texts = [text.text for text in histogram.iter(f"{SVG_NAMESPACE}text")]
    assert {
        "Unknown Quiz",
        "Mean 48.9",
        "Median 46.7",
        "Pass mark 50, reached by 50.0%",
    } <= set(texts)
    assert any(text.startswith("Scored attempts average 48.9%") for text in texts)
    scatter = ElementTree.parse(
        output / "charts/course_5/quiz_9_time_vs_score.svg"
    ).getroot()
    assert len(scatter.findall(f"{SVG_NAMESPACE}circle")) == 5
    assert "Trend, r = +0.51" in [
        text.text for text in scatter.iter(f"{SVG_NAMESPACE}text")
    ]


def test_charts_always_include_axis_labels_wrapped_title_and_pass_line(spark, tmp_path):
    name = "A very long name for a quiz <that> everyone passed, " * 2 + "to the end"
    rows = [(name, 60.0 + 10 * n, 1.0 + n) for n in range(5)]
    render_charts(
        {
            QUIZ: make_store_df(
                spark, QUIZ, "quiz_name score_pct duration_minutes", rows
            )
        },
        str(tmp_path),
    )
    labels_by_chart = {
        "time_vs_score": {"Minutes spent", "Score (%)"},
        "score_histogram": {"Score (%)", "Attempts", "50.0"},
    }
    for chart, labels in labels_by_chart.items():
        svg = ElementTree.parse(
            tmp_path / f"charts/course_1/quiz_1_{chart}.svg"
        ).getroot()
        assert labels <= {text.text for text in svg.iter(f"{SVG_NAMESPACE}text")}
        lines = [
            line.text for line in svg.findall(f"{SVG_NAMESPACE}text[@class='name']")
        ]
        assert " ".join(lines) == name and max(map(len, lines)) <= NAME_WIDTH
    assert any(
        line.get("d").startswith(f"M{LEFT}.0 ")
        for line in svg.findall(f"{SVG_NAMESPACE}path[@class='accent']")
    )
    assert (
        min(
            float(bar.get("x"))
            for bar in svg.findall(f"{SVG_NAMESPACE}rect[@class='first']")
        )
        > LEFT + 100
    )


def test_job_fails_when_export_folder_is_missing(spark, tmp_path, capsys):
    assert (
        cli.main(
            [
                "analyse",
                *(
                    f"--{name}={tmp_path / name}"
                    for name in ("exports", "store", "output")
                ),
            ]
        )
        == 1
    )
    assert "run the export first" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_new_file_overwrites_its_activity_and_preserves_others(spark, tmp_path):
    def analyse_batch(batch_name: str, **files: str) -> list[tuple]:
        course_dir = tmp_path / batch_name / "course_1"
        course_dir.mkdir(parents=True, exist_ok=True)
        for name, content in files.items():
            (course_dir / f"{name}.csv").write_text(content)
        export_files = scan_export_folder(spark, str(course_dir.parent))
        report = run_analysis(
            export_files,
            Store(spark, f"{tmp_path}/store"),
            f"{tmp_path}/out",
            [DATABASE],
        )
        return collect_sorted_rows(
            report[DATABASE]["summary"].select("cmid", "entries")
        )

    initial_summary = analyse_batch(
        "monday", data_1="entryid\n1\n2\n", data_2="entryid\n3\n", data_3="entryid\n4\n"
    )
    commits = set(tmp_path.glob("store/stored_entries/*"))
    assert analyse_batch("monday") == initial_summary == [(1, 2), (2, 1), (3, 1)]
    assert set(tmp_path.glob("store/stored_entries/*")) == commits
    assert analyse_batch("tuesday", data_1="entryid\n9\n", data_2="entryid\n") == [
        (1, 1),
        (3, 1),
    ]


def test_ingestion_skips_stale_files_and_erased_students(spark, tmp_path):
    def ingest_grades(day: int, **grades: int) -> list[tuple]:
        content = "anon_user,grade\n" + "".join(
            f"{student},{grade}\n" for student, grade in grades.items()
        )
        file = {
            "file_id": 9 - day,
            "course_id": 1,
            "file_name": "assign_1.csv",
            "content": content,
        }
        files = files_in_table(
            table(
                spark,
                "export_files",
                [file | {"written_at": START + timedelta(day)}] * 2,
            )
        )
        return collect_sorted_rows(
            ingest_files(files, Store(spark, str(tmp_path)), ASSIGNMENT).select("grade")
        )

    assert (
        ingest_grades(2, **{code(1): 90, code(2): 80})
        == ingest_grades(1, other=10)
        == [("80",), ("90",)]
    )
    erase_students(
        Store(spark, str(tmp_path)),
        table(spark, "erasure_requests", [{"userid": 1}]),
        SITE,
    )
    assert ingest_grades(3, **{code(1): 95, code(2): 85}) == [("85",)]


def test_assignment_summary_with_only_new_ungraded_submissions(spark):
    submissions = [
        (2652, "a", 1759220277, 1756591200, None),
        (2659, "b", 1759132985, 0, None),
        (2660, "b", 1759220488, 0, None),
        (2664, "a", 1760189285, 1755640800, None),
        (2665, "b", 1759214169, 0, None),
        (2667, "c", 1758005189, 1755640800, "-1.00000"),
        (2667, "a", 1760347795, 1755640800, None),
        (2673, "b", 1760347820, 1756591200, None),
    ]
    submissions_df = make_store_df(
        spark, ASSIGNMENT, "cmid anon_user submitted_unix duedate grade", submissions
    )
    assert_rows(
        assignment_summary(
            compute_activity_statistics(submissions_df, ASSIGNMENT)
        ).drop("course_id", "assign_name"),
        [
            (2652, 1, 1, None, None, 0.0, 0, 1),
            (2659, 1, 1, None, None, None, 0, 0),
            (2660, 1, 1, None, None, None, 0, 0),
            (2664, 1, 1, None, None, 0.0, 0, 1),
            (2665, 1, 1, None, None, None, 0, 0),
            (2667, 2, 2, None, None, 0.0, 0, 2),
            (2673, 1, 1, None, None, 0.0, 0, 1),
        ],
    )


def test_statistics_support_custom_pass_mark_and_missing_columns(spark):
    attempts_df = make_df(
        spark,
        "course_id bigint, cmid bigint, score_pct double",
        [(1, 1, 55.0), (1, 1, 65.0)],
    )
    assert_rows(
        quiz_summary(
            compute_activity_statistics(attempts_df, QUIZ, pass_mark=60)
        ).select("pass_rate_pct"),
        [(50.0,)],
    )


def test_finding_messages_include_metric_values(spark):
    attempts_df = make_store_df(
        spark, QUIZ, "score_pct duration_minutes", [(100.0, 1.0)] + [(0.0, 1.0)] * 15
    )
    messages = dict(
        collect_sorted_rows(
            FINDING_BUILDERS[QUIZ](
                compute_activity_statistics(attempts_df, QUIZ)
            ).select("rule", "message")
        )
    )
    assert messages["quiz_pass"].startswith("1 of 16 scored attempts pass (6.2%), ")
    assert messages["time_effect"].startswith(
        "Across 16 attempts the correlation of time and score is undefined, "
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_finding_bands_match_reference_query(spark, request, data):
    data_dir = request.getfixturevalue(data)
    queries = (
        analyses.quiz_findings,
        analyses.assignment_findings,
        analyses.engagement_findings,
    )
    findings = union_all(query(spark, data_dir) for query in queries).toArrow()
    assert_rows(
        findings.drop("message"),
        collect_sorted_rows(run_reference_query(data_dir, "finding_bands")),
    )
    assert not any("null" in message for message in findings["message"].to_pylist())


def test_export_round_trip_preserves_findings(spark, small_data, tmp_path):
    exported_rows = run_reference_query(small_data, "exported_rows").to_pylist()
    store_dir = write_tables(
        tmp_path,
        **{
            kind.table: [row for row in exported_rows if row["kind"] == kind.name]
            for kind in KINDS
        },
    )
    assert_rows(
        exports.export_and_analyse(spark, small_data).drop("message"),
        collect_sorted_rows(run_reference_query(store_dir, "finding_bands")),
    )


def test_findings_have_well_formed_charts(spark, awkward_data, tmp_path):
    charts_by_rule = {
        "mastery": ["score_histogram"],
        "quiz_pass": ["pass_fail"],
        "time_effect": ["time_vs_score"],
        "grade_skew": ["grade_histogram"],
        "grade_level": [],
        "timeliness": ["ontime_split"],
        "h5p_pass": ["score_histogram", "pass_fail"],
        "forum_activity": ["engagement"],
    }
    chart_index = collect_sorted_rows(
        render_charts(Store(spark, awkward_data).read_all(CHARTED_KINDS), str(tmp_path))
    )
    findings = collect_sorted_rows(run_reference_query(awkward_data, "finding_bands"))
    assert [row[:4] for row in chart_index] == sorted(
        (*activity_key, chart)
        for *activity_key, rule, _ in findings
        for chart in charts_by_rule[rule]
    )
    assert {Path(row[4]) for row in chart_index} == {
        path.relative_to(tmp_path / "charts") for path in tmp_path.rglob("*.svg")
    }
    for path in tmp_path.rglob("*.svg"):
        attributes = [
            value
            for element in ElementTree.parse(path).iter()
            for value in element.attrib.values()
        ]
        assert not any(
            invalid in value
            for value in attributes
            for invalid in ("NaN", "Infinity", "null")
        ), path
