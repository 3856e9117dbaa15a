import csv
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursemetrics.config import SettingError, Site
from coursemetrics.functions import bands, measures, parsing
from coursemetrics.functions.csv_text import format_csv_line, split_cells, split_records
from coursemetrics.functions.rounding import (
    round_exact,
    round_scaled,
    rounded_mean,
    rounded_percentage,
)
from tests.building import make_df
from tests.comparing import SITE

A, B = "a", "b"


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on one- or two-column rows and collects the results in order."""

    def evaluate(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0] for row in make_df(spark, schema, rows).select(expression).collect()
        ]

    return evaluate


@pytest.mark.parametrize("digits", [1, 2, 3])
def test_rounding_matches_python_and_numpy_on_ties(apply, digits):
    values = (
        [n / 2000 for n in range(-3000, 6000)]
        + [n / 3600 for n in range(2000)]
        + [-28333333.3335, 1e15 + 0.5]
    )
    assert apply(round_exact(F.col(A), digits), "a double", values) == [
        round(value, digits) for value in values
    ]
    assert apply(round_scaled(F.col(A), digits), "a double", values) == list(
        np.round(values, digits)
    )


def test_rounding_preserves_large_values_and_nulls(apply):
    assert apply(round_exact(F.col(A), 3), "a double", [1.7e308, None]) == [
        1.7e308,
        None,
    ]


def test_rounded_mean_ignores_floating_point_error_on_ties(apply):
    totals = [
        (float(total), 2)
        for total in (np.nextafter(107.77, 0), 107.77, np.nextafter(107.77, 200))
    ]
    assert (
        len(
            set(
                apply(rounded_mean(F.col(A), F.col(B), 2), "a double, b bigint", totals)
            )
        )
        == 1
    )


def test_rounded_percentage_rounds_half_to_even_and_is_null_for_zero_total(apply):
    assert apply(
        rounded_percentage(F.col(A), F.col(B)), "a bigint, b bigint", [(1, 16), (0, 0)]
    ) == [6.2, None]


def test_pseudonymises_user_ids(apply):
    assert apply(SITE.code(A), "a bigint", [101, 0, None]) == [
        "u_57f5f9a6657f",
        "u_dae274d221b1",
        None,
    ]
    assert apply(Site(SITE.salt, code_digits=4).code(A), "a bigint", [101]) == [
        "u_57f5"
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"salt": ""},
        {"salt": "s", "time_zone": "Mars/Olympus"},
        {"salt": "s", "code_digits": 0},
    ],
)
def test_site_config_rejects_invalid_settings(settings):
    with pytest.raises(SettingError):
        Site(**settings)


def test_site_config_repr_omits_salt():
    assert SITE.salt not in repr(SITE)


def test_local_time_formatting_handles_daylight_saving(apply):
    expected = {
        1760083239: "2025-10-10 10:00:39",
        1761438600: "2025-10-26 02:30:00",
        1761442200: "2025-10-26 02:30:00",
        1741483800: "2025-03-09 02:30:00",
        0: None,
        2**62: None,
    }
    assert apply(SITE.local_text(F.col(A)), "a bigint", expected) == list(
        expected.values()
    )


def test_unfinished_attempt_has_negative_duration_unless_zero_is_missing(apply):
    rows = [(1700000000, 0), (-5, 2**63 - 1)]
    assert apply(
        measures.seconds_to_minutes(measures.duration_seconds(A, B)),
        "a bigint, b bigint",
        rows,
    ) == [-28333333.333, None]
    assert apply(
        measures.duration_seconds(A, B, zero_is_missing=True),
        "a bigint, b bigint",
        rows,
    ) == [None, None]


def test_percentages_are_not_clamped(apply):
    rows = [(0.0, 10.0), (5.0, 0.0), (None, 10.0), (12.0, 10.0), (5.75, 9.0)]
    assert apply(measures.score_pct(A, B), "a double, b double", rows) == [
        0.0,
        None,
        None,
        120.0,
        63.889,
    ]


def test_coalesce_nonzero_falls_back_on_zero_or_null(apply):
    assert apply(
        measures.coalesce_nonzero(A, B),
        "a bigint, b bigint",
        [(3, 7), (0, 7), (None, 0), (0, None)],
    ) == [3, 7, 0, None]


def test_submission_at_deadline_is_on_time(apply):
    rows = [(10, 10), (11, 10), (0, 10), (10, 0), (None, 10)]
    assert apply(measures.is_on_time(A, B), "a bigint, b bigint", rows) == [
        True,
        False,
        True,
        None,
        None,
    ]


def test_parses_numbers_and_grades(apply):
    expected = {" 5 ": 5.0, "-.5": -0.5, "7.": 7.0, "+1e2": 100.0}
    expected |= dict.fromkeys(
        [
            "NaN",
            "Infinity",
            "1d",
            "7,5",
            "80%",
            "",
            ".",
            "1e999",
            "-1e999",
            "5\n",
            "0x10",
            "9" * 400,
            None,
        ]
    )
    assert apply(F.expr(parsing.as_number(A)), "a string", expected) == list(
        expected.values()
    )
    assert apply(
        measures.parse_grade(A), "a string", ["-1.00000", "-0.5", "0", " 120"]
    ) == [None, None, 0.0, 120.0]


def test_parses_integers_without_precision_loss(apply):
    expected = {
        "7.0": 7,
        " -7 ": -7,
        "1e3": 1000,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.0": 2**63 - 1,
    }
    expected |= dict.fromkeys(
        ["7.5", "1e-30", "9223372036854775808", "1e999999999", "7d", ""]
    )
    assert apply(F.expr(parsing.as_whole_number(A)), "a string", expected) == list(
        expected.values()
    )


def test_parse_id_list_skips_invalid_tokens(apply):
    id_lists = ["123, 456,,x,-7,8.0,007,123", "\t1\n,1 2," + "9" * 20, ""]
    assert apply(F.expr(parsing.parse_id_list(A)), "a string", id_lists) == [
        [123, 456, 7, 123],
        [1],
        [],
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (bands.quiz_pass_band, {69.9: "concern", 70.0: "healthy", None: None}),
        (
            bands.time_effect_band,
            {
                0.3: "none",
                0.31: "positive",
                -0.3: "none",
                -0.31: "negative",
                None: "none",
            },
        ),
        (
            bands.grade_level_band,
            {
                70.0: "strong",
                69.9: "moderate",
                50.0: "moderate",
                49.9: "struggling",
                None: None,
            },
        ),
        (bands.timeliness_band, {59.9: "concern", 60.0: "acceptable", None: None}),
        (bands.h5p_pass_band, {49.9: "low", 50.0: "engaged", None: None}),
        (bands.forum_activity_band, {39.9: "minimal", 40.0: "discussion", None: None}),
    ],
)
def test_single_metric_band_thresholds(apply, rule, expected):
    assert apply(rule(F.col(A)), "a double", expected) == list(expected.values())


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            bands.mastery_band,
            {
                (59.9, 50.0): "marginal",
                (60.0, 50.0): "good",
                (80.0, 49.9): "low",
                (None, None): None,
            },
        ),
        (
            bands.grade_skew_band,
            {
                (60.0, 50.0): "clustered",
                (60.0, 49.9): "skewed",
                (10.0, 90.0): "clustered",
            },
        ),
    ],
)
def test_two_metric_band_thresholds(apply, rule, expected):
    assert apply(rule(F.col(A), F.col(B)), "a double, b double", expected) == list(
        expected.values()
    )


def test_csv_parsing_matches_stdlib_including_malformed_input(apply):
    # Fuzz the parser with synthetic strings containing CSV special characters.
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a", "é", " ", ",", '"', "\n", "\r\n"], k=rng.randint(0, 14))
        )
        for _ in range(3000)
    ]
    expected = [
        [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        for text in texts
    ]
    cells = F.transform(split_records(A), split_cells)
    assert apply(cells, "a string", texts) == expected
    assert apply(cells, "a string", ["\ufeff" + text for text in texts]) == expected


def test_large_csv_cell_round_trips(apply):
    cell = 'a"b,\n' * 100_000
    round_trip = split_cells(
        split_records(format_csv_line({A: "string", B: "double"}))[0]
    )
    assert apply(round_trip, "a string, b double", [(cell, None)]) == [[cell, ""]]
