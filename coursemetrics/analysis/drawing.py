"""Render SVG charts with column expressions, producing bars, lines and labels as rows of markup.

Chart data is never collected in one place. Rows are ordered by ``layer`` on write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemetrics.analysis import chart_data
from coursemetrics.analysis.findings import FINDING_BUILDERS
from coursemetrics.analysis.rows import normalise_measures, get_time_score_pairs
from coursemetrics.analysis.statistics import correlation, mean_value, median_value
from coursemetrics.model import ACTIVITY_KEY, ASSIGNMENT, FORUM, H5P, QUIZ, Kind
from coursemetrics.operators.joins import lookup_join, union_all

WIDTH, HEIGHT = 800, 530
LEFT, RIGHT, TOP, BOTTOM = 80, 760, 150, 410

# Maximum lines and characters per line for an activity name. The tooltip always shows the full name.
NAME_LINES, NAME_WIDTH = 3, 60

SVG_HEADER = f"""<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 {WIDTH} {HEIGHT}" role="img">
<style>
text {{font: 12px sans-serif; fill: #52514e}} .name {{font-size: 16px; font-weight: bold; fill: #0b0b0b}}
.middle {{text-anchor: middle}} .end {{text-anchor: end}} .ground {{fill: #fcfcfb}}
.first {{fill: #2a78d6}} .second {{fill: #eb6834}} circle {{stroke: #fcfcfb}} .axis {{stroke: #898781; fill: none}}
.mean, .median {{stroke: #0b0b0b; stroke-width: 2}} .median {{stroke-dasharray: 2 4}}
.accent {{stroke: #eb6834; stroke-width: 2}}
@media (prefers-color-scheme: dark) {{
text {{fill: #c3c2b7}} .name {{fill: #fff}} .ground {{fill: #1a1a19}} circle {{stroke: #1a1a19}}
.first {{fill: #3987e5}} .second {{fill: #d95926}} .mean, .median {{stroke: #fff}} .accent {{stroke: #d95926}}
}}
</style>
<rect class="ground" width="{WIDTH}" height="{HEIGHT}"/>
"""
SVG_FOOTER = "</svg>\n"

# Charts per activity kind, as (chart type, file name suffix, heading, finding rules used as captions).
CHARTS = {
    QUIZ: [
        ("histogram", "score_histogram", "Attempts by score (%)", ["mastery"]),
        ("split", "pass_fail", "Attempts that pass and fail", ["quiz_pass"]),
        (
            "scatter",
            "time_vs_score",
            "Score (%) against minutes spent",
            ["time_effect"],
        ),
    ],
    ASSIGNMENT: [
        (
            "histogram",
            "grade_histogram",
            "Submissions by grade",
            ["grade_skew", "grade_level"],
        ),
        ("split", "ontime_split", "Submissions on time and late", ["timeliness"]),
    ],
    H5P: [
        ("histogram", "score_histogram", "Attempts by score (%)", ["h5p_pass"]),
        ("split", "pass_fail", "Attempts that pass and fail", ["h5p_pass"]),
    ],
    FORUM: [
        (
            "split",
            "engagement",
            "Contributors with several posts and with one",
            ["forum_activity"],
        )
    ],
}

# Grid size in pixels. Points in the same cell are merged into one dot, which bounds the file size.
_DOT_SPACING = 2
_MARKS, _LINES, _TEXT = range(3)


def build_chart_elements(
    rows: DataFrame, statistics: DataFrame, kind: Kind
) -> DataFrame:
    """Return ``(course_id, cmid, kind, chart, file_name, layer, markup)`` for all charts of an activity kind."""
    renderers = {
        "histogram": _render_histogram,
        "split": _render_split_bar,
        "scatter": _render_scatter,
    }
    findings = FINDING_BUILDERS[kind](statistics).join(
        statistics.select(*ACTIVITY_KEY, "title"), ACTIVITY_KEY
    )
    stem = kind.file_name.removesuffix(".csv")
    return union_all(
        union_all(
            [
                *renderers[chart_type](rows, statistics, kind),
                _render_frame(findings, heading, rules),
            ]
        ).selectExpr(
            *ACTIVITY_KEY,
            f"'{kind.name}' AS kind",
            f"'{chart}' AS chart",
            f"format_string('{stem}_{chart}.svg', cmid) AS file_name",
            "layer",
            "markup",
        )
        for chart_type, chart, heading, rules in CHARTS[kind]
    )


def _render_frame(findings: DataFrame, heading: str, rules: list[str]) -> DataFrame:
    """Render the activity name and heading above the plot, and the findings as captions below it."""
    captions = findings.filter(F.col("rule").isin(rules)).withColumn(
        "leading", F.col("rule") == rules[0]
    )
    wrap_pattern = rf"\S.{{0,{NAME_WIDTH - 1}}}(?=\s|\z)|\S{{{NAME_WIDTH}}}"
    captions = captions.withColumn(
        "lines", F.regexp_extract_all("title", F.lit(wrap_pattern), 0)
    )
    name_line = _format_svg(
        f'<text class="name" x="{LEFT}" y="%d">%s%s<title>%s</title></text>',
        f"{TOP - 80} - 20 * (least(size(lines), {NAME_LINES}) - 1 - number)",
        _escape_xml("line"),
        f"if(number = {NAME_LINES - 1} AND size(lines) > {NAME_LINES}, '…', '')",
        _escape_xml("title"),
    )
    name = f"concat_ws('', transform(slice(lines, 1, {NAME_LINES}), (line, number) -> {name_line}))"
    header = _format_svg(
        f'%s<text x="{LEFT}" y="{TOP - 60}">%s</text>', name, repr(heading)
    )
    caption = _format_svg(
        f'<text class="middle" x="{WIDTH // 2}" y="%d" style="font-size: 11px">%s</text>',
        f"if(leading, {HEIGHT - 44}, {HEIGHT - 26})",
        _escape_xml("message"),
    )
    return _build_elements(captions, _TEXT, f"if(leading, {header}, NULL)", caption)


def _render_histogram(
    rows: DataFrame, statistics: DataFrame, kind: Kind
) -> list[DataFrame]:
    bins = chart_data.HISTOGRAM_BINS
    markers = (
        statistics.select(
            *ACTIVITY_KEY, mean_value(1).alias("mean"), median_value(1).alias("median")
        )
        .join(chart_data.histogram_markers(statistics), ACTIVITY_KEY)
        .selectExpr("*", *_axis_range("min_value", "max_value", "x"))
        # Extend the x-axis to include the pass mark, even if all scores are above or below it.
        .withColumns(
            {
                "x_low": F.least("x_low", "pass_threshold"),
                "x_high": F.greatest("x_high", "pass_threshold"),
            }
        )
    )
    bars = (
        chart_data.score_histograms(normalise_measures(rows, kind), bins)
        .join(markers.select(*ACTIVITY_KEY, "x_low", "x_high"), ACTIVITY_KEY)
        .withColumn("tallest", F.max("n").over(Window.partitionBy(*ACTIVITY_KEY)))
        .selectExpr(
            "*", f"{_x_pixel('bin_lo')} AS x", f"n / tallest * {BOTTOM - TOP} AS height"
        )
    )
    bar = _format_svg(
        '<rect class="first" x="%.1f" y="%.1f" width="%.1f" height="%.1f" rx="2">'
        "<title>%.1f to %.1f: %d</title></rect>",
        *(
            "x + 1",
            f"{BOTTOM} - height",
            f"greatest({_x_pixel('bin_hi')} - x - 2, 1)",
            "height",
        ),
        *("bin_lo", "bin_hi", "n"),
    )
    axis_titles = (
        ("Grade", "Submissions") if kind is ASSIGNMENT else ("Score (%)", "Attempts")
    )
    axes = _render_axes("0", "tallest", *axis_titles, ticks=bins)

    def render_marker_line(css_class: str, value: str) -> str:
        markup = _format_svg(
            f'<path class="{css_class}" d="M%.1f {TOP - 8}V{BOTTOM}"/>', _x_pixel(value)
        )
        return f"if({value} IS NULL, NULL, {markup})"

    pass_legend = _render_legend(
        2,
        "accent",
        "Pass mark %.0f, reached by %.1f%%",
        "pass_threshold",
        "pass_rate_pct",
    )
    return [
        _build_elements(bars, _MARKS, bar, f"if(bin = {bins - 1}, {axes}, NULL)"),
        _build_elements(
            markers,
            _LINES,
            render_marker_line("mean", "mean_value"),
            render_marker_line("median", "median_value"),
            render_marker_line("accent", "pass_threshold"),
            _render_legend(0, "mean", "Mean %.1f", "mean"),
            _render_legend(1, "median", "Median %.1f", "median"),
            f"if(pass_threshold IS NULL, NULL, {pass_legend})",
        ),
    ]


def _render_split_bar(
    rows: DataFrame, statistics: DataFrame, kind: Kind
) -> list[DataFrame]:
    favourable_label = next(iter(chart_data.SPLIT_EXPRESSIONS[kind]))
    mid_y = (TOP + BOTTOM) // 2
    segments = chart_data.split_shares(statistics, kind).selectExpr(
        "*",
        f"label = '{favourable_label}' AS leading",
        f"greatest(pct / 100 * {RIGHT - LEFT} - 1, 0) AS width",
    )
    bar = _format_svg(
        f'<rect class="%s" x="%.1f" y="{mid_y - 24}" width="%.1f" height="48" rx="4"><title>%s: %d</title></rect>',
        *(
            "if(leading, 'first', 'second')",
            f"if(leading, {LEFT}, {RIGHT} - width)",
            "width",
            "label",
            "n",
        ),
    )
    legend = _format_svg(
        f'<rect class="%s" x="%d" y="{mid_y - 50}" width="12" height="12" rx="2"/>'
        f'<text class="%s" x="%d" y="{mid_y - 40}">%s: %d (%.1f%%)</text>',
        *("if(leading, 'first', 'second')", f"if(leading, {LEFT}, {RIGHT - 12})"),
        *("if(leading, 'start', 'end')", f"if(leading, {LEFT + 18}, {RIGHT - 18})"),
        *("replace(label, '_', ' ')", "n", "pct"),
    )
    return [_build_elements(segments, _MARKS, bar, legend)]


def _render_scatter(
    rows: DataFrame, statistics: DataFrame, kind: Kind
) -> list[DataFrame]:
    plot_params = (
        chart_data.with_regression_line(statistics)
        .withColumn("r", correlation())
        .selectExpr(
            *ACTIVITY_KEY,
            "slope",
            "intercept",
            "r",
            *_axis_range("min_x", "max_x", "x"),
            *_axis_range("min_y", "max_y", "y"),
        )
    )
    dots = (
        lookup_join(get_time_score_pairs(rows), plot_params, ACTIVITY_KEY)
        .groupBy(
            *ACTIVITY_KEY,
            F.expr(
                f"int(rint({_x_pixel('duration_minutes')} / {_DOT_SPACING})) * {_DOT_SPACING} AS x"
            ),
            F.expr(
                f"int(rint({_y_pixel('score_pct')} / {_DOT_SPACING})) * {_DOT_SPACING} AS y"
            ),
        )
        .count()
    )
    dot = _format_svg(
        '<circle class="first" cx="%d" cy="%d" r="4"><title>attempts: %d</title></circle>',
        "x",
        "y",
        "count",
    )
    # The nested SVG viewport clips the trend line to the plot area.
    viewport_attrs = (
        f'x="{LEFT}" y="{TOP}" width="{RIGHT - LEFT}" height="{BOTTOM - TOP}"'
    )
    trend_line = _format_svg(
        f'<svg {viewport_attrs} viewBox="{LEFT} {TOP} {RIGHT - LEFT} {BOTTOM - TOP}">'
        f'<path class="accent" d="M{LEFT} %.1fL{RIGHT} %.1f"/></svg>',
        _y_pixel("intercept + slope * x_low"),
        _y_pixel("intercept + slope * x_high"),
    )
    legend = _render_legend(
        0, "accent", "Trend%s", "if(r IS NULL, '', format_string(', r = %+.2f', r))"
    )
    axes = _render_axes(
        "round(y_low, 1)", "round(y_high, 1)", "Minutes spent", "Score (%)", ticks=2
    )
    return [
        _build_elements(dots, _MARKS, dot),
        _build_elements(
            plot_params,
            _LINES,
            axes,
            f"if(slope IS NULL, NULL, {trend_line} || {legend})",
        ),
    ]


def _build_elements(rows: DataFrame, layer: int, *markup_exprs: str) -> DataFrame:
    """Concatenate the SQL expressions into one SVG fragment per row, skipping nulls."""
    return rows.selectExpr(
        *ACTIVITY_KEY,
        f"{layer} AS layer",
        rf"concat_ws('', {', '.join(markup_exprs)}, '\n') AS markup",
    )


def _format_svg(template: str, *values: str | int) -> str:
    return f"format_string('{template}', {', '.join(map(str, values))})"


def _escape_xml(column: str) -> str:
    printable = rf"regexp_replace({column}, r'[\x00-\x1F\ufffe\uffff]', ' ')"
    return f"replace(replace(replace({printable}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def _axis_range(min_col: str, max_col: str, axis: str) -> tuple[str, str]:
    """Return SQL expressions for the axis limits. As in histograms, a zero-width range is padded on both sides."""
    margin = f"if({min_col} = {max_col}, 0.5D, 0D)"
    return f"{min_col} - {margin} AS {axis}_low", f"{max_col} + {margin} AS {axis}_high"


def _x_pixel(value: str) -> str:
    return f"({LEFT} + zeroifnull(try_divide({value} - x_low, x_high - x_low)) * {RIGHT - LEFT})"


def _y_pixel(value: str) -> str:
    return f"({BOTTOM} - zeroifnull(try_divide({value} - y_low, y_high - y_low)) * {BOTTOM - TOP})"


def _render_axes(
    y_low: str, y_high: str, x_title: str, y_title: str, ticks: int
) -> str:
    """Render both axes with titles. The y-axis is labelled at its limits; the x-axis has ``ticks`` equal intervals."""
    axes = _format_svg(
        f'<path class="axis" d="M{LEFT} {TOP}V{BOTTOM}H{RIGHT}"/>'
        f'<text class="end" x="{LEFT - 8}" y="{BOTTOM}">%s</text>'
        f'<text class="end" x="{LEFT - 8}" y="{TOP + 4}">%s</text>'
        f'<text class="middle" x="{(LEFT + RIGHT) // 2}" y="{BOTTOM + 42}">%s</text>'
        f'<text class="middle" transform="translate({LEFT - 40} {(TOP + BOTTOM) // 2}) rotate(-90)">%s</text>',
        *(y_low, y_high, repr(x_title), repr(y_title)),
    )
    tick_template = f'<text class="middle" x="%d" y="{BOTTOM + 20}">%.1f</text>'
    tick_labels = (
        _format_svg(
            tick_template,
            LEFT + (RIGHT - LEFT) * step // ticks,
            f"x_low + {step} * ((x_high - x_low) / {ticks})",
        )
        for step in range(ticks + 1)
    )
    return " || ".join([axes, *tick_labels])


def _render_legend(position: int, css_class: str, label: str, *values: str) -> str:
    x, y = LEFT + position * 150, TOP - 32
    return _format_svg(
        f'<path class="{css_class}" d="M{x} {y}h20"/><text x="{x + 26}" y="{y + 4}">{label}</text>',
        *values,
    )
