"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.frames import WORD_PATTERN, text_or_empty, with_struct_fields

REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on are as with be this at by from have has not or an
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans par pas au sur avec ou il
    de la que el en y a los del se las por un para con no una su al es lo como
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Requires ``measure``, or its ratio to the measure ``per``, to be between ``least`` and ``most`` inclusive.

    Texts with fewer than ``from_words`` words are too short to evaluate and always pass.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def broken(self, measures: Column) -> Column:
        """Return whether the rule fails. Decimal cross-multiplication is exact at thresholds and safe on empty text."""
        value = measures[self.measure]
        denominator = measures[self.per] if self.per else F.lit(1)
        out_of_bounds = F.lit(False)
        if self.least is not None:
            out_of_bounds |= value < denominator * F.lit(Decimal(str(self.least)))
        if self.most is not None:
            out_of_bounds |= value > denominator * F.lit(Decimal(str(self.most)))
        return out_of_bounds & (measures["n_words"] >= self.from_words)


# Language-independent rules that any usable text passes.
BASE_RULES = (
    QualityRule("too_short", "n_words", least=20),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", most=0.3),
)

RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", least=2, most=12),
    QualityRule("symbols", "n_symbols", "n_words", most=0.2),
    QualityRule("shouting", "n_capitals", "word_chars", most=0.5),
    QualityRule("few_stop_words", "n_stop_words", "n_words", least=0.02, from_words=50),
    QualityRule("stutter", "n_doubled_words", "n_words", most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("repeated_line_text", "dup_line_chars", "n_characters", most=0.3),
    QualityRule("bullet_list", "n_bullet_lines", "n_lines", most=0.9, from_words=50),
    QualityRule("teasers", "n_ellipsis_lines", "n_lines", most=0.3, from_words=50),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``text_measures`` columns, ``failed_rules`` (rule names) and ``kept`` (true if no rule failed).

    All measures are 0 for a null or empty text, so it can only fail rules on absolute counts. A value equal
    to a threshold passes, and existing columns with the same names are overwritten. Each row is evaluated
    independently on its full text, with no shuffle and no Python on the executors.
    """

    def evaluate_rules(measures: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.broken(measures), rule.name) for rule in rules)
        ).cast("array<string>")
        return _bind_once(
            F.filter(rule_names, lambda name: name.isNotNull()),
            lambda failed: measures.withField("failed_rules", failed).withField(
                "kept", F.size(failed) == 0
            ),
        )

    return with_struct_fields(
        docs, _bind_once(text_measures(text_or_empty(), stop_words), evaluate_rules)
    )


def text_measures(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Build a struct of the counts available to rules. Words are split on ASCII whitespace; blank lines are ignored.

    ``n_dup_lines`` counts duplicates of an earlier line, ``n_doubled_words`` counts words equal to the previous
    word, and ``n_repeat_words`` counts words in any eight-word window that occurs more than once in the text.
    """
    case_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def compute_measures(words: Column, lines: Column) -> Column:
        distinct_lines = F.array_distinct(lines)
        counts = {
            "n_characters": F.length(text),
            "n_words": F.size(words),
            "word_chars": _count_characters(words),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(case_variants))
            ),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_repeat_words": _bind_once(
                F.transform(words, lambda word: F.xxhash64(word)),
                _count_repeated_window_words,
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(distinct_lines),
            "dup_line_chars": _count_characters(lines)
            - _count_characters(distinct_lines),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.ltrim(line).substr(1, 1).isin("-", "*", "•")
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: _strip_whitespace(line) != ""
    )
    return _bind_once(
        all_words,
        lambda words: _bind_once(
            non_blank_lines, lambda lines: compute_measures(words, lines)
        ),
    )


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by repeated windows in O(n log n), sorting window hashes so duplicates are adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    def count_repeated_words(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            _bind_once(
                _bind_once(F.sort_array(windows), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    window_starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    window_hashes = F.transform(
        window_starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, _bind_once(window_hashes, count_repeated_words)
    ).otherwise(0)


def _count_characters(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts))


def _strip_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _ends_with_ellipsis(line: Column) -> Column:
    return _strip_whitespace(line).endswith("...") | _strip_whitespace(line).endswith(
        "…"
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
