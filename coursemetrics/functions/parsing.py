"""Parse manually edited text into typed values. Invalid input yields null rather than an error.

Values are validated with a regex before casting, since Spark's cast also accepts ``NaN``, ``Infinity``
and ``1d``. As in ``json_fields``, the parsers take and return SQL expression strings.
"""

from __future__ import annotations

_NUMBER = r"^ *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
# Fast path: nearly all cells match one of these patterns and need no further validation.
_PLAIN_NUMBER = r"^[0-9]{1,18}+(?:\.[0-9]*+)?+\z"
_PLAIN_INTEGER = r"^-?+[0-9]{1,18}+(?:\.0*+)?+\z"


def as_number(text: str, negatives: bool = True) -> str:
    """Parse a finite number as a double, allowing an optional sign, decimal point and exponent."""
    double_expr = f"try_cast({text} AS double)"
    lower_bound_check = "> double('-Infinity')" if negatives else ">= 0"
    return f"""
        CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER}' THEN {double_expr}
             WHEN {text} RLIKE r'{_NUMBER}' AND {double_expr} {lower_bound_check} AND {double_expr} < double('Infinity') THEN {double_expr}
        END"""


def as_whole_number(text: str) -> str:
    """Parse a whole number within the bigint range. ``7.0`` is accepted as 7."""
    decimal_expr = f"try_cast({text} AS decimal(38, 19))"
    return f"""
        CASE WHEN {text} RLIKE r'{_PLAIN_INTEGER}' THEN bigint(substring_index({text}, '.', 1))
             WHEN {text} RLIKE r'{_NUMBER}' AND {decimal_expr} % 1 = 0 AND try_cast({text} AS double) % 1 = 0
             THEN try_cast({decimal_expr} AS bigint)
        END"""


def as_flag(text: str) -> str:
    """Parse ``true``/``false`` (case-insensitive) or ``1``/``0`` as a boolean."""
    return f"""
        CASE WHEN lower(trim({text})) IN ('true', '1') THEN true
             WHEN lower(trim({text})) IN ('false', '0') THEN false
        END"""


def parse_as_type(text: str, sql_type: str) -> str:
    """Parse text as ``sql_type``, which must be one of the four types used by activity rows."""
    parsers = {
        "string": str,
        "bigint": as_whole_number,
        "double": as_number,
        "boolean": as_flag,
    }
    return parsers[sql_type](text)


def parse_id_list(text: str) -> str:
    """Parse a comma-separated list of ids, preserving order and dropping tokens that are not all digits."""
    return rf"""
        array_compact(transform(
            regexp_extract_all({text}, r'(?:^|,)\s*+([0-9]++)\s*+(?=,|\z)'), token -> try_cast(token AS bigint)))"""
