"""Typed parsers for the fields of a JSON response. Values that do not match the type are read as null."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from typing import Any, NamedTuple

_DIGITS = re.compile("0*([0-9]{1,19})")


class FieldType(NamedTuple):
    """Equivalent SQL and Python converters for a JSON field.

    ``sql`` maps a VARIANT SQL expression to a typed SQL expression, for use inside SQL lambdas.
    ``of`` applies the same conversion to a value decoded by Python's JSON parser.
    """

    sql: Callable[[str], str]
    of: Callable[[Any], Any]


def _integer_sql(field: str) -> str:
    # Casting via a string is several times faster than casting the VARIANT directly.
    return rf"""
        CASE schema_of_variant({field})
            WHEN 'BIGINT' THEN bigint(to_json({field}))
            WHEN 'STRING' THEN try_cast(regexp_substr(string({field}), r'^[0-9]+\z') AS bigint)
        END"""


def _parse_integer(value: Any) -> int | None:
    if isinstance(value, str) and (digits_match := _DIGITS.fullmatch(value)):
        value = int(digits_match[1])
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _number_sql(field: str) -> str:
    value = f"try_cast({field} AS double)"
    return f"""
        CASE WHEN schema_of_variant({field}) NOT IN ('STRING', 'BOOLEAN')
              AND abs({value}) < double('Infinity') THEN {value}
        END"""


# A JSON integer or a string of digits, within the bigint range.
integer = FieldType(_integer_sql, _parse_integer)

# A finite JSON number.
number = FieldType(
    _number_sql,
    lambda value: (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    ),
)

# A JSON string. Unpaired surrogates are replaced with a question mark.
text = FieldType(
    lambda field: f"CASE schema_of_variant({field}) WHEN 'STRING' THEN string({field}) END",
    lambda value: (
        value.encode(errors="replace").decode() if isinstance(value, str) else None
    ),
)

flag = FieldType(
    lambda field: f"CASE schema_of_variant({field}) WHEN 'BOOLEAN' THEN try_cast({field} AS boolean) END",
    lambda value: value if isinstance(value, bool) else None,
)

# The ``id`` of a nested object.
nested_id = FieldType(
    lambda field: _integer_sql(f"try_variant_get({field}, '$.id')"),
    lambda value: _parse_integer(value.get("id")) if isinstance(value, dict) else None,
)
