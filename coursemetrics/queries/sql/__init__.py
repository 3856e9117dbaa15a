"""Independent DuckDB SQL reference implementations that provide expected query results for the tests.

``<query>.sql`` defines one query over the input tables. It may select from any other file here or in
``shared/`` by declaring the dependency in a ``-- uses: a, b`` line, and may use the ``@macro(...)`` forms below.
"""

from __future__ import annotations

import re
from importlib import resources

from coursemetrics.config import Site

_FOLDER = resources.files(__name__)

_MACROS = {
    # Parse a string as a finite number, an integer or a grade.
    "number": r"""CASE WHEN regexp_full_match($x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST($x AS DOUBLE)) THEN TRY_CAST($x AS DOUBLE) END""",
    "whole": "CASE WHEN @number($x) = floor(TRY_CAST($x AS DOUBLE)) THEN TRY_CAST($x AS BIGINT) END",
    "graded": "CASE WHEN @number($x) >= 0 THEN TRY_CAST($x AS DOUBLE) END",
    # Cast a JSON value to an integer (ID or timestamp), a double or a string.
    "int": r"""CASE WHEN json_type($x) IN ('BIGINT', 'UBIGINT') OR regexp_full_match(@text($x), '\d+')
        THEN TRY_CAST(($x) ->> '$' AS BIGINT) END""",
    "double": "CASE WHEN json_type($x) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(($x) ->> '$' AS DOUBLE) END",
    "text": "CASE WHEN json_type($x) = 'VARCHAR' THEN ($x) ->> '$' END",
    # Pseudonymise a user ID; format a Unix timestamp as local time.
    "code": "'u_' || left(sha256('$salt' || ($x)), $digits)",
    "local": """CASE WHEN $x <> 0 AND $x < 253402300800
        THEN strftime(timezone('$zone', to_timestamp($x)), '%Y-%m-%d %H:%M:%S') END""",
    # Round from the exact binary value; compute a mean that is independent of summation order.
    "round1": "printf('%.1f', $x)::DOUBLE",
    "round2": "printf('%.2f', $x)::DOUBLE",
    "round3": "printf('%.3f', $x)::DOUBLE",
    "mean": "sum(($x)::DECIMAL(38, 7))::VARCHAR::DOUBLE / nullif(count($x), 0)",
    # Conditional aggregates: matching rows as a count and as a percentage of rows where the condition is non-null.
    "count": "count(*) FILTER (WHERE $x)",
    "share": "100::DOUBLE * @count($x) / nullif(count($x), 0)",
}
_MACRO_CALL_PATTERN = re.compile(r"@(\w+)\(")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def build_statement(name: str, site: Site) -> str:
    """Build a self-contained SELECT statement for the query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    expanded_sql = _expand_macros(f"WITH {cte_definitions}\nSELECT * FROM {name}")
    settings = {
        "zone": site.time_zone,
        "digits": str(site.code_digits),
        "salt": site.salt.replace("'", "''"),
    }
    return re.sub(
        r"\$(zone|digits|salt)", lambda match: settings[match[1]], expanded_sql
    )


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    file = _FOLDER / f"{name}.sql"
    sql = (file if file.is_file() else _FOLDER / "shared" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            _collect_dependencies(dependency, ctes)
    ctes.setdefault(name, sql)


def _expand_macros(sql: str) -> str:
    while macro_call := _MACRO_CALL_PATTERN.search(sql):
        end, depth = macro_call.end(), 1
        while depth:
            depth += {"(": 1, ")": -1}.get(sql[end], 0)
            end += 1
        body = _MACROS[macro_call[1]].replace("$x", sql[macro_call.end() : end - 1])
        sql = f"{sql[: macro_call.start()]}({body}){sql[end:]}"
    return sql
