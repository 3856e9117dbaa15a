"""Column expressions for parsing and formatting CSV text.

Spark's CSV source maps fields by position and reads only from files. Activity files can have their
columns in any order and may arrive as table rows, so they are parsed with expressions instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# All quantifiers are possessive, so matching takes linear time and long cells cannot overflow the stack.
_QUOTED = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED}"?+)?+[^,]*+'
# A quote opens a quoted section only at the start of a cell. A bare carriage return is not a line terminator.
_RECORD = rf'(?:\A\ufeff)?+((?:[^"\r\n]++|(?:(?<![^,\n])|(?<=\A\ufeff))"{_QUOTED}"?+|"|\r(?!\n))++)'


def split_records(column: Column | str) -> Column:
    """Split CSV content into non-blank records, header first. Quoted line breaks do not end a record."""
    return F.regexp_extract_all(column, F.lit(_RECORD))


def split_cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted cell values."""

    def unquote(cell: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(cell, rf'(?s)"({_QUOTED})"?(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            cell.startswith('"'),
            F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
        ).otherwise(cell)

    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})")
    )
    return F.when(record.contains('"'), F.transform(quoted_cells, unquote)).otherwise(
        F.split(record, ",")
    )


def format_csv_line(column_types: Mapping[str, str]) -> Column:
    """Format columns of the given SQL types as a newline-terminated CSV line. Nulls become empty cells."""
    cell_exprs = ", ".join(
        f"ifnull({_format_cell(f'`{name}`', sql_type)}, '')"
        for name, sql_type in column_types.items()
    )
    return F.expr(rf"concat_ws(',', {cell_exprs}) || '\n'")


def _format_cell(column: str, sql_type: str) -> str:
    if sql_type == "string":
        quoted = f"""'"' || replace({column}, '"', '""') || '"'"""
        return rf"""if({column} RLIKE r'\A(?!\s)[^",\r\n]*+(?<!\s)\z', {column}, {quoted})"""
    return (
        f"initcap(string({column}))" if sql_type == "boolean" else f"string({column})"
    )
