"""Conform a DataFrame to a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def conform_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``types``, cast to their SQL types. Missing columns are filled with nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({name if name in existing_cols else 'NULL'} AS {sql_type}) AS {name}"
            for name, sql_type in types.items()
        )
    )
