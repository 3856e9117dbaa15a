"""Tests that every query with an exact result matches its reference SQL."""

import pytest

from coursemetrics.queries import sql


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(sql_comparisons, name, data):
    sql_comparisons[name, data].result()
