"""Tests that reports match hand-calculated results, independent of any reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coursemetrics.cli import QUERIES
from tests.building import write_tables
from tests.comparing import assert_rows
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per query, running them concurrently because Spark jobs on tiny inputs are mostly idle."""
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda name: QUERIES[name](spark, input_dirs[name]).toArrow(), name
            )
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_worked_example(results, name):
    assert_rows(results[name].result(), EXAMPLES[name][1])
