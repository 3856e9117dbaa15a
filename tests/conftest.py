import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from coursemetrics.config import SALT_ENV_VAR, TIME_ZONE_ENV_VAR
from coursemetrics.session import build_session
from tests import awkward
from tests.building import write_tables
from tests.comparing import SITE, assert_query_equals_its_sql


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use an unusual session time zone to check that no result depends on it.
    # Retry failed tasks, as a cluster would.
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(SALT_ENV_VAR, SITE.salt)
        monkeypatch.setenv(TIME_ZONE_ENV_VAR, SITE.time_zone)
        yield session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def sql_comparisons(request):
    """Run the selected ``test_queries`` cases concurrently with the other tests and yield their futures.

    Spark jobs on tables this small spend most of their time waiting, so running them serially would leave cores idle.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path.name == "test_queries.py"
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["name"], case["data"]): pool.submit(
            assert_query_equals_its_sql,
            *map(request.getfixturevalue, ["spark", case["data"]]),
            case["name"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
