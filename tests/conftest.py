from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from leadsmith.runtime import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session("leadsmith-tests", "local[*]", **spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def finished_queries() -> dict:
    return {}


@pytest.fixture
def result_on(request, spark, query, finished_queries):
    """Provide a function that returns the result of a test's ``query`` on a data directory as an Arrow table.

    Query planning dominates the runtime on small tables, so all selected cases of a test function
    or class run concurrently when the first result is requested.
    """
    test_group = request.cls or request.function

    def get_result(data_dir: str):
        if test_group not in finished_queries:
            cases = [
                item
                for item in request.session.items
                if (item.cls or item.function) is test_group
            ]
            queries = dict.fromkeys(case.callspec.params["query"] for case in cases)
            with ThreadPoolExecutor(6) as pool:
                finished_queries[test_group] = {
                    q: pool.submit(lambda q=q: q(spark, data_dir).toArrow())
                    for q in queries
                }
        return finished_queries[test_group][query].result()

    return get_result


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {}, parts=1)


@pytest.fixture(scope="session")
def learnable() -> dict[str, list[dict]]:
    """Generate synthetic tables with a low corruption rate and a strong predictive signal."""
    return made_up.tables(600, rate=0.02, copies=10)


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory, learnable) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("learnable"), learnable)
