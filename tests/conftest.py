from __future__ import annotations

import os
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import session_settings, watching_checkpoints
from txrisk import session

# Low thresholds force slicing and hot-key salting on the small test tables. The time zone has a half-hour UTC offset.
STRESS_TEST_CONF = {
    session.SLICE_ROWS_CONF: 100,
    session.HOT_KEY_ROWS_CONF: 30,
    session.PARTITION_ROWS_CONF: 2000,
    "spark.sql.session.timeZone": "Asia/Kolkata",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = session.build_session("local[*]", config)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def plan_steps() -> set[str]:
    """Operator names in the physical plans of all ``results``, including intermediate plans."""
    return set()


@pytest.fixture(scope="session")
def results(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    tmp_path_factory: pytest.TempPathFactory,
    plan_steps: set[str],
) -> dict[str, Future]:
    """Query result futures by test node id. Queries on small data are mostly idle, so they run concurrently."""
    dataset_dirs = {
        "sample": data_dir,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }

    def run_query(marker: pytest.Mark) -> tuple[DataFrame, str]:
        query, dataset = marker.args
        return (
            session.materialize(query(spark, dataset_dirs[dataset], **marker.kwargs)),
            dataset_dirs[dataset],
        )

    def record_plan_operators(df: DataFrame, _: DataFrame) -> None:
        plan_steps.update(
            re.findall(
                r"(?m)^[\s:+*()\d-]*(\w+)",
                df._jdf.queryExecution().executedPlan().toString(),
            )
        )

    markers = {
        item.nodeid: item.get_closest_marker("runs") for item in request.session.items
    }
    with session_settings(spark, STRESS_TEST_CONF), watching_checkpoints(
        spark, record_plan_operators
    ), ThreadPoolExecutor(5) as pool:
        return {
            node_id: pool.submit(run_query, marker)
            for node_id, marker in markers.items()
            if marker
        }


@pytest.fixture
def result(request: pytest.FixtureRequest, results: dict[str, Future]) -> DataFrame:
    return results[request.node.nodeid].result()[0]


@pytest.fixture
def queried_dir(request: pytest.FixtureRequest, results: dict[str, Future]) -> str:
    return results[request.node.nodeid].result()[1]


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the code paths for large, skewed data."""
    low_thresholds = {
        session.SLICE_ROWS_CONF: 3,
        session.HOT_KEY_ROWS_CONF: 4,
        session.PARTITION_ROWS_CONF: 10,
        session.BROADCAST_BYTES_CONF: 0,
    }
    with session_settings(spark, low_thresholds):
        yield
