import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import write_edge_case_tables
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import StreamOptions


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, which do not benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "2",
        # Results must not depend on the session time zone, so use one with a half-hour offset and a March DST change.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillhouse tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(request.getfixturevalue("data_root") / "sf0.01")


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def options(tmp_path) -> StreamOptions:
    return StreamOptions(str(tmp_path / "checkpoint"), drain=True, state_partitions=2)


@pytest.fixture
def crash_after(monkeypatch):
    """Return a helper that runs a stream and fails it right after a write, before Spark commits the micro-batch."""

    def run_until_crash(start_query, target, method_name: str) -> None:
        original_write = getattr(target, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(target, method_name, write_then_fail)
            start_query().awaitTermination()

    return run_until_crash
