import os

import pytest

from citelake.session import build_session
from tests.odd_corpus import write_empty_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xlog:disable",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("citelake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir() -> str:
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return (
        folder
        if os.path.isdir(folder)
        else pytest.skip("no copy of the tables with nulls and repeats")
    )


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_corpus(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_corpus(folder)
    return str(folder)


@pytest.fixture(
    scope="module", params=["data_dir", "dirty_dir", "odd_dir", "empty_dir"]
)
def corpus(request) -> str:
    """Each folder of tables in turn: realistic, with nulls and repeats, awkward by design, and empty."""
    return request.getfixturevalue(request.param)
