import os

import pytest

from shelfmine.session import build_session
from tests.odd_library import write_edge_case_library


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shelfmine tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Reduce planning and codegen overhead, which dominates the runtime of hundreds of tiny queries.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample libraries sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    """Path to the smallest sample dataset."""
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir(data_dir):
    """Path to a sample dataset large enough for sketches to return approximate results."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a handwritten edge-case dataset with nulls, duplicates, ties and hot keys."""
    return write_edge_case_library(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def themed_dir(tmp_path_factory):
    """Path to the edge-case dataset extended with 12 books on six seeded themes."""
    return write_edge_case_library(tmp_path_factory.mktemp("themed"), themed_books=12)
