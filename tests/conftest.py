import os
from pathlib import Path

import pytest

from kilocast.session import build_session
from tests.made_up import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to use as supplied tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Use a time zone with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        # Disable the optimising JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied(request) -> str:
    """Return the path to the supplied tables under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def made_up(spark, tmp_path_factory) -> str:
    """Write small synthetic tables covering edge cases and return their path."""
    return write_tables(tmp_path_factory.mktemp("made_up"))


@pytest.fixture(scope="session", params=["made_up", "supplied"])
def source(request) -> str:
    return request.getfixturevalue(request.param)
