import os
from pathlib import Path

import pytest

from gridmetrics.session import build_session, session_settings
from tests.support.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support.frames")

# Disable broadcasts to force salted joins, and use a time zone with a half-hour offset and DST.
ADVERSARIAL_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Tests run many tiny jobs, for which the C1 JIT compiler and Parallel GC are faster.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("gridmetrics-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder with the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark):
    """Yield the sample data directory with default settings, then the edge-case one with adversarial settings."""
    with session_settings(
        spark, ADVERSARIAL_SETTINGS if request.param == "awkward" else {}
    ):
        yield request.getfixturevalue(f"{request.param}_dir")
