import os

import pytest

from marketbars.session import build_session
from marketbars.sources.outputs import Outputs
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        # The inputs are so small that the optimizing JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder)
    return str(folder)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"))
