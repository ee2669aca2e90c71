import os
import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

import pytest
from pyspark.sql import SparkSession

from strata.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "strata-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
              "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return str(data_root / "odd")
