import os
from pathlib import Path

import pytest

from viewledger.session import create_local_session
from viewledger.warehouse import Warehouse

pytest.register_assert_rewrite("tests.frames")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "2",
        # The suite runs thousands of jobs that are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return create_local_session(4, "4g", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the exported tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
