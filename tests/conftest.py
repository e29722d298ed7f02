import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("restock-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "6g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        # Tests own their checkpoint folder; a cluster names a shared one instead.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="restock-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Folders of test tables by name: the small copy with odd rows and the smallest scale."""
    root = data_root()
    return {"odd": os.path.join(root, "odd"), "sf0.001": os.path.join(root, "sf0.001"),
            "sf0.01": os.path.join(root, "sf0.01")}
