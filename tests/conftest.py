import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from kerbside.session import configure


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = configure(SparkSession.builder.appName("kerbside-tests"), cpus=4).config(
        "spark.sql.shuffle.partitions", "8"
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kerbside-tests-"))
    yield session
