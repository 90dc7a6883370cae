import os
import tempfile

import pytest

from crowdlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crowdlens-test-")
    session = build_session(
        "crowdlens-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(scratch, "shared"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
