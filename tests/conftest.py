from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tellerlake.session import local_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with a large UTC offset, so jobs that depend on the session time zone fail their tests."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session
