from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from wedgework import settings
from wedgework.session import session_builder

# Thresholds low enough to force the large-scale query plans on a graph of a few dozen vertices.
CLUSTER_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.HOT_KEY_ROWS: 8,
    settings.TASK_ROWS: 150,
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("wedgework-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def create_isolated_session(
    spark: SparkSession, options: dict[str, object]
) -> SparkSession:
    """Create a separate session with the given options so they do not leak into other tests."""
    session = spark.newSession()
    for name, value in options.items():
        session.conf.set(name, str(value))
    return session


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    """Return a session with auto-broadcast disabled and low hot-key and task-size thresholds."""
    return create_isolated_session(spark, CLUSTER_PLAN_CONF)


@pytest.fixture(params=["spark", "cluster"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the small-scale and large-scale query plans."""
    return request.getfixturevalue(request.param)
