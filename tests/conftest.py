import os
from uuid import uuid4

import pytest

from paysieve import build_session
from paysieve.operators import skew
from tests import odd_data
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # A zone with a quarter-hour offset exposes any result that depends on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_values = {}

    def override(settings):
        for name, value in settings.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(monkeypatch, session_settings):
    """Force the large-data code paths: split hot keys, and disable auto-broadcast joins and partition coalescing."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 3)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def database_url(spark, tmp_path):
    """Return the JDBC URL of an embedded in-memory Derby database, which needs no server or port."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    """Parametrize a test over all datasets. The edge-case ("odd") dataset also forces the large-data code paths."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
