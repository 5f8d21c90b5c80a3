"""Shared pytest fixtures: a session-scoped SparkSession and small test datasets."""

from contextlib import chdir, contextmanager

import pytest

from tests.support import write_tables
from tests.ward import make_hospital_tables, make_ward_tables
from wardcast.plans.study import Study
from wardcast.session import build_session
from wardcast.sources.stages import StageStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time to expose time zone dependencies.

    The session starts in an empty directory so that, as on a cluster, its workers cannot import the package.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides one Spark config value."""

    @contextmanager
    def override_conf(name, value):
        original_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, original_value)

    return override_conf


@pytest.fixture
def no_broadcast(configured):
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    with configured("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return StageStore(spark, str(tmp_path / "stages"))


@pytest.fixture(scope="session")
def ward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("ward"), **make_ward_tables())


@pytest.fixture(scope="session")
def ward(spark, ward_folder):
    return Study.at(spark, ward_folder)


@pytest.fixture(scope="session")
def hospital_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hospital"), **make_hospital_tables())
