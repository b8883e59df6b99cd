"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from heliovane.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import SESSION_ZONE, get_physical_plan, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny stages, so the JVM's optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": SESSION_ZONE,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def one_province():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def four_provinces():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_rows():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans, dataframe_cls = [], type(spark.range(1))
    original_write = dataframe_cls.write.fget

    def capture_plan_on_write(df):
        plans.append(get_physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan_on_write))
    return plans
