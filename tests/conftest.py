import os

import pytest
from pyspark.sql import SparkSession

from giftledger.plans.run import JobRun
from giftledger.session import get_session
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "America/Vancouver",
    }
    session = get_session(
        SparkSession.builder.master("local[*]").config(map=spark_conf)
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder)
    return str(folder)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def run(spark, folder):
    return JobRun(spark, f"{folder}/log")
