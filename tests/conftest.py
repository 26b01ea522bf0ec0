import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="run the plans on this folder under TEST_DATA_DIR, or on 'built' or 'empty' tables; can be repeated",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("tables") or ["built", "sf0.001"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with a half-hour offset and DST to expose code that assumes UTC.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request, spark, tmp_path_factory):
    if request.param not in ("built", "empty"):
        return Tables(spark, Path(os.environ["TEST_DATA_DIR"]) / request.param)
    data_dir = tmp_path_factory.mktemp(request.param)
    write_edge_case_tables(data_dir, empty=request.param == "empty")
    return Tables(spark, data_dir)
