from __future__ import annotations

import os
from pathlib import Path

import pytest

from jobtriage import build_session
from tests.books import Book, make_random_book


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn256m",
        "spark.sql.shuffle.partitions": "4",
        # AQE would otherwise coalesce small inputs into one partition and hide cross-partition bugs.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        # A half-hour offset and daylight saving expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to the sample dataset of about 5,000 generated jobs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory) -> str:
    """Write a small dataset with frequent nulls, duplicates and conflicting values wherever allowed."""
    return make_random_book(seed=7).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def landed_tables(tmp_path_factory) -> str:
    """Write the `messy_tables` data as three files per table folder, for the streaming jobs."""
    builder = make_random_book(seed=7)
    folder = tmp_path_factory.mktemp("landed")
    for file_index in range(3):
        builder.land(folder, slice(file_index, None, 3))
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return Book().write(tmp_path_factory.mktemp("empty"))
