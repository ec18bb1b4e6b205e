import logging
import os
from pathlib import Path

import pytest

from airside.session import local_session
from tests.awkward import make_edge_case_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with AQE coalescing off and a DST time zone, to expose partitioning and time zone assumptions."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        4,
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(tmp_path_factory):
    """Return a factory that writes a dataset from lists of row tuples; omitted tables are empty."""
    return lambda **tables: write_dataset(tmp_path_factory.mktemp("dataset"), **tables)


@pytest.fixture
def reports(caplog):
    """Return a function that lists the metrics logged so far for a subject."""
    caplog.set_level(logging.INFO, logger="airside")
    return lambda subject: [
        record.figures
        for record in caplog.records
        if getattr(record, "subject", "") == subject
    ]
