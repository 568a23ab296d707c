"""Shared fixtures for the Spark session and source directories."""

import os
import time
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import make_arrow_table, write_source
from tillwatch.operators.skew import MIN_HOT_ROWS_SETTING
from tillwatch.session import get_or_create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Tests run many plans on small data, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Tests run many tiny sorts, each of which would otherwise zero a memory page of 16 MiB or more.
        "spark.buffer.pageSize": "1m",
        # Use a time zone with DST to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_keys_are_hot(configure):
    configure(MIN_HOT_ROWS_SETTING, 20)


@pytest.fixture
def cluster_like(configure):
    """Disable broadcast joins and partition coalescing so that rows are partitioned as they would be at scale."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    configure(MIN_HOT_ROWS_SETTING, 200)


@pytest.fixture
def arrive(tmp_path):
    """Return a function that appends a file to a source table, with a later modification time on each call."""
    timestamps = count(int(time.time()))

    def append_file(name: str, rows: list[dict], without: tuple[str, ...] = ()) -> None:
        mtime = next(timestamps)
        file = tmp_path / f"{name}.parquet" / f"{mtime}.parquet"
        file.parent.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(name, rows).drop_columns(without), file)
        os.utime(file, (mtime, mtime))

    return append_file
