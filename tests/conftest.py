"""Shared Spark session and dataset fixtures."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.session import defaults
from sectorpulse.sinks.trend_table import CatalogTrendTable
from tests.builders import LARGE_DATA_CONF, write_dataset
from tests.messy_feed import corrupt_stored_lines, generate_messy_tables

# The tests run many tiny jobs, for which the JVM's optimizing compiler costs more than it saves.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={scratch_dir} {_FAST_JIT_OPTIONS}",
        )
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        # Feed timestamps are UTC. A zone with daylight saving time exposes code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def training_data() -> str:
    """Return the path of a dataset large enough to train the models."""
    return _dataset_path("sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    tables = generate_messy_tables(seed=7)
    stored_tables = {
        f"stored_{kind}s": corrupt_stored_lines(tables[f"{kind}_lines"])
        for kind in ("event", "mention")
    }
    return write_dataset(tmp_path_factory.mktemp("messy"), **tables, **stored_tables)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_data", "messy_data"])
def data(request) -> str:
    """Parametrize a test over a realistic dataset and a deliberately corrupted one."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(warehouse) -> CatalogTrendTable:
    return warehouse.trend_table(f"test_{uuid.uuid4().hex}")


@pytest.fixture
def settings(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that applies Spark session config until the test ends."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(defaults(spark, conf))


@pytest.fixture
def as_if_large(settings) -> None:
    settings(LARGE_DATA_CONF)


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
