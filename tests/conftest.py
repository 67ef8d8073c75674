"""Shared fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from playtally.models.features import build_modelling_table
from playtally.session import build_session
from playtally.sources.inputs import scan_events
from tests import awkward
from tests.support import LARGE_DATA_CONF, add_file, data_dir, settings


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.ui.explainMode": "formatted",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and partition coalescing to plan small tables like large ones."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each edge-case table in ``tests.awkward`` as two files and return the directory."""
    input_dir = tmp_path_factory.mktemp("awkward")
    for name, records in awkward.tables().items():
        add_file(input_dir, name, records[::2])
        add_file(input_dir, name, records[1::2])
    return str(input_dir)


@pytest.fixture(scope="session")
def players(spark: SparkSession) -> DataFrame:
    """Build the modelling table for about 1,000 generated players, one of them extremely active."""
    return build_modelling_table(scan_events(spark, data_dir("sf0.01")))
