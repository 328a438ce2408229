"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from picmill.runtime import build_session
from tests.support.odd_dataset import write_empty_dataset, write_edge_case_dataset

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Tests run thousands of tiny jobs, so optimize for startup time over peak throughput.
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.default.parallelism": "3",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use non-default values to verify that results do not depend on these two settings.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    session = build_session("picmill-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return dataset directories by name: two prebuilt, one with edge cases and one empty."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.01"),
        "medium": str(data_dir / "sf0.1"),
        "odd": write_edge_case_dataset(tmp_path_factory.mktemp("odd")),
        "empty": write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session", params=["small", "odd", "empty"])
def folder(request, datasets):
    """Parametrize a test over the dataset directories that every query must handle correctly."""
    return datasets[request.param]
