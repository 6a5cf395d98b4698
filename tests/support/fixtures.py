"""Shared fixtures for tests that need a Spark session or a dataset."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from carepace import Warehouse, build_session
from carepace.operators import ranking, skew
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.master": "local[8]",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.log.level": "ERROR",
    }
    return SparkSession.getActiveSession() or build_session(4, settings)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories for the sample, edge-case and empty datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    sample_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(sample_dir / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings: dict[str, str] = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(monkeypatch, configure) -> None:
    """Force small test inputs through the code paths intended for large datasets."""
    monkeypatch.setattr(ranking, "HEAP_LIMIT", 0)
    monkeypatch.setattr(ranking, "BLOCK_BITS", 2)
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
