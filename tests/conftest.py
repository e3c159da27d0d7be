from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.portfolios import (
    RandomPortfolioGenerator,
    build_edge_case_tables,
    build_empty_tables,
    write_tables,
)
from tieout.operators.sizing import BUCKET_BYTES_SETTING, ROWS_PER_TASK_SETTING
from tieout.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        "tieout tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """A session that simulates scale on small inputs: hot keys, no auto-broadcast and no partition coalescing."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "12")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def bucketing_spark(spark: SparkSession) -> SparkSession:
    """A session in which a table of a few hundred rows is stored in several buckets."""
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "2000")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("edge"), build_edge_case_tables())


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"),
        RandomPortfolioGenerator(seed=1).tables(),
        files=3,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), build_empty_tables())
