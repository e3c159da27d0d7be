from __future__ import annotations

import random

import pytest
from pyspark.sql import SparkSession

from tieout.llm.tables import BROADCAST_BYTES_SETTING
from tieout.operators.sizing import ROWS_PER_TASK_SETTING


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """A session that simulates a large corpus, with thresholds low enough to trigger shuffle joins and hot keys."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "100")
    session.conf.set(ROWS_PER_TASK_SETTING, "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)
