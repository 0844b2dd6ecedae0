"""Fixtures for the training-data operator tests."""

import pytest


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small test partitions are not merged into one."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
