"""Tests for date utilities, scratch storage and object store settings."""

from datetime import date, datetime, timedelta, timezone
from types import SimpleNamespace

import pytest

from nearpass.days import DayRange, epoch_seconds, month_of
from nearpass.scratch import materialize, get_shared_root
from nearpass.session import object_store_settings


def test_day_range_is_inclusive_and_empty_when_reversed():
    first, last = date(2025, 12, 31), date(2026, 1, 1)
    assert [month_of(day) for day in DayRange(first, last)] == [202512, 202601]
    assert list(DayRange(last, first)) == [] and last not in DayRange(last, first)


def test_naive_datetime_is_treated_as_utc():
    timestamp = datetime(1970, 1, 2, 0, 0, 0, 999_999)
    assert epoch_seconds(timestamp) == 86_400
    assert (
        epoch_seconds(timestamp.replace(tzinfo=timezone(timedelta(hours=1)))) == 82_800
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_object_store_settings_are_read_from_environment():
    # The endpoint and credentials are dummy values.
    env_vars = {
        "ENDPOINT": "http://store.example:9000",
        "ACCESS_KEY": "made-up",
        "SECRET_KEY": "made-up too",
    }
    assert object_store_settings(
        {f"NEARPASS_S3_{name}": value for name, value in env_vars.items()}
    ) == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
        "spark.hadoop.fs.s3a.access.key": "made-up",
        "spark.hadoop.fs.s3a.secret.key": "made-up too",
    }
    assert object_store_settings({}) == {}
