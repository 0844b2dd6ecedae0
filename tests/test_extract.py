"""Test the extract stage and both layouts of the raw layer it writes."""

import logging

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tests.rows import DAY, day, make_df, raw, response, collect_sorted_tuples


def test_raw_read_fails_on_missing_path_but_allows_missing_day(spark, raw_layer):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        raw_layer.read()
    raw_layer.replace_days(make_df(spark, [raw(), raw(on=day(1))]))
    assert raw_layer.read([day(5)]).isEmpty()
    assert len(raw_layer.read([DAY, day(5)]).inputFiles()) == 1
