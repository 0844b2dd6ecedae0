"""Test that different load strategies produce the same current values for the same feed dates."""

import pytest

from nearpass.operators.calendar import collect_distinct_days
from nearpass.operators.cleaning import clean, add_version_columns
from nearpass.plans.compaction import compact
from nearpass.plans.current_table import CurrentTable
from nearpass.queries import dataset, sql
from nearpass.schemas import BUSINESS_COLUMNS
from nearpass.sources.keyed import LAYOUTS
from tests.compare import assert_matches_sql
from tests.rows import NOON

NUM_BATCHES = 3


def split_feed_dates(df):
    """Split the sorted distinct feed dates into ``NUM_BATCHES`` consecutive batches."""
    feed_dates = sorted(collect_distinct_days(df, "feed_date"))
    return [
        feed_dates[
            len(feed_dates)
            * i
            // NUM_BATCHES : len(feed_dates)
            * (i + 1)
            // NUM_BATCHES
        ]
        for i in range(NUM_BATCHES)
    ]


def assert_matches_single_load(approaches_df, data_dir):
    single_load_sql = f"SELECT {sql.BUSINESS_LIST} FROM {sql.clean_raw_rows()}"
    assert (
        assert_matches_sql(
            approaches_df.select(*BUSINESS_COLUMNS), single_load_sql, data_dir
        )
        > 0
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_incremental_merges_match_single_load(spark, awkward_tables, tmp_path, layout):
    raw_layer = dataset.open_raw_layer(spark, awkward_tables)
    table = CurrentTable(spark, str(tmp_path), layout)
    for batch_dates in split_feed_dates(raw_layer.read()):
        table.merge(add_version_columns(clean(raw_layer.read(batch_dates)), NOON))
    assert_matches_single_load(table.read(), awkward_tables)
