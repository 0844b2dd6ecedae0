"""Tests that operators that shuffle return the same result when shuffle output is lost mid-job."""

import pytest

from nearpass.llm import queries
from tests.llm.corpus import to_sorted_tuples
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    "query",
    [
        queries.token_digests,
        queries.source_mix,
        queries.repeated_substrings,
        queries.shard_assignment,
    ],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, small_tables, query):
    expected = query(spark, small_tables).collect()
    with losing_shuffle_output(spark) as affected_stages:
        assert to_sorted_tuples(
            query(spark, small_tables).collect()
        ) == to_sorted_tuples(expected)
    if not affected_stages:
        pytest.skip("every stage ended too quickly to be disturbed")
