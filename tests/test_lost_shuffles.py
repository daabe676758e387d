"""Tests that results are unchanged when shuffle output is lost mid-job, as on executor loss."""

import pytest

from switchcast.queries import refresh, summaries, traffic
from tests.lost_shuffles import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    "query",
    [
        refresh.keyed_upsert,
        summaries.append_with_rejects,
        summaries.late_rows_merge,
        traffic.balanced_chunks,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, data_root, query):
    assert_recovers_from_shuffle_loss(spark, query, str(data_root / "sf0.001"))
