"""Results must not change when shuffle output is lost mid-job, as happens on executor failure."""

import pytest

import corpus_pipeline
from switchcast.llm import queries
from tests.lost_shuffles import assert_recovers_from_shuffle_loss


@pytest.mark.parametrize(
    ("query", "every"),
    [
        (queries.main_text, 1),
        (queries.language_model_scores, 1),
        (queries.archived_pages, 1),
        (queries.shuffled_shards, 1),
        (queries.nearest_vectors, 1),
        (corpus_pipeline.run, 3),
    ],
)
def test_query_recovers_from_shuffle_loss(spark, data_root, query, every):
    assert_recovers_from_shuffle_loss(spark, query, str(data_root / "sf0.001"), every)
