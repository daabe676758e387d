import random
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from switchcast.llm.length_buckets import (
    assign_length_batches,
    compute_optimal_boundaries,
)
from tests.llm.support import make_documents_df
from tests.support import assert_same_rows, make_df


def padded_size(histogram: dict, boundaries) -> int:
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_boundaries_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    min_padded_size = min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )
    boundaries = compute_optimal_boundaries(histogram, num_buckets)
    assert (
        len(boundaries) <= num_buckets
        and padded_size(histogram, boundaries) == min_padded_size
    )


def test_assigns_every_token_once_within_token_budget(spark):
    rng = random.Random(2)
    lengths = [7] * 300 + [rng.randint(0, 150) for _ in range(600)] + [20_000]
    docs_df = make_documents_df(
        spark, [(doc_id, "word " * length) for doc_id, length in enumerate(lengths)]
    )
    options = {"buckets": 4, "max_length": 64, "token_budget": 256}
    result_df = assign_length_batches(docs_df, **options)
    chunks = result_df.toPandas()

    assert chunks.groupby("doc_id").n_tokens.sum().tolist() == [n + 1 for n in lengths]
    assert (chunks.first_token == chunks.piece * 64).all()
    histogram = chunks.n_tokens.value_counts().to_dict()
    assert chunks.padded_length.sum() == padded_size(
        histogram, compute_optimal_boundaries(histogram, 4)
    )
    batches = chunks.groupby("batch")
    assert list(batches.groups) == list(range(batches.ngroups))
    for batch_id, batch in batches:
        (bucket,), (padded_length,) = set(batch.bucket), set(batch.padded_length)
        assert (
            sorted(batch.slot) == list(range(len(batch)))
            and len(batch) * padded_length <= 256
        )
        assert (
            len(batch) == 256 // padded_length
            or batch_id == chunks[chunks.bucket == bucket].batch.max()
        )
    assert_same_rows(
        assign_length_batches(docs_df.repartition(7), **options), result_df
    )


def test_handles_nulls_duplicates_negative_lengths_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, [(1, None), (2, ""), (None, "a b"), (3, "a"), (3, "a")]
    )
    chunks = assign_length_batches(docs_df).toPandas()
    assert sorted(chunks.n_tokens) == [1, 1, 2, 2, 3]
    assert not chunks.duplicated(["batch", "slot"]).any()

    lengths_df = make_df(spark, "doc_id long, length int", [(1, None), (2, -4), (3, 5)])
    result_df = assign_length_batches(lengths_df, F.col("length"))
    assert_same_rows(result_df.select("doc_id", "n_tokens"), [(1, 0), (2, 0), (3, 5)])
    assert assign_length_batches(make_documents_df(spark, [])).isEmpty()
