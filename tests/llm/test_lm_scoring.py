import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from switchcast.llm import queries, vocabulary
from switchcast.llm.gru import END_TOKEN_ID, GruNetwork
from switchcast.llm.lm_scoring import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tests.llm.support import make_documents_df, generate_text, words
from tests.support import assert_same_rows

COUNT_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
# Five tokens in two classes that each have their own softmax, plus one class without a softmax.
NETWORK = GruNetwork(
    np.array([0, 0, 1, 1, 1, 2], np.uint8), np.array([0, 2, 5]), hidden=3, window=4
)


def reference_unigram_scores(
    train_rows: list, rows: list, unseen_words: int = 1
) -> list[tuple]:
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + unseen_words)
    scored = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        scored.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, score)
        )
    return scored


@pytest.fixture
def weights() -> np.ndarray:
    size = len(NETWORK.initial_weights(np.ones(3), np.ones(5), seed=0))
    return np.random.default_rng(0).normal(0, 0.7, size)


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    token_ids = rng.integers(0, 6, (7, 4))
    state = rng.normal(size=(3, 4))

    def loss(perturbed_weights: np.ndarray) -> float:
        return NETWORK.gradient(
            perturbed_weights, token_ids[:-1], token_ids[1:], state
        )[0]

    numerical_gradient = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    gradient = NETWORK.gradient(weights, token_ids[:-1], token_ids[1:], state)[1]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-7)


def test_next_token_probabilities_sum_to_one(weights):
    prev_token = np.array([[3]])
    state = np.full((3, 1), 0.4)
    losses = [
        NETWORK.gradient(weights, prev_token, np.array([[token]]), state)[0]
        for token in range(6)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_score_is_independent_of_window_size_and_batching(weights):
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(1, 6, size), END_TOKEN_ID)
        for size in (0, 1500, 3, 40, 0, 700, 900)
    ]
    single_window_scores = [
        -len(sequence)
        * NETWORK.gradient(weights, np.roll(sequence, 1), sequence, np.zeros((3, 1)))[0]
        for sequence in (sequence[:, None] for sequence in sequences)
    ]
    batched_scores = replace(NETWORK, window=1).log_likelihoods(
        weights, np.concatenate(sequences)
    )
    np.testing.assert_allclose(batched_scores, single_window_scores)


def test_counts_are_exact_when_vocabulary_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "BROADCAST_WORDS", 3)
    train_rows = [
        (1, "a A a b b\tb É é c"),
        (2, None),
        (3, " a\x0bx y \x1c"),
        (4, generate_text(400, 1)),
    ]
    rows = [
        *train_rows,
        train_rows[0],
        (None, "unseen a"),
        (5, ""),
        (6, " \n"),
        (7, generate_text(9000, 1)),
    ]
    untrained_model = train_language_model(
        make_documents_df(spark, train_rows), TrainingConfig(turns=0)
    )
    scores_df = score_documents(make_documents_df(spark, rows), untrained_model)
    expected = reference_unigram_scores(train_rows, rows)
    assert_same_rows(scores_df.select(COUNT_COLUMNS), expected)
    # Before training, the factored model is a unigram model with one unseen word per suffix class.
    expected = reference_unigram_scores(train_rows, rows, vocabulary.ENDING_CLASSES)
    assert_same_rows(
        scores_df.select(*COUNT_COLUMNS[:-1], "score"), expected, tolerance=1e-5
    )


def test_long_words_are_counted_but_never_broadcast(spark, nothing_is_small):
    long_words = ["".join(words(2000, seed)) for seed in range(4)]
    train_rows = [(n, f"a b {long_words[0]} {long_words[n % 3]}") for n in range(30)]
    rows = [*train_rows, *((n, f"{long_words[3]} unseen a") for n in range(30, 60))]
    untrained_model = train_language_model(
        make_documents_df(spark, train_rows), TrainingConfig(turns=0)
    )
    assert sorted(untrained_model.vocabulary.words.to_pylist()) == ["", "a", "b"]
    scores_df = score_documents(make_documents_df(spark, rows), untrained_model)
    assert_same_rows(
        scores_df.select(COUNT_COLUMNS), reference_unigram_scores(train_rows, rows)
    )
    expected = reference_unigram_scores(train_rows, rows, vocabulary.ENDING_CLASSES)
    assert_same_rows(
        scores_df.select(*COUNT_COLUMNS[:-1], "score"), expected, tolerance=1e-5
    )


def test_model_learns_word_order(spark):
    rng = random.Random(3)
    cycle = list(dict.fromkeys(words(40, 3)))
    texts = [(cycle * 3)[rng.randrange(40) :][:60] for _ in range(300)]
    model = train_language_model(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    eval_rows = [(0, " ".join(cycle)), (1, " ".join(rng.sample(cycle, len(cycle))))]
    ordered, shuffled = sorted(
        score_documents(make_documents_df(spark, eval_rows), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(make_documents_df(spark, []), TrainingConfig(turns=1))
    (row,) = score_documents(
        make_documents_df(spark, [(1, "two words")]), model
    ).collect()
    assert row[:5] == pytest.approx((1, 3, 0, 0, 0)) and -20 < row.score < 0
    assert score_documents(make_documents_df(spark, []), model).isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.001"
    table = pq.read_table(data_dir / "documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    train_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 5 != 1]
    scores = queries.language_model_scores(spark, str(data_dir)).toPandas()
    assert_same_rows(
        scores[COUNT_COLUMNS].itertuples(index=False),
        reference_unigram_scores(train_rows, rows),
    )
    held_out = scores[scores.held_out]
    assert len(held_out) == len(rows) - len(train_rows)
    assert (held_out.score - held_out.base_score).sum() > 0.1 * held_out.n_tokens.sum()
