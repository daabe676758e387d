"""Train a GRU language model on a corpus and use it to score whole documents.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The most
frequent words get their own network symbols and are grouped into classes by frequency. Every other
word is assigned to a class by its last letter and weighted within that class by its smoothed count.
The vocabulary is therefore never truncated, and the model's probabilities are comparable with those
of the unigram model it is initialised from.

Training is data-parallel. In each round, every partition runs truncated backpropagation over its
subset of that round's documents, and Spark averages the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.llm.batches import batch_by_size, slice_batches
from switchcast.llm.gru import END_TOKEN_ID, GruNetwork
from switchcast.llm.selection import text_or_empty
from switchcast.llm.skew import salted_join
from switchcast.llm.vocabulary import SMOOTHING, Vocabulary, count_words, split_words
from switchcast.sources.scratch import materialize

# Approximate number of tokens that a task trains on or scores at a time.
_CHUNK_TOKENS = 2_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each document is used in one of the ``turns`` training rounds.

    A corpus with fewer than ``min_tokens`` tokens is trained on for multiple epochs, up to one per
    round.
    """

    hidden: int = 16
    window: int = 16
    turns: int = 4
    rate: float = 0.02
    min_tokens: int = 4_000_000
    seed: int = 0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language model.

    ``counts`` holds the ``word`` and ``count`` of every training token and stays distributed.
    """

    counts: DataFrame
    vocabulary: Vocabulary
    network: GruNetwork
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count words and train on each row's full ``text``. Null text counts as a single end token."""
    texts_df = docs.select(text_or_empty().alias("text"))
    counts_df = materialize(count_words(texts_df))
    vocabulary = Vocabulary(counts_df)
    network = GruNetwork(
        vocabulary.class_of, vocabulary.class_starts, config.hidden, config.window
    )
    weights = network.initial_weights(
        vocabulary.class_mass, vocabulary.symbol_counts + SMOOTHING, config.seed
    )
    epochs = math.ceil(config.min_tokens / max(vocabulary.tokens, 1))
    for round_idx in range(config.turns):
        in_round = (
            F.pmod(
                F.hash("doc_id", "text").cast("long") + round_idx, F.lit(config.turns)
            )
            < epochs
        )
        round_df = docs.filter(in_round).select(text_or_empty().alias("text"))
        learning_rate = config.rate * (1 - round_idx / config.turns) ** 2
        weights = _train_averaged_round(
            round_df, vocabulary, network, weights, learning_rate
        )
    return LanguageModel(counts_df, vocabulary, network, weights)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document's full ``text``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (the smoothed unigram model) and ``score`` (the recurrent model). Words missing
    from the broadcast vocabulary get their exact counts from a join. The join is salted against
    skew, since a word that is long or was rare in training may appear in every scored document.

    Null or empty text counts as a single end token. Unseen words get only the smoothing count. Rows
    with null or duplicate ids are scored independently, other columns are ignored, and empty input
    produces empty output.
    """
    vocabulary = model.vocabulary
    network = model.network
    weights = model.weights

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        words = split_words(batch["text"])
        ranks, symbols = vocabulary.look_up(words)
        doc_offsets = np.r_[0, np.flatnonzero(symbols == END_TOKEN_ID) + 1]
        rare_indices = np.flatnonzero(ranks < 0)

        def sum_per_doc(values: np.ndarray, dtype: type) -> np.ndarray:
            return np.add.reduceat(values, doc_offsets[:-1], dtype=dtype)

        log_mass = vocabulary.open_log_mass[symbols]
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(doc_offsets),
            "n_known": sum_per_doc(vocabulary.is_known[ranks], np.int64),
            "log_counts": sum_per_doc(vocabulary.log_counts[ranks], np.float64),
            "log_shares": sum_per_doc(
                vocabulary.log_counts[ranks] * vocabulary.is_open[symbols] - log_mass,
                np.float64,
            ),
            "rare_words": pa.ListArray.from_arrays(
                rare_indices.searchsorted(doc_offsets), words.take(rare_indices)
            ),
        }
        return pa.record_batch(columns), symbols

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = map(encode_batch, slice_batches(batches, "text"))
        for chunk in batch_by_size(
            encoded_batches, lambda encoded: len(encoded[1]), _CHUNK_TOKENS
        ):
            stats_batches, symbols = zip(*chunk)
            scores = network.log_likelihoods(weights, np.concatenate(symbols))
            yield pa.concat_batches(stats_batches).append_column(
                "log_network", pa.array(scores)
            )

    scored_df = docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        score_partition,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, "
        "log_counts double, log_shares double, rare_words array<string>, log_network double",
    )
    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    word_count = F.coalesce("count", F.lit(0))
    rare_words_df = scored_df.select("row", F.explode("rare_words").alias("word"))
    rare_stats_df = (
        salted_join(
            rare_words_df, model.counts.filter(~vocabulary.holds()), ["word"], "left"
        )
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.ln(word_count + SMOOTHING)).alias("log_rare"),
        )
    )

    def total_log10_prob(frequent_term: Column) -> Column:
        return (frequent_term + F.coalesce("log_rare", F.lit(0.0))) / math.log(10)

    log_total = math.log(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))
    return (
        scored_df.drop("rare_words")
        .join(rare_stats_df, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            total_log10_prob(F.col("log_counts") - F.col("n_tokens") * log_total).alias(
                "base_score"
            ),
            total_log10_prob(F.col("log_network") + F.col("log_shares")).alias("score"),
        )
    )


def _train_averaged_round(
    texts_df: DataFrame,
    vocabulary: Vocabulary,
    network: GruNetwork,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train each partition from ``weights`` and average the results, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            vocabulary.symbols(split_words(batch["text"]))
            for batch in slice_batches(batches, "text")
        )
        local_weights, token_count = weights, 0
        for chunk in batch_by_size(encoded_batches, len, _CHUNK_TOKENS):
            local_weights = network.train(
                local_weights, np.concatenate(chunk), learning_rate
            )
            token_count += sum(map(len, chunk))
        if token_count:
            yield pa.record_batch({"tokens": [token_count], "weights": [local_weights]})

    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    averaged_weights = (
        texts_df.mapInArrow(train_partition, "tokens long, weights array<float>")
        .select("tokens", F.posexplode("weights").alias("index", "weight"))
        .groupBy("index")
        .agg(weighted_mean.alias("mean"))
        .toArrow()
    )
    if not averaged_weights.num_rows:
        return weights
    return averaged_weights.sort_by("index")["mean"].to_numpy().astype(np.float32)
