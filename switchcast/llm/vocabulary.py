"""Corpus word counts and the size-bounded vocabulary that is broadcast to every task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.llm.batches import slice_batches, unpack_arrays

# Additive smoothing: the pseudocount added to every word, including the unknown-word token.
SMOOTHING = 0.5
# Limits on the number of broadcast words and the bytes per word (text without spaces is a single
# word). Words beyond either limit are treated as rare and looked up with a join.
BROADCAST_WORDS = 1 << 18
BROADCAST_WORD_BYTES = 64
NETWORK_WORDS, FREQUENCY_CLASSES = 1024, 16
# Words outside the network's vocabulary are encoded by last byte and a hash of the first two bytes.
ENDING_CLASSES, BEGINNINGS = 16, 64
# The end token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""
_COUNT_BUFFER_BYTES = 16 << 20


def split_words(texts: pa.Array) -> pa.Array:
    """Tokenize ``texts`` into one flat array. A space appended to each text yields its end token."""
    lowered = pc.ascii_lower(texts.cast(pa.string()))
    padded = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(lowered, "", " "))
    return pc.ascii_split_whitespace(padded).flatten()


def count_words(texts: DataFrame) -> DataFrame:
    """Return the exact ``count`` of every ``word``, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _COUNT_BUFFER_BYTES):
            batch_counts = pc.value_counts(split_words(batch["text"]))
            yield pa.record_batch(batch_counts.flatten(), names=["word", "count"])

    partial_counts = texts.mapInArrow(count_partition, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


class Vocabulary:
    """Frequent words in rank order (end token first), plus the class assignment for all words.

    Arrays indexed by rank end with a sentinel entry, which rare words select with their rank of -1.
    """

    def __init__(self, counts: DataFrame) -> None:
        # Safe to collect: there are fewer than sqrt(2 * tokens) distinct counts.
        count_histogram = (
            counts.groupBy(F.col("count").alias("times")).count().collect()
        )
        self.tokens = sum(count * num_words for count, num_words in count_histogram)
        self.distinct, self.least_count = 0, self.tokens + 1
        for count, num_words in sorted(count_histogram, reverse=True):
            self.distinct += num_words
            if self.distinct <= BROADCAST_WORDS:
                self.least_count = count

        is_end = F.col("word") == _END_TOKEN
        frequent = counts.filter(self.holds()).withColumn("is_end", is_end).toArrow()
        frequent = frequent.sort_by(
            [(key, "descending") for key in ("is_end", "count", "word")]
        )
        regular_words = frequent["word"][1:].cast(pa.string())
        self.words = pa.concat_arrays([pa.array([_END_TOKEN]), *regular_words.chunks])
        frequency = (
            frequent["count"].to_numpy() if self.tokens else np.zeros(1, np.int64)
        )
        self.is_known = np.append(frequency > 0, False)
        self.log_counts = np.append(np.log(frequency + SMOOTHING), 0.0)
        self.symbol_counts = frequency[:NETWORK_WORDS]
        self._classify(counts.filter(~is_end))

    def holds(self) -> Column:
        """Return a predicate that selects the frequent words from the word counts."""
        is_short = F.octet_length("word") <= BROADCAST_WORD_BYTES
        return (F.col("word") == _END_TOKEN) | (
            is_short & (F.col("count") >= self.least_count)
        )

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's rank (-1 for rare words) and symbol id."""
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        return ranks, self._symbols(words, ranks)

    def symbols(self, words: pa.Array) -> np.ndarray:
        ranks = pc.index_in(words, self.words[: len(self.symbol_counts)]).fill_null(-1)
        return self._symbols(words, ranks.to_numpy())

    def _symbols(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        vocab_size = len(self.symbol_counts)
        prefix_hash, last_byte = _shapes(words)
        oov_symbols = (
            vocab_size + self._ending_class[last_byte] * BEGINNINGS + prefix_hash
        )
        return np.where((ranks >= 0) & (ranks < vocab_size), ranks, oov_symbols).astype(
            np.int16
        )

    def _classify(self, counts: DataFrame) -> None:
        """Bin the network's words by the square root of their count, and all others by last byte."""
        vocab_size = len(self.symbol_counts)
        smoothed_counts = self.symbol_counts + SMOOTHING
        sqrt_counts = np.sqrt(smoothed_counts)
        bins = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            / sqrt_counts.sum()
            * FREQUENCY_CLASSES
        ).astype(int)
        _, starts, vocab_class = np.unique(bins, return_index=True, return_inverse=True)

        last_byte = F.substring(F.col("word").cast("binary"), -1, 1)
        suffix_mass = np.zeros(256)
        totals = counts.groupBy(last_byte).agg(F.sum(F.col("count") + SMOOTHING))
        for suffix, total in totals.collect():
            suffix_mass[suffix[0]] = total
        suffix_mass -= np.bincount(
            _shapes(self.words[1:vocab_size])[1], smoothed_counts[1:], 256
        )
        suffix_ranks = np.argsort(np.argsort(-suffix_mass, kind="stable"))
        self._ending_class = np.minimum(suffix_ranks, ENDING_CLASSES - 1).astype(
            np.int16
        )
        oov_mass = np.bincount(self._ending_class, suffix_mass) + SMOOTHING

        oov_class = len(starts) + np.repeat(np.arange(ENDING_CLASSES), BEGINNINGS)
        self.class_of = np.r_[vocab_class, oov_class].astype(np.uint8)
        self.class_starts = np.append(starts, vocab_size)
        self.class_mass = np.r_[np.bincount(vocab_class, smoothed_counts), oov_mass]
        self.is_open = np.arange(len(self.class_of)) >= vocab_size
        self.open_log_mass = np.log(self.class_mass)[self.class_of] * self.is_open


def _shapes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's two-byte prefix hash and last byte. Both are arbitrary for the end token."""
    data, offsets = unpack_arrays(pa.chunked_array([words]), np.uint8)
    data = np.append(data, np.uint8(0))
    first, last = offsets[:-1], offsets[1:] - 1
    return (data[first] * 7 + data[np.minimum(first + 1, last)]) % BEGINNINGS, data[
        last
    ]
