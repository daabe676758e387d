"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

Texts are hash-partitioned into blocks of a few megabytes. Each block sends the local document
frequency of each distinct shingle to the bucket that owns the shingle's hash range. The bucket sums
these partial counts and returns the totals in request order. A shingle that occurs in every text
therefore costs only one entry per block, and nothing is broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from switchcast.llm.batches import pack_arrays, unpack_arrays

BLOCK_BYTES = 4 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TfIdfWeighting:
    """Weights each shingle of ``words`` words by its count times ``1 + ln((1 + s) / (df / n + s))``.

    ``s`` is the ``smoothing``, which is added to every shingle's relative document frequency.
    Without it, near-duplicates would look less similar as their cluster grows, because their shared
    shingles lose weight relative to their edits. Text that is common across the corpus is still
    heavily down-weighted.
    """

    words: int = 5
    smoothing: float = 0.05

    def shingles(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's sorted shingle hashes and their counts. A short text yields one shingle."""
        words = text.lower().split() or [""]
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.words, len(words))
        shingles = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingles = (
                shingles ^ word_hashes[offset : offset + len(shingles)]
            ) * _ODD_MULTIPLIER
            shingles ^= shingles >> np.uint64(32)
        return np.unique(shingles, return_counts=True)

    def idf(self, doc_freq: np.ndarray, n_texts: int) -> np.ndarray:
        return 1 + np.log((1 + self.smoothing) / (doc_freq / n_texts + self.smoothing))


def compute_weighted_shingles(
    texts: DataFrame,
    n_texts: int,
    n_bytes: int,
    weighting: TfIdfWeighting,
    min_shared_ratio: float,
) -> DataFrame:
    """Compute TF-IDF shingle vectors for ``texts``, which must be distinct and have a ``digest``.

    Shingles unique to one text can never match, so only their summed weight is stored, as
    ``own_weight``. Shared shingles are packed into ``shingles`` and ``weights``. A text is dropped
    if they make up less than ``min_shared_ratio`` of its ``total_weight``, since that fraction is an
    upper bound on its similarity to any other text.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_bytes / BLOCK_BYTES), parallelism)

    def extract_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, counts = zip(
            *(weighting.shingles(text.as_py()) for text in block["text"])
        )
        offsets = np.cumsum([0, *map(len, shingles)])
        return np.concatenate(shingles), np.concatenate(counts), offsets

    def count_local_freqs(block: pa.Table) -> pa.Table:
        shingles, local_doc_freq = np.unique(
            extract_shingles(block)[0], return_counts=True
        )
        bucket_ids = (shingles >> np.uint64(32)) * np.uint64(n_partitions) >> np.uint64(
            32
        )
        offsets = np.r_[0, np.flatnonzero(np.diff(bucket_ids)) + 1, len(bucket_ids)]
        return pa.table(
            {
                "bucket": bucket_ids[offsets[:-1]].astype(np.int64),
                "asker": pa.repeat(block["block"][0], len(offsets) - 1),
                "shingles": pack_arrays(shingles, offsets),
                "holders": pack_arrays(local_doc_freq.astype(np.uint32), offsets),
            }
        )

    def aggregate_freqs(requests: pa.Table) -> pa.Table:
        shingles, offsets = unpack_arrays(requests["shingles"], np.uint64)
        inverse = np.unique(shingles, return_inverse=True)[1]
        doc_freq = np.bincount(
            inverse, unpack_arrays(requests["holders"], np.uint32)[0]
        )[inverse]
        packed = pack_arrays(doc_freq.astype(np.min_scalar_type(n_texts)), offsets)
        return requests.select(["bucket", "asker"]).append_column("frequencies", packed)

    def compute_weights(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, counts, offsets = extract_shingles(block)
        global_freqs, _ = unpack_arrays(
            responses.sort_by("bucket")["frequencies"], np.min_scalar_type(n_texts)
        )
        doc_freq = global_freqs[np.unique(shingles, return_inverse=True)[1]]
        weights = (counts * weighting.idf(doc_freq, n_texts)).astype(np.float32)
        total_weight = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
        unique_weight = np.add.reduceat(
            weights * (doc_freq == 1), offsets[:-1], dtype=np.float64
        )
        shared_indices = np.flatnonzero(doc_freq > 1)
        shared_offsets = np.searchsorted(shared_indices, offsets)
        vectors = pa.table(
            {
                "digest": block["digest"],
                "own_weight": unique_weight,
                "total_weight": total_weight,
                "shingles": pack_arrays(shingles[shared_indices], shared_offsets),
                "weights": pack_arrays(weights[shared_indices], shared_offsets),
            }
        )
        return vectors.filter(
            total_weight - unique_weight >= min_shared_ratio * total_weight
        )

    blocks = texts.select(
        F.pmod(F.xxhash64("digest"), F.lit(n_partitions)).alias("block"),
        "digest",
        "text",
    ).groupBy("block")
    requests = blocks.applyInArrow(
        count_local_freqs, "bucket long, asker long, shingles binary, holders binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        aggregate_freqs, "bucket long, asker long, frequencies binary"
    )
    return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        compute_weights,
        "digest binary, own_weight double, total_weight double, shingles binary, weights binary",
    )


def read_vectors(vectors: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Unpack the shingles and weights of each row produced by :func:`compute_weighted_shingles`."""
    shingles, offsets = unpack_arrays(vectors["shingles"], np.uint64)
    weights, _ = unpack_arrays(vectors["weights"], np.float32)
    return [
        (shingles[start:end], weights[start:end]) for start, end in pairwise(offsets)
    ]
