import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from switchcast.llm import shingles, verification
from switchcast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from switchcast.llm.shingles import TfIdfWeighting
from switchcast.llm.weighted_sampling import WeightedSampler
from tests.llm.support import make_documents_df, generate_text, words
from tests.support import assert_same_rows


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = rng.choice(["x", "y"])
    return edited


def brute_force_clusters(texts: list[str], smoothing: float) -> list[tuple]:
    """Return each text's id and cluster id, using all-pairs weighted Jaccard similarity."""

    def count_shingles(text: str) -> Counter:
        tokens = text.lower().split()
        return Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )

    shingle_counts = {text: count_shingles(text) for text in texts}
    doc_freq = {
        s: n / len(shingle_counts)
        for s, n in Counter(s for b in shingle_counts.values() for s in b).items()
    }
    idf = {
        s: 1 + math.log((1 + smoothing) / (freq + smoothing))
        for s, freq in doc_freq.items()
    }
    vectors = [
        Counter({s: n * idf[s] for s, n in shingle_counts[text].items()})
        for text in texts
    ]
    cluster_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(vectors), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and (a & b).total() >= 0.8 * (a | b).total()
        ):
            low, high = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return list(enumerate(cluster_ids))


def families() -> list[str]:
    """Generate repeatedly edited copies, so many pairs are near the threshold and clusters chain."""
    rng, texts = random.Random(5), []
    for seed, size in enumerate([70, 20, 6, 3, 2, 1, 1]):
        variants = [words(90, seed)]
        while len(variants) < size:
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 2), rng)
            )
        texts += [" ".join(variant) for variant in variants]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force_with_small_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(verification, "TILE_BYTES", 12_000)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 3000)
    texts = families()
    expected = brute_force_clusters(texts, TfIdfWeighting().smoothing)
    assert 10 < len({label for _, label in expected}) < 60
    result_df = find_near_duplicates(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(result_df.select("doc_id", "class_id"), expected)


def test_shared_boilerplate_does_not_merge_clusters(spark, nothing_is_small):
    boilerplate = generate_text(200, 99)
    texts = [f"{boilerplate} {generate_text(20, seed)}" for seed in range(30)]
    texts.append(texts[0] + " more")
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        weighting=TfIdfWeighting(smoothing=0),
    )
    expected = [(n, n % 30) for n in range(31)]
    assert expected == brute_force_clusters(texts, 0)
    assert_same_rows(result_df.select("doc_id", "class_id"), expected)


def test_deduplicates_edge_case_rows(spark):
    long_text = generate_text(60_000, 1)
    unique_rows = [
        (1, None),
        (2, "one two"),
        (3, "one three"),
        (4, long_text),
        (None, generate_text(30, 2)),
    ]
    unique_rows.append((5, long_text[:100_000] + generate_text(40_000, 3)))
    duplicate_rows = [
        (6, ""),
        (7, " \n"),
        (8, "ONE\ttwo"),
        (9, "Now " + long_text),
        (None, "one three"),
    ]
    docs_df = make_documents_df(
        spark, [*unique_rows, *duplicate_rows, unique_rows[1], unique_rows[4]]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), unique_rows)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [1, 40, 3000])
def test_sample_collision_rate_matches_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(0, 2**64, size + 1, np.uint64)
    a = rng.uniform(0.5, 6, size + 1).astype(np.float32)
    b = a * rng.uniform(0.5, 1.5, size + 1).astype(np.float32)
    b[-1] = b.sum() / 4
    sampler = WeightedSampler(bands=500, rows=4)
    collision_rate = np.mean(sampler.sample(elements, a) == sampler.sample(elements, b))
    assert collision_rate == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.035
    )
