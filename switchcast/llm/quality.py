"""Document quality scoring with hierarchical empirical Bayes, combining text and site signals.

A logistic classifier gives each text a likelihood ratio. The prior odds come from the other
documents under the same path, shrunk toward the rest of the host, which is shrunk toward the whole
corpus. The shrinkage strength of each level is also estimated from the corpus: weak when sites
differ, and close to full pooling when they are similar.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.llm.selection import filter_kept_rows, text_or_empty
from switchcast.llm.skew import look_up
from switchcast.sources.scratch import materialize

MAX_EXAMPLES = 50_000
FEATURES = (
    "upper_case",
    "digits",
    "markup_symbols",
    "exclamations",
    "line_breaks",
    "symbol_words",
    "echoed_words",
    "repeated_words",
    "redundancy",
)
# The characters counted by the first five features.
_COUNTED_CHAR_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    "#$%&*+<=>@[\\]^_`{|}~",
    "!?",
    "\n",
)
# Pseudo-counts added to the feature denominators, so a few characters in a very short text are
# only weak evidence.
_PRIOR_WORDS, _PRIOR_BYTES = 8, 50
# Rates are clipped this far from 0 and 1, so the site prior alone never determines the outcome.
_PROBABILITY_EPSILON = 1e-3
_FULL_POOLING_STRENGTH = 1e15


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression model of text quality. ``prior`` is the log odds of its training labels."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    intercept: float = 0.0
    prior: float = 0.0

    def log_odds(self, features: Column) -> Column:
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        return sum(terms, F.lit(self.intercept))


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and top-level directory, the two levels of the site hierarchy."""
    path = F.try_parse_url(url, F.lit("PATH"))
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    l2_penalty: float = 0.01,
) -> QualityClassifier:
    """Fit the classifier on the ``docs`` that have a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled by id hash, and their features, not their texts,
    are collected to the driver. Other label values are ignored, and a document with conflicting
    labels counts as positive. Returns a neutral classifier unless both classes are present.
    """
    sampled_labels = materialize(
        labels.filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    train_set = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("features", _text_features_column(F.col("text")))
        .groupBy("doc_id", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    y = train_set["good"].to_numpy().astype(float)
    if len(np.unique(y)) < 2:
        return QualityClassifier()
    features = (
        train_set["features"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
    )
    intercept, *weights = _fit_logistic_regression(features, y, l2_penalty).tolist()
    return QualityClassifier(
        tuple(weights), intercept, float(np.log(y.mean() / (1 - y.mean())))
    )


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every row of ``docs`` using its full ``text``, its ``host`` and its ``path``.

    Returns ``doc_id``, ``text_probability`` (classifier only), ``host_rate`` and ``path_rate``
    (posterior rates of good documents, leaving out this path and this document respectively),
    ``probability`` (combined posterior), ``kept`` (whether it meets ``threshold``) and ``row_hash``.

    A null or blank text has probability 0, is not kept, and is excluded from site statistics. A
    null host or path forms its own group. Null ids and duplicate rows are scored normally. Other
    columns are ignored, and empty input produces empty output.
    """
    text = text_or_empty()
    text_scores = materialize(
        docs.select(
            "doc_id",
            F.xxhash64(F.array(host.cast("string"))).alias("host"),
            F.xxhash64(F.array(path.cast("string"))).alias("path"),
            _row_hash(host, path).alias("row_hash"),
            F.when(
                text.rlike(r"(?U)\S"), classifier.log_odds(_text_features_column(text))
            ).alias("log_odds"),
        ).withColumn("text_probability", _sigmoid(F.col("log_odds")))
    )
    text_prob = F.col("text_probability")
    path_stats = materialize(
        text_scores.groupBy("host", "path").agg(
            F.count(text_prob).cast("double").alias("n"),
            F.coalesce(F.sum(text_prob), F.lit(0.0)).alias("good"),
            F.sum(text_prob * text_prob).alias("squares"),
        )
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("n").alias("host_n"),
        F.sum("good").alias("host_good"),
        F.sum("squares").alias("squares"),
        F.count_if(F.col("n") > 0).alias("paths"),
        F.sum(F.try_divide(F.col("good") ** 2, "n")).alias("path_squares"),
        F.sum(F.col("n") ** 2).alias("path_sizes"),
    )
    global_rate, host_strength, path_strength = _estimate_priors(host_stats)

    other_path_counts = (
        F.col("host_good") - F.col("good"),
        F.col("host_n") - F.col("n"),
    )
    host_rate = _smoothed_rate(*other_path_counts, global_rate, host_strength).alias(
        "host_rate"
    )
    site_stats = look_up(
        path_stats, host_stats.select("host", "host_n", "host_good"), ["host"]
    )
    site_stats = site_stats.select("host", "path", "n", "good", host_rate)
    other_doc_counts = F.col("good") - F.zeroifnull(text_prob), F.col(
        "n"
    ) - text_prob.isNotNull().cast("int")
    path_rate = _smoothed_rate(*other_doc_counts, F.col("host_rate"), path_strength)
    posterior = _sigmoid(
        F.col("log_odds") - classifier.prior + F.log(path_rate / (1 - path_rate))
    )
    return look_up(text_scores, site_stats, ["host", "path"]).select(
        "doc_id",
        F.coalesce(text_prob, F.lit(0.0)).alias("text_probability"),
        "host_rate",
        path_rate.alias("path_rate"),
        F.coalesce(posterior, F.lit(0.0)).alias("probability"),
        F.coalesce(posterior >= threshold, F.lit(False)).alias("kept"),
        "row_hash",
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, unchanged."""
    decisions = score_quality(docs, classifier, host, path, threshold)
    return filter_kept_rows(docs, decisions, _row_hash(host, path))


def extract_text_features(
    text: str, compressor: zstandard.ZstdCompressor
) -> list[float]:
    """Compute the :data:`FEATURES` of a text: ratios that are low for prose in any language."""
    data, words = text.encode(), text.split()
    byte_counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    unique_words = set(words)
    symbol_words = unique_words.intersection(string.punctuation)
    n_bytes = len(data) + _PRIOR_BYTES
    n_words = len(words) + _PRIOR_WORDS
    return [
        *(
            np.sqrt(byte_counts[list(group.encode())].sum() / n_bytes)
            for group in _COUNTED_CHAR_GROUPS
        ),
        sum(map(words.count, symbol_words)) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(words) - len(unique_words)) / n_words,
        max(len(data) - len(compressor.compress(data)), 0) / n_bytes,
    ]


def _text_features_column(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=1)
        for texts in batches:
            vectors = [
                extract_text_features(value.as_py(), compressor) for value in texts
            ]
            yield pa.array(vectors, pa.list_(pa.float64()))

    return features(text)


def _fit_logistic_regression(
    features: np.ndarray, y: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit the intercept and weights using Newton's method with step halving."""
    design = np.column_stack([np.ones(len(y)), features])
    penalty = l2_penalty * np.r_[1e-3, np.ones(features.shape[1])]

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return np.sum(np.logaddexp(0, logits) - y * logits) + penalty @ weights**2 / 2

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (y - probs) - penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    return weights


def _estimate_priors(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global rate and the host and path prior strengths, in pseudo-documents.

    Uses method-of-moments estimates from an unbalanced nested ANOVA. A level's prior strength is
    the within-path variance divided by the variance between that level's groups.
    """
    totals = (
        host_stats.filter(F.col("host_n") > 0)
        .agg(
            F.count(F.lit(1)).alias("hosts"),
            F.sum("paths").alias("paths"),
            F.sum("host_n").alias("n"),
            F.sum("host_good").alias("good"),
            F.sum("squares").alias("squares"),
            F.sum("path_squares").alias("path_squares"),
            F.sum(F.col("host_good") ** 2 / F.col("host_n")).alias("host_squares"),
            F.sum("path_sizes").alias("path_sizes"),
            F.sum(F.col("path_sizes") / F.col("host_n")).alias("path_sizes_by_host"),
            F.sum(F.col("host_n") ** 2).alias("host_sizes"),
        )
        .first()
    )
    if not totals.hosts:
        return 0.5, _FULL_POOLING_STRENGTH, _FULL_POOLING_STRENGTH

    def estimate_variance(sum_of_squares: float, divisor: float) -> float:
        return max(sum_of_squares, 0.0) / divisor if divisor > 0.5 else 0.0

    within_var = estimate_variance(
        totals.squares - totals.path_squares, totals.n - totals.paths
    )
    between_path_var = estimate_variance(
        totals.path_squares
        - totals.host_squares
        - (totals.paths - totals.hosts) * within_var,
        totals.n - totals.path_sizes_by_host,
    )
    between_host_var = estimate_variance(
        totals.host_squares
        - totals.good**2 / totals.n
        - (totals.hosts - 1) * within_var
        - (totals.path_sizes_by_host - totals.path_sizes / totals.n) * between_path_var,
        totals.n - totals.host_sizes / totals.n,
    )

    def prior_strength(var: float) -> float:
        return (
            min(max(within_var / var, 1.0), _FULL_POOLING_STRENGTH)
            if var
            else _FULL_POOLING_STRENGTH
        )

    return (
        totals.good / totals.n,
        prior_strength(between_host_var),
        prior_strength(between_path_var),
    )


def _smoothed_rate(
    positives: Column, n: Column, prior: Column | float, strength: float
) -> Column:
    rate = (positives + prior * strength) / (n + strength)
    return F.least(
        F.greatest(rate, F.lit(_PROBABILITY_EPSILON)), F.lit(1 - _PROBABILITY_EPSILON)
    )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _row_hash(host: Column, path: Column) -> Column:
    return F.xxhash64(text_or_empty(), host, F.isnull(host), path)
