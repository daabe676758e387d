import numpy as np
import pytest
from pyspark.sql import functions as F

from switchcast.llm import quality
from switchcast.llm.quality import (
    QualityClassifier,
    drop_low_quality,
    fit_classifier,
    score_quality,
)
from switchcast.llm.queries import document_site, read_table
from tests.llm.support import make_documents_df, generate_text, add_conflicting_columns
from tests.support import assert_same_rows, make_df

# A toy classifier that only weights exclamation marks, and texts with none, some and many of them.
EXCLAMATION_CLASSIFIER = QualityClassifier(
    tuple(-20.0 * (name == "exclamations") for name in quality.FEATURES), 4.0
)
CALM = "a" * 50
DOUBTFUL = "a" * 46 + "!" * 4
LOUD = "!" * 50


def test_classifies_held_out_documents_correctly(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    classifier = fit_classifier(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=150
    )
    scored_df = score_quality(docs_df, classifier, *document_site()).join(
        labels_df, "doc_id"
    )
    held_out = scored_df.where("doc_id % 2 = 1").toPandas()
    assert held_out[held_out.quality == 1].kept.mean() >= 0.99
    assert held_out[held_out.quality == 0].kept.mean() <= 0.05


def test_site_prior_decides_borderline_texts_with_shrinkage_for_sparse_sites(spark):
    texts_by_site = {
        "good.example/news": [CALM] * 38 + [LOUD] * 2,
        "good.example/forum": [CALM] * 5 + [LOUD] * 35,
        "best.example/news": [CALM] * 40,
        "best.example/blog": [CALM] * 40,
        "best.example/fresh": [],
        "spam.example/a": [LOUD] * 38 + [CALM] * 2,
        "spam.example/b": [LOUD] * 40,
        "spam.example/fresh": [],
        "tiny.example/a": [LOUD],
    }
    rows = [
        (site, text)
        for site, texts in texts_by_site.items()
        for text in [*texts, DOUBTFUL]
    ]
    docs_df = make_df(
        spark,
        "doc_id long, url string, text string",
        [(n, f"https://{site}/{n}", text) for n, (site, text) in enumerate(rows)],
    )
    scored = score_quality(
        docs_df, EXCLAMATION_CLASSIFIER, *quality.extract_host_and_path(F.col("url"))
    ).collect()
    borderline_by_site = {
        rows[row.doc_id][0]: row for row in scored if rows[row.doc_id][1] == DOUBTFUL
    }

    assert all(
        row.text_probability == pytest.approx(0.5)
        for row in borderline_by_site.values()
    )
    accepted_sites = {site for site, row in borderline_by_site.items() if row.kept}
    assert accepted_sites == {
        site for site in texts_by_site if site.startswith("best")
    } | {"good.example/news"}
    assert (
        borderline_by_site["tiny.example/a"].path_rate
        > 5 * borderline_by_site["spam.example/b"].path_rate
    )
    assert all(
        row.kept for row in scored if rows[row.doc_id] == ("spam.example/a", CALM)
    )


def test_prior_strengths_recover_known_variances(spark):
    rng = np.random.default_rng(0)
    values = 0.5 + rng.normal(0, 0.05, (2000, 1, 1)) + rng.normal(0, 0.02, (2000, 4, 1))
    values = values + rng.normal(0, 0.1, (2000, 4, 25))
    host_stats_df = make_df(
        spark,
        "host_n double, host_good double, squares double, paths long, path_squares double,"
        " path_sizes double",
        [
            (100, v.sum(), (v**2).sum(), 4, (v.sum(axis=1) ** 2).sum() / 25, 2500)
            for v in values
        ],
    )
    assert quality._estimate_priors(host_stats_df) == pytest.approx(
        (0.5, 4, 25), rel=0.1
    )


def test_handles_edge_case_rows_and_single_class_labels(spark, nothing_is_small):
    valid_rows = [
        (1, "fine", None, None),
        (None, "fine", "a", None),
        (2, generate_text(99_000, 1), "a", "en"),
    ]
    valid_rows += [(3, "again", "a", "en")] * 5
    blank_rows = [(3, None, "a", "en"), (None, "", None, "en"), (5, " \n ", "b", None)]
    schema = "doc_id long, text string, source string, lang string"
    docs_df = add_conflicting_columns(make_df(spark, schema, valid_rows + blank_rows))
    label_rows = [(1, 1), (1, 0), (2, None), (None, 0), (9, 0)]
    labels_df = make_df(spark, "doc_id long, quality int", label_rows)
    classifier = fit_classifier(docs_df, labels_df)
    assert classifier == QualityClassifier()
    filtered_df = drop_low_quality(docs_df, classifier, *document_site())
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select(docs_df.columns[:4]), valid_rows)


def test_empty_input_returns_empty_result(spark):
    assert score_quality(
        make_documents_df(spark, []), EXCLAMATION_CLASSIFIER, F.lit("a"), F.lit("b")
    ).isEmpty()
