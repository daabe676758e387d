"""Turn raw documents into training batches: quality filtering, deduplication and packing.

Each stage takes a session, the previous stage's output and the data directory. All but the last
return a subset of their input rows unchanged, including any extra columns. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchcast.llm.block_naming import drop_exact_duplicates
from switchcast.llm.length_buckets import assign_length_batches
from switchcast.llm.near_dedup import drop_near_duplicates
from switchcast.llm.quality import drop_low_quality, fit_classifier
from switchcast.llm.queries import document_site, read_table
from switchcast.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects, including null or blank text. Does not deduplicate."""
    classifier = fit_classifier(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, classifier, *document_site())


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the lowest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id per near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a batch slot, or several if it is long. Null text counts as one EOS token."""
    return assign_length_batches(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result to a new directory named for its stage.

    Output goes under ``output_dir``, which defaults to the cluster's shared scratch directory.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
