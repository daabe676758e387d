"""Queries that run the operators on the tables in a data directory, with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchcast.llm import (
    block_naming,
    length_buckets,
    lm_scoring,
    maxscore,
    near_dedup,
    page_diff,
    quality,
    sharding,
    tokenization,
    warc,
)
from switchcast.llm.selection import text_or_empty
from switchcast.sources.scratch import new_scratch_path

# DuckDB reference SQL for the exact_duplicates and nearest_vectors queries.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(squeezed) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS squeezed
    FROM documents
)
WINDOW same AS (PARTITION BY squeezed)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT q.vec_id AS query_id,
       row_number() OVER (PARTITION BY q.vec_id ORDER BY product DESC, v.vec_id)::INT AS rank,
       v.vec_id, product AS score
FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id,
     LATERAL (
         SELECT coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0)::BIGINT
     ) AS products(product)
WHERE q.vec_id % 100 = 0
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_site() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as proxies for host and path, since documents have no URL."""
    return F.col("source"), F.col("lang")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, with boilerplate removed."""
    extracted = page_diff.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "partner_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a recurrent language model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = lm_scoring.train_language_model(docs.filter(~held_out))
    scores = lm_scoring.score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document from its text and the other documents on its site."""
    docs = read_table(spark, data_dir, "documents")
    classifier = quality.fit_classifier(docs, read_table(spark, data_dir, "labels"))
    return quality.score_quality(docs, classifier, *document_site()).drop("row_hash")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every page to WARC archives in a new directory and return the records read back."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to length-bucketed batches, splitting long documents into chunks."""
    return length_buckets.assign_length_batches(
        read_table(spark, data_dir, "documents")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its near-duplicate cluster."""
    return near_dedup.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).drop("row_hash")


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shuffle the documents uniformly into shards with equal row counts."""
    return sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    encoded = tokenization.encode_texts(
        docs, tokenization.BpeCodec(path), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors of every 100th vector by fixed-point inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", maxscore.quantize(F.col("embedding"), 1024).alias("vector")
    )
    return maxscore.top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical document of its exact-duplicate group."""
    decisions = block_naming.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return decisions.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
