"""Helpers for testing the corpus operators on small synthetic corpora."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row name level kept salt size count digest bucket number score `a.b`".split()
)


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeinorstlu", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed)).capitalize() + "."


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name.strip("`")) for name in CONFLICTING_COLUMNS)
    )


def make_documents_df(spark, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    expected = connection.execute(sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())
