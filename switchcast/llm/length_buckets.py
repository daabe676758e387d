"""Length-bucketed training batches, with bucket boundaries chosen to minimise padding."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from switchcast.llm.ordering import add_row_numbers
from switchcast.llm.selection import text_or_empty
from switchcast.sources.scratch import materialize, create_small_df

_BATCH_PLAN_SCHEMA = (
    "n_tokens long, bucket int, padded_length long, batch_rows long, first_number long, "
    "first_batch long"
)


def word_token_count() -> Column:
    """Return the number of words in ``text``, plus one for the end-of-document token."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")) + 1


def assign_length_batches(
    docs: DataFrame,
    n_tokens: Column | None = None,
    buckets: int = 16,
    max_length: int = 4096,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign ``docs`` to batches of at most ``token_budget`` tokens, including padding.

    ``n_tokens`` is the document length under any tokenizer and defaults to
    :func:`word_token_count`. Documents longer than ``max_length`` are split into chunks rather than
    truncated. Only the length histogram is collected to the driver, and it has at most
    ``max_length`` + 1 entries. Within a bucket, chunks fill batches in a seeded random order, and
    only the last batch may be partial.

    Returns one row per chunk: ``doc_id``, ``piece``, ``first_token``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch`` (zero-based across all buckets) and ``slot`` within the batch.

    Null or empty text counts as a single end token. A null or negative length produces one empty
    chunk. Rows with null or duplicate ids are batched normally, each in its own slot. Other columns
    are ignored, and empty input produces empty output.
    """
    if buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError("need buckets >= 1 and 1 <= max_length <= token_budget")
    length = F.greatest(
        (word_token_count() if n_tokens is None else n_tokens).cast("long"), F.lit(0)
    )
    chunk_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(max_length)
    )
    chunks_df = materialize(
        docs.select("doc_id", length.alias("length"))
        .select("*", F.posexplode_outer(chunk_offsets).alias("piece", "first_token"))
        .withColumn(
            "n_tokens",
            F.least(F.col("length") - F.col("first_token"), F.lit(max_length)),
        )
        .drop("length")
    )
    histogram = dict(chunks_df.groupBy("n_tokens").count().collect())
    plan = _build_batch_plan(
        histogram, compute_optimal_boundaries(histogram, buckets), token_budget
    )
    plan_df = F.broadcast(
        create_small_df(docs.sparkSession, StructType.fromDDL(_BATCH_PLAN_SCHEMA), plan)
    )

    key_cols = ["doc_id", "piece", "n_tokens"]
    bucketed_df = chunks_df.join(plan_df.select("n_tokens", "bucket"), "n_tokens")
    numbered_df = add_row_numbers(
        bucketed_df, "bucket", F.xxhash64(F.lit(seed), *key_cols), *key_cols
    )
    index_in_bucket = F.col("number") - F.col("first_number")
    return numbered_df.join(plan_df, ["n_tokens", "bucket"]).select(
        "doc_id",
        "piece",
        "first_token",
        "n_tokens",
        "bucket",
        "padded_length",
        (
            F.col("first_batch") + F.call_function("div", index_in_bucket, "batch_rows")
        ).alias("batch"),
        (index_in_bucket % F.col("batch_rows")).alias("slot"),
    )


def compute_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return the upper bounds of at most ``buckets`` length buckets that minimise total padding.

    Uses dynamic programming: ``cost[end]`` is the minimum padded size of the ``end`` shortest
    lengths, and each iteration allows one more bucket. The optimal start of the last bucket is
    non-decreasing in ``end``, so divide and conquer over the ends also narrows the starts to try.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cum_counts * np.array([0, *lengths])
    backpointers = [np.zeros(len(cost), int)]
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost, cost, best_start = cost, cost.copy(), np.zeros(len(cost), int)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            min_end, max_end, min_start, max_start = stack.pop()
            if min_end > max_end:
                continue
            end = (min_end + max_end) // 2
            starts = slice(min_start, min(max_start, end - 1) + 1)
            candidate_costs = (
                prev_cost[starts]
                + (cum_counts[end] - cum_counts[starts]) * lengths[end - 1]
            )
            cost[end], best_start[end] = (
                candidate_costs.min(),
                min_start + candidate_costs.argmin(),
            )
            stack.append((min_end, end - 1, min_start, best_start[end]))
            stack.append((end + 1, max_end, best_start[end], max_start))
        backpointers.append(best_start)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _build_batch_plan(
    histogram: Mapping[int, int], boundaries: list[int], token_budget: int
) -> list[tuple]:
    """Return one plan row per length, with its bucket and that bucket's row and batch offsets."""
    plan, row_offset, batch_offset = [], 0, 0
    for bucket, (lower_bound, padded_length) in enumerate(
        zip([-1, *boundaries], boundaries)
    ):
        lengths = [
            length for length in histogram if lower_bound < length <= padded_length
        ]
        batch_size = token_budget // max(padded_length, 1)
        plan += [
            (n, bucket, padded_length, batch_size, row_offset, batch_offset)
            for n in lengths
        ]
        row_count = sum(histogram[length] for length in lengths)
        row_offset += row_count
        batch_offset += -(-row_count // batch_size)
    return plan
