"""Stream the transaction log, either live from a directory or replayed from a stored log."""

from __future__ import annotations

import math
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from switchcast import schemas
from switchcast.functions.timegrid import timestamp_ntz_literal, is_on_days
from switchcast.session import setting
from switchcast.sources.files import Folder

StreamJob = Callable[[DataFrame], DataStreamWriter]

# Approximate size limit of one micro-batch, regardless of the backlog.
BATCH_BYTES = 16 << 30
# Total size of a row's fixed-width columns.
_BYTES_PER_ROW = 44
# Concurrent output writers per task. With a single writer, each task would sort all of its rows.
_MAX_OPEN_CHUNKS = 32


def read_transactions(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Read Parquet files under ``input_dir`` recursively as a stream.

    If ``batch_bytes`` is None, each micro-batch includes all available files.
    """
    reader = spark.readStream.schema(schemas.TRANSACTION)
    rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return reader.options(recursiveFileLookup=True, **rate_limit).parquet(input_dir)


def for_each_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], object], state_dir: str
) -> DataStreamWriter:
    """Return a checkpointed writer that calls ``batch_fn`` with each micro-batch and its ID."""
    writer = stream.writeStream.foreachBatch(batch_fn)
    return writer.option("checkpointLocation", f"{state_dir}/checkpoint")


def run_available_now(
    spark: SparkSession, input_dir: str, job: StreamJob, batch_bytes: int = BATCH_BYTES
) -> None:
    """Run ``job`` on the unprocessed files in ``input_dir``, then stop."""
    writer = job(read_transactions(spark, input_dir, batch_bytes))
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    transactions: DataFrame,
    job: StreamJob,
    folder: str,
    num_batches: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay a stored log through ``job`` in arrival order, in at least ``num_batches`` batches.

    A file stream cannot split files or order rows, so the log is split into chunks by arrival time,
    without a shuffle. Each chunk is moved to the job's input directory after the previous one is
    processed. Reusing ``folder`` resumes an interrupted replay, then replays any newly added rows.
    """
    spark = transactions.sparkSession
    work_dir = Folder(spark, folder)
    num_previous_runs = len(work_dir.subfolders("waiting"))
    work_dir.make("inbox")
    work_dir.make("waiting")
    if num_previous_runs:
        reader = spark.read.schema(schemas.TRANSACTION).option(
            "recursiveFileLookup", True
        )
        replayed_df = reader.parquet(
            work_dir.locate("inbox"), work_dir.locate("waiting")
        )
        transactions = _filter_unreplayed_rows(transactions, replayed_df)
    staging_dir = f"draft-{uuid4().hex}"
    chunked_df = _split_by_arrival(transactions, num_batches, batch_bytes)
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_CHUNKS):
        chunked_df.write.partitionBy("cut").parquet(work_dir.locate(staging_dir))
    work_dir.rename(staging_dir, f"waiting/{num_previous_runs:06}")

    # Read each chunk as one batch: it is already sized, and its files are not ordered by arrival.
    query = job(
        read_transactions(spark, work_dir.locate("inbox"), batch_bytes=None)
    ).start()
    try:
        query.processAllAvailable()
        for run in work_dir.subfolders("waiting"):
            for chunk in sorted(
                work_dir.subfolders(f"waiting/{run}"), key=_parse_chunk_number
            ):
                work_dir.rename(f"waiting/{run}/{chunk}", f"inbox/{run}-{chunk}")
                query.processAllAvailable()
    finally:
        query.stop()


def _parse_chunk_number(folder: str) -> int:
    return int(folder.removeprefix("cut="))


def _filter_unreplayed_rows(
    transactions: DataFrame, replayed_df: DataFrame
) -> DataFrame:
    """Drop already replayed rows, comparing row by row only on partially replayed arrival days."""
    arrival_day = F.to_date("received_at").alias("day")
    combined_df = transactions.select(arrival_day, F.lit(False).alias("fed")).union(
        replayed_df.select(arrival_day, F.lit(True))
    )
    counts = (
        combined_df.groupBy("day")
        .agg(F.count_if(~F.col("fed")), F.count_if("fed"))
        .collect()
    )
    is_new_day = is_on_days(
        "received_at", [day for day, _, replayed in counts if not replayed]
    )
    is_partial_day = is_on_days(
        "received_at",
        [day for day, logged, replayed in counts if 0 < replayed != logged],
    )
    remaining_df = transactions.filter(is_partial_day).exceptAll(
        replayed_df.filter(is_partial_day)
    )
    return remaining_df.union(transactions.filter(is_new_day))


def _split_by_arrival(
    transactions: DataFrame, num_batches: int, batch_bytes: int
) -> DataFrame:
    if num_batches < 1:
        raise ValueError(f"a replay needs at least one batch, got {num_batches}")

    def arrival_quantiles(num_chunks: int) -> Column:
        fractions = [i / num_chunks for i in range(1, num_chunks + 1)]
        return F.percentile_approx("received_at", fractions, 30 * num_chunks)

    estimated_bytes = F.sum(
        _BYTES_PER_ROW + F.octet_length(F.concat_ws("", "fitur", "responcode"))
    )
    total_bytes, upper_bounds = transactions.agg(
        estimated_bytes, arrival_quantiles(num_batches)
    ).first()
    if total_bytes and total_bytes > num_batches * batch_bytes:
        upper_bounds = transactions.agg(
            arrival_quantiles(math.ceil(total_bytes / batch_bytes))
        ).first()[0]

    def search_chunk(low: int, high: int) -> Column:
        if low >= high:
            return F.lit(low)
        mid = (low + high) // 2
        is_later = F.col("received_at") > timestamp_ntz_literal(upper_bounds[mid])
        return F.when(is_later, search_chunk(mid + 1, high)).otherwise(
            search_chunk(low, mid)
        )

    return transactions.withColumn("cut", search_chunk(0, len(upper_bounds or ()) - 1))
