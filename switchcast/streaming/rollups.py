"""Streaming half-hour aggregates: a plain rollup, a deduplicated rollup and today's snapshot.

Whether a row is included depends only on its own values, never on when its file is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from switchcast import schemas
from switchcast.clock import RunClock
from switchcast.functions.outcomes import arrived_in_time, is_response, classify_outcome
from switchcast.functions.timegrid import (
    decode_distinct_days,
    distinct_days,
    timestamp_ntz_literal,
    time_bucket,
)
from switchcast.operators.merge import can_broadcast, null_safe_join_condition
from switchcast.operators.partitions import repartition_by_row_count
from switchcast.operators.rollup import (
    SUMMARY_KEYS,
    summary_aggregates,
    roll_up,
    transaction_aggregates,
)
from switchcast.plans.loading import replace_with_rejects
from switchcast.plans.run_log import RunLog
from switchcast.sources.parquet import ParquetTable
from switchcast.sources.scratch import materialize_with_metrics
from switchcast.sources.table import Table
from switchcast.streaming.feed import for_each_batch
from switchcast.streaming.running_totals import RunningTotals

OUTCOME_TOTALS = schemas.columns(
    trx_date=schemas.TIME,
    fitur=schemas.TEXT,
    is_success=schemas.TEXT,
    total_trx=schemas.LONG,
    total_amount=schemas.TOTAL_AMOUNT,
)

_MESSAGE_KEYS = ("trx_id", "tanggal")
_PAYLOAD_COLUMNS = ("received_at", "fitur", "is_success", "amount")
_DELIVERIES_SCHEMA = schemas.columns(
    trx_id=schemas.LONG,
    tanggal=schemas.TIME,
    received_at=schemas.TIME,
    fitur=schemas.TEXT,
    is_success=schemas.TEXT,
    amount=schemas.AMOUNT,
    batch_id=schemas.LONG,
)


def keep_rollup(stream: DataFrame, target: Table, state_dir: str) -> DataStreamWriter:
    """Maintain a rollup of responses that arrive within a day, including the open half hour.

    A Parquet target stores the running totals directly. For any other target, they are stored in
    ``state_dir`` and the changed days are upserted.
    """
    state_table = ParquetTable(
        stream.sparkSession, f"{state_dir}/totals", schemas.SUMMARY
    )
    totals = RunningTotals(
        target if isinstance(target, ParquetTable) else state_table, state_dir
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = totals.add(roll_up(batch_df), batch_id)
        if totals.table is state_table:
            target.upsert(state_table.read(progress.changed_days), SUMMARY_KEYS)

    return for_each_batch(
        stream.filter(is_response() & arrived_in_time()), process_batch, state_dir
    )


def keep_deduplicated_rollup(
    stream: DataFrame, target: ParquetTable, state_dir: str
) -> DataStreamWriter:
    """Maintain :data:`OUTCOME_TOTALS`, counting only the earliest delivery of each message.

    The deduplication key is ``trx_id`` and event time. Counted deliveries are partitioned by day,
    and each micro-batch looks up only its own days and ID range. If a batch contains an earlier
    delivery of a counted message (e.g. from a late file), the totals for its days are recomputed.
    """
    deliveries_table = ParquetTable(
        stream.sparkSession, f"{state_dir}/deliveries", _DELIVERIES_SCHEMA, "tanggal"
    )
    totals = RunningTotals(target, state_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        row_count, days, *id_range = batch_df.agg(
            F.count("*"), distinct_days("tanggal"), F.min("trx_id"), F.max("trx_id")
        ).first()
        days = decode_distinct_days(days)
        id_filter = F.col("trx_id").between(*id_range) | F.isnull("trx_id")
        stored_df = deliveries_table.read(days).filter(
            id_filter & (F.col("batch_id") < batch_id)
        )
        if can_broadcast(row_count):
            batch_keys_df = F.broadcast(batch_df.select(*_MESSAGE_KEYS)).alias("new")
            stored_df = stored_df.alias("stored").join(
                batch_keys_df, null_safe_join_condition(_MESSAGE_KEYS), "left_semi"
            )
        else:
            row_count += stored_df.count()

        deduped_df = _deduplicate_against_stored(
            batch_df.withColumn("is_success", classify_outcome()), stored_df, row_count
        )
        changes_df, metrics = materialize_with_metrics(
            deduped_df.withColumn("batch_id", F.lit(batch_id)),
            displaced=F.count("displaced"),
        )
        if batch_id > deliveries_table.marks().get("batch_id", -1):
            deliveries_table.append(changes_df, marks={"batch_id": batch_id})
        messages_df = (
            _get_earliest_deliveries(deliveries_table.read(days))
            if metrics["displaced"]
            else changes_df
        )
        grouped = messages_df.groupBy(
            time_bucket("tanggal").alias("trx_date"), "fitur", "is_success"
        )
        totals.add(
            grouped.agg(*transaction_aggregates()),
            batch_id,
            whole_days=metrics["displaced"] > 0,
        )

    return for_each_batch(
        stream.filter(is_response() & arrived_in_time()), process_batch, state_dir
    )


def _deduplicate_against_stored(
    new_df: DataFrame, stored_df: DataFrame, row_count: int
) -> DataFrame:
    """Return each message's earliest new delivery, unless a stored one arrived no later.

    ``displaced`` holds the arrival time of the superseded stored delivery, if any. Both inputs go
    through a single shuffle sized by ``row_count``; stored rows carry only keys and arrival time.
    """
    stored_arrivals_df = stored_df.select(
        *_MESSAGE_KEYS, F.col("received_at").alias("displaced")
    )
    candidates_df = new_df.select(
        *_MESSAGE_KEYS, F.struct(*_PAYLOAD_COLUMNS).alias("content")
    )
    is_earliest = F.isnull("displaced") | (
        F.col("content.received_at") < F.col("displaced")
    )
    return (
        repartition_by_row_count(
            candidates_df.unionByName(stored_arrivals_df, allowMissingColumns=True),
            _MESSAGE_KEYS,
            row_count,
        )
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.min("content").alias("content"), F.min("displaced").alias("displaced"))
        .filter(F.isnotnull("content") & is_earliest)
        .select(*_MESSAGE_KEYS, "content.*", "displaced")
    )


def _get_earliest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    earliest_payload = F.min(F.struct(*_PAYLOAD_COLUMNS)).alias("content")
    return (
        deliveries_df.groupBy(*_MESSAGE_KEYS)
        .agg(earliest_payload)
        .select(*_MESSAGE_KEYS, "content.*")
    )


def keep_snapshot(stream: DataFrame, target: Table, state_dir: str) -> DataStreamWriter:
    """Maintain the day-to-date snapshot as of the latest cutoff that has any rows before it.

    Cutoffs are derived from arrival times, and a row received after its event day is excluded from
    that day's snapshots. Rows past the cutoff are buffered in the running totals until it reaches
    them. Rows exactly on a bucket boundary are aggregated separately, because they are the only
    rows of that bucket to include when the cutoff equals the boundary.
    """
    schema = schemas.extend_schema(schemas.SUMMARY, on_border=schemas.BOOLEAN)
    totals_table = ParquetTable(stream.sparkSession, f"{state_dir}/totals", schema)
    totals = RunningTotals(totals_table, state_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = (
            batch_df.filter(
                is_response() & (F.to_date("tanggal") >= F.to_date("received_at"))
            )
            .withColumn("trx_date", time_bucket("tanggal"))
            .groupBy(
                *SUMMARY_KEYS,
                (F.col("tanggal") == F.col("trx_date")).alias("on_border"),
            )
            .agg(*transaction_aggregates(), classify_outcome())
        )
        progress = totals.add(
            batch_totals_df, batch_id, totals.latest_arrivals(batch_df)
        )

        stored_days = set(totals_table.written_days())
        for clock in [
            RunClock(ts)
            for ts in reversed(progress.arrivals)
            if ts.date() in stored_days
        ]:
            bucket_start = F.col("trx_date")
            cutoff = timestamp_ntz_literal(clock.cutoff)
            within_cutoff = (bucket_start < cutoff) | (
                (bucket_start == cutoff) & F.col("on_border")
            )
            today_df = totals_table.read([clock.today]).filter(within_cutoff)
            snapshot_df = today_df.groupBy(*SUMMARY_KEYS).agg(
                *summary_aggregates(), classify_outcome()
            )
            run_log = RunLog(totals_table.spark, state_dir, clock.cutoff)
            if any(replace_with_rejects(snapshot_df, target, run_log, "snapshot")):
                break

    return for_each_batch(stream, process_batch, state_dir)
