"""Streaming alerts for half-hour buckets that deviate from forecast and for system failure bursts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from switchcast.clock import BUCKET_MINUTES, date_range
from switchcast.functions.outcomes import arrived_in_time
from switchcast.functions.timegrid import (
    decode_distinct_days,
    distinct_days,
    interval_literal,
    timestamp_ntz_literal,
)
from switchcast.operators.actuals import (
    join_forecasts_to_actuals,
    detect_volume_alerts,
    window_actuals,
)
from switchcast.operators.outages import (
    aggregate_bursts,
    merge_spans_into_bursts,
    compute_failure_spans,
)
from switchcast.schemas import DOUBLE, LONG, SERIES_TOTALS, TEXT, TIME, columns
from switchcast.sources.parquet import ParquetTable
from switchcast.sources.scratch import materialize_with_metrics
from switchcast.sources.table import Source
from switchcast.streaming.feed import for_each_batch
from switchcast.streaming.running_totals import RunningTotals

ALERTS = columns(
    trx_date=TIME,
    fitur=TEXT,
    is_success=TEXT,
    forecast_trx=DOUBLE,
    actual_trx=LONG,
    direction=TEXT,
)
BURSTS = columns(
    fitur=TEXT, burst_start=TIME, burst_end=TIME, failures=LONG, terminals=LONG
)

_BURST_TERMINALS_SCHEMA = columns(
    fitur=TEXT, terminal_id=LONG, burst_start=TIME, burst_end=TIME, failures=LONG
)


def keep_forecast_alerts(
    stream: DataFrame,
    forecasts: Source,
    first_day: date,
    target: ParquetTable,
    state_dir: str,
) -> DataStreamWriter:
    """Maintain :data:`ALERTS` for forecasts from ``first_day`` onward whose half hour has ended.

    Forecasts drive the join, so a half hour with no traffic is also evaluated. Each micro-batch
    recomputes alerts from the earliest day it changed, which updates or retracts earlier alerts.
    """
    totals_table = ParquetTable(
        stream.sparkSession, f"{state_dir}/totals", SERIES_TOTALS
    )
    totals = RunningTotals(totals_table, state_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals = totals.latest_arrivals(batch_df)
        if not arrivals:
            return
        now = arrivals[-1]
        on_time_df = batch_df.filter(arrived_in_time())
        event_days = decode_distinct_days(
            on_time_df.agg(distinct_days("tanggal")).first()[0]
        )
        # Include the previous day: a forecast window starting just before midnight spans two days.
        forecast_days = {
            day - timedelta(days=offset) for day in event_days for offset in (0, 1)
        }
        forecasts_df = forecasts.read(
            [day for day in forecast_days if day >= first_day]
        )
        progress = totals.add(
            window_actuals(forecasts_df, on_time_df), batch_id, arrivals
        )

        last_closed_start = now - timedelta(minutes=BUCKET_MINUTES)
        open_day = date.fromisoformat(target.marks().get("open_day", str(first_day)))
        since = min([open_day, *progress.changed_days])
        due_df = forecasts.read(
            date_range(max(since, first_day), last_closed_start.date())
        )
        due_df = due_df.filter(
            F.col("trx_date") <= timestamp_ntz_literal(last_closed_start)
        )
        alerts_df = detect_volume_alerts(
            join_forecasts_to_actuals(
                due_df, totals_table.read(totals_table.written_days(since))
            )
        )
        marks = {"open_day": str(last_closed_start.date())}
        target.replace_days(alerts_df, target.written_days(since), marks)

    return for_each_batch(stream, process_batch, state_dir)


def keep_failure_bursts(
    stream: DataFrame,
    target: ParquetTable,
    state_dir: str,
    gap: timedelta = timedelta(minutes=5),
    min_failures: int = 5,
) -> DataStreamWriter:
    """Maintain :data:`BURSTS`, including ongoing ones, in a table with time column ``burst_end``.

    Spark's session windows only emit a burst once the watermark passes, which is a day too late.
    Instead, bursts of every size are stored with one row per terminal, partitioned by end day. Each
    micro-batch merges its failures with the stored bursts that end late enough to connect to them.
    """
    if target.time_column != "burst_end":
        raise ValueError("the table of bursts must be laid out by burst_end")
    state_table = ParquetTable(
        stream.sparkSession,
        f"{state_dir}/members",
        _BURST_TERMINALS_SCHEMA,
        "burst_end",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > state_table.marks().get("batch_id", -1):
            lookback_day = F.to_date(F.min("burst_start") - interval_literal(gap))
            spans_df, metrics = materialize_with_metrics(
                compute_failure_spans(batch_df, gap), since=lookback_day
            )
            if metrics["since"] is None:
                return
            days = state_table.written_days(metrics["since"])
            merged_df = merge_spans_into_bursts(
                state_table.read(days).unionByName(spans_df), gap
            )
            state_table.replace_days(
                merged_df, days, {"batch_id": batch_id, "since": str(metrics["since"])}
            )

        since = date.fromisoformat(state_table.marks()["since"])
        bursts_df = aggregate_bursts(
            state_table.read(state_table.written_days(since)), min_failures
        )
        target.replace_days(bursts_df, target.written_days(since))

    return for_each_batch(stream, process_batch, state_dir)
