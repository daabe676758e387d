"""Table-backed running totals that apply each micro-batch exactly once.

Jobs store their totals here rather than in Spark's state store, which needs a watermark to bound
its size and would therefore drop rows from late files. The batch ID is committed atomically with
the rows, so a batch that Spark replays after a restart is detected and skipped.
"""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchcast.clock import RunClock
from switchcast.functions.timegrid import decode_distinct_days, distinct_days
from switchcast.operators.partitions import range_partition_by_row_count
from switchcast.operators.rollup import summary_aggregates
from switchcast.operators.series import METRICS
from switchcast.sources.parquet import ParquetTable
from switchcast.sources.scratch import materialize_with_metrics


class BatchProgress(NamedTuple):
    """The last committed batch, the days it changed, and the latest arrival time seen per day.

    ``closing_batch`` is the last batch that advanced the cutoff or changed a closed bucket.
    """

    batch_id: int = -1
    changed_days: tuple[date, ...] = ()
    arrivals: tuple[datetime, ...] = ()
    closing_batch: int = -1

    def to_mark(self) -> list:
        days = list(map(str, self.changed_days))
        arrivals = list(map(str, self.arrivals))
        return [self.batch_id, days, arrivals, self.closing_batch]

    @classmethod
    def from_mark(cls, mark: list | None) -> BatchProgress:
        if mark is None:
            return cls()
        batch_id, days, arrivals, closing_batch = mark
        changed_days = tuple(map(date.fromisoformat, days))
        return cls(
            batch_id,
            changed_days,
            tuple(map(datetime.fromisoformat, arrivals)),
            closing_batch,
        )


class RunningTotals:
    """Accumulates micro-batches into ``table`` for the stream whose state is in ``state_dir``.

    The grouping key is every column except ``total_trx`` and ``total_amount``, time column first.
    """

    def __init__(self, table: ParquetTable, state_dir: str) -> None:
        self.table = table
        self._mark = f"progress of {state_dir}"

    def progress(self) -> BatchProgress:
        return BatchProgress.from_mark(self.table.marks().get(self._mark))

    def latest_arrivals(self, batch_df: DataFrame) -> tuple[datetime, ...]:
        """Return the latest arrival time per day, including ``batch_df``, in ascending order.

        The last value is the stream's current time. Rows excluded from the totals also advance it.
        """
        daily_max = (
            batch_df.groupBy(F.to_date("received_at"))
            .agg(F.max("received_at"))
            .collect()
        )
        timestamps = sorted(
            [*self.progress().arrivals, *(ts for _, ts in daily_max if ts)]
        )
        return tuple({ts.date(): ts for ts in timestamps}.values())

    def add(
        self,
        totals_df: DataFrame,
        batch_id: int,
        arrivals: tuple[datetime, ...] = (),
        whole_days: bool = False,
    ) -> BatchProgress:
        """Merge one batch's totals into the table, rewriting only the affected day partitions.

        If ``whole_days`` is set, ``totals_df`` holds complete days and overwrites their stored totals.
        """
        previous = self.progress()
        if batch_id <= previous.batch_id:
            return previous
        totals_df, metrics = materialize_with_metrics(
            totals_df,
            count=F.count("*"),
            days=distinct_days("trx_date"),
            earliest=F.min("trx_date"),
        )
        previous_cutoff, cutoff = (
            RunClock(times[-1]).cutoff if times else None
            for times in (previous.arrivals, arrivals)
        )
        is_closing_batch = cutoff != previous_cutoff or bool(
            cutoff and metrics["earliest"] and metrics["earliest"] < cutoff
        )
        days = tuple(decode_distinct_days(metrics["days"]))
        progress = BatchProgress(
            batch_id,
            days,
            arrivals,
            batch_id if is_closing_batch else previous.closing_batch,
        )

        if not whole_days:
            keys = [name for name in self.table.schema.names if name not in METRICS]
            stored_df = self.table.read(days)
            combined_df = range_partition_by_row_count(
                stored_df.unionByName(totals_df),
                keys,
                stored_df.count() + metrics["count"],
            )
            totals_df = combined_df.groupBy(keys).agg(*summary_aggregates())
        marks = {self._mark: progress.to_mark()}
        self.table.replace_days(totals_df, days, marks, in_order=not whole_days)
        return progress
