"""Reports computed directly from the transaction log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from switchcast.clock import RunClock
from switchcast.operators import (
    chunks,
    outages,
    quality,
    rollup,
    sketches,
    terminals,
    traffic,
)
from switchcast.queries.defaults import AS_OF
from switchcast.sources.table import Days
from switchcast.sources.workspace import Workspace


def _log(spark: SparkSession, data_dir: str, days: Days | None = None) -> DataFrame:
    return Workspace(spark, data_dir).read("atm_transaction", days)


def classify_transactions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Label each transaction with its half-hour bucket, outcome and target rollup."""
    return rollup.classify(_log(spark, data_dir), RunClock(as_of))


def multi_width_rollup(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = (10, 15, 30, 60)
) -> DataFrame:
    """Aggregate responses at several bucket widths."""
    return rollup.multi_width_rollup(_log(spark, data_dir), widths)


def balanced_chunks(spark: SparkSession, data_dir: str, n: int = 17) -> DataFrame:
    """Split the log, in arrival order, into ``n`` chunks of nearly equal size."""
    transactions_df = _log(spark, data_dir).select("trx_id", "received_at")
    return chunks.assign_balanced_chunks(transactions_df, ["received_at", "trx_id"], n)


def transaction_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates and late-arriving rows per arrival date and feature."""
    return quality.profile_transactions(_log(spark, data_dir))


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute success and failure counts and rates per half-hour bucket and feature."""
    return traffic.outcome_rates(_log(spark, data_dir))


def top_failure_codes(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the most frequent failure codes per feature and day."""
    return traffic.top_failure_codes(_log(spark, data_dir), top)


def day_so_far_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each feature's running success count today with the same time yesterday."""
    clock = RunClock(as_of)
    transactions_df = _log(spark, data_dir, [clock.yesterday, clock.today])
    return traffic.day_so_far_comparison(transactions_df, clock)


def silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of an hour or more in which a feature had no responses."""
    return outages.silent_periods(_log(spark, data_dir))


def system_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feature's consecutive half hours with frequent system failures into episodes."""
    return outages.detect_failure_episodes(_log(spark, data_dir))


def faulty_terminals(
    spark: SparkSession, data_dir: str, deviations: float = 4.0
) -> DataFrame:
    """Detect terminals with more system failures than expected from their exposure to outages."""
    return terminals.detect_excess_failures(_log(spark, data_dir), deviations)


def terminal_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect terminals whose clock skew puts transactions in the wrong half-hour bucket or year."""
    return terminals.detect_clock_faults(_log(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail amounts of successful transactions per day and feature."""
    return sketches.estimate_amount_percentiles(_log(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between event time and arrival in the log, per hour."""
    return sketches.estimate_arrival_lag(_log(spark, data_dir))


def approx_affected_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and failing terminals per half-hour bucket and per day."""
    return sketches.estimate_affected_terminals(_log(spark, data_dir))


def approx_frequent_failures(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find the (feature, response code) pairs that are heavy hitters among all failures."""
    return traffic.find_frequent_failures(_log(spark, data_dir), min_share)
