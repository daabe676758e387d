"""Traffic reports on logged responses: outcome rates, failure codes and day-over-day totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchcast.clock import RunClock
from switchcast.functions.outcomes import (
    BUSINESS_FAILURE,
    SUCCESS,
    SYSTEM_FAILURE,
    is_system_failure,
    is_response,
    is_successful,
)
from switchcast.functions.timegrid import (
    is_on_days,
    slot_of_day,
    time_bucket,
    time_grid,
)
from switchcast.sources.scratch import materialize_with_metrics


def outcome_rates(transactions: DataFrame) -> DataFrame:
    """Compute outcome counts and success and system failure rates per half hour and feature."""
    total = F.count("*")
    successes = F.count_if(is_successful())
    system_failures = F.count_if(is_system_failure())
    return (
        transactions.filter(is_response())
        .groupBy(time_bucket("tanggal").alias("trx_date"), "fitur")
        .agg(
            total.alias("total_trx"),
            successes.alias(SUCCESS),
            system_failures.alias(SYSTEM_FAILURE),
            (total - successes - system_failures).alias(BUSINESS_FAILURE),
            (successes / total).alias("success_rate"),
            (system_failures / total).alias("system_failure_rate"),
        )
    )


def top_failure_codes(transactions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` failure codes per day and feature, with their share of its failures.

    Failures are aggregated first, so each window partition holds only one row per code.
    """
    failure_counts = (
        transactions.filter(
            is_response() & ~is_successful() & F.col("tanggal").isNotNull()
        )
        .groupBy(F.to_date("tanggal").alias("trx_day"), "fitur", "responcode")
        .agg(F.count("*").alias("failures"))
    )
    window = Window.partitionBy("trx_day", "fitur")
    rank = F.row_number().over(
        window.orderBy(F.desc("failures"), F.asc_nulls_last("responcode"))
    )
    share = F.col("failures") / F.sum("failures").over(window)
    ranked = failure_counts.select(
        "trx_day",
        "fitur",
        rank.alias("code_rank"),
        "responcode",
        "failures",
        share.alias("failure_share"),
    )
    return ranked.filter(F.col("code_rank") <= top_n)


def find_frequent_failures(transactions: DataFrame, min_share: float) -> DataFrame:
    """Return the (feature, code) pairs that account for at least ``min_share`` of all failures.

    The pairs have low cardinality and are aggregated map-side, so exact counts cost no more than
    a sketch would.
    """
    failure_counts, metrics = materialize_with_metrics(
        transactions.filter(is_response() & ~is_successful())
        .groupBy("fitur", "responcode")
        .agg(F.count("*").alias("est_failures")),
        total=F.sum("est_failures"),
    )
    total_failures = metrics["total"] or 0
    frequent_pairs = failure_counts.filter(
        F.col("est_failures") >= min_share * total_failures
    )
    return frequent_pairs.withColumn("all_failures", F.lit(total_failures).cast("long"))


def day_so_far_comparison(transactions: DataFrame, clock: RunClock) -> DataFrame:
    """Compare today's and yesterday's cumulative successes per feature at every closed bucket."""
    is_today = is_on_days("tanggal", [clock.today])
    slot_counts = (
        transactions.filter(is_response() & is_successful())
        .filter(is_on_days("tanggal", [clock.yesterday, clock.today]))
        .groupBy("fitur", slot_of_day("tanggal", clock.bucket_minutes).alias("slot"))
        .agg(
            F.count_if(is_today).alias("today"),
            F.count_if(~is_today).alias("yesterday"),
        )
        .filter(F.col("slot") < clock.closed_buckets)
    )

    # Collect each feature's counts into a map keyed by slot to avoid a join with the time grid.
    counts_by_slot = F.map_from_entries(
        F.collect_list(F.struct("slot", F.struct("today", "yesterday")))
    )
    grid = time_grid(clock.midnight, clock.cutoff - clock.bucket, clock.bucket_minutes)
    cumulative_window = Window.partitionBy("fitur").orderBy("slot")
    running_totals = [
        F.sum(F.coalesce(F.col("by_slot")[F.col("slot")][day], F.lit(0)))
        .over(cumulative_window)
        .alias(f"{day}_trx")
        for day in ("today", "yesterday")
    ]
    return (
        slot_counts.groupBy("fitur")
        .agg(counts_by_slot.alias("by_slot"))
        .select("*", F.posexplode(grid).alias("slot", "trx_date"))
        .select("fitur", "trx_date", *running_totals)
        .withColumn("ratio", F.try_divide("today_trx", "yesterday_trx"))
    )
