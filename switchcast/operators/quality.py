"""Data quality checks for issues that distort totals in the transaction log and summaries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.clock import BUCKET_MINUTES
from switchcast.functions.outcomes import is_response, classify_outcome
from switchcast.functions.timegrid import floor_time, slot_of_day
from switchcast.operators.history import Summaries
from switchcast.operators.merge import union_with_label
from switchcast.operators.partitions import repartition_by_row_count


def profile_transactions(transactions: DataFrame) -> DataFrame:
    """Count nulls, duplicates and timestamp anomalies per arrival day and feature.

    Nearly every ID is unique, so the rows are repartitioned by ID before the distinct count.
    """
    checks = {
        "null_time": F.col("tanggal").isNull(),
        "null_code": is_response() & F.col("responcode").isNull(),
        "null_amount": is_response() & F.col("amount").isNull(),
        "future_rows": F.col("tanggal") > F.col("received_at"),
        "missed_day_rows": F.to_date("tanggal") < F.to_date("received_at"),
    }
    group_keys = ["received_day", "fitur"]
    flagged_df = transactions.withColumns(
        {"received_day": F.to_date("received_at"), **checks}
    )
    grouped = repartition_by_row_count(
        flagged_df, [*group_keys, "trx_id"], transactions.count()
    ).groupBy(group_keys)
    return grouped.agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("trx_id")).alias("repeated_rows"),
        *[F.count_if(name).alias(name) for name in checks],
    )


def audit_summaries(summaries: Summaries) -> DataFrame:
    """Report duplicate loads, incomplete days and invalid times or labels per table and day."""
    union_df = union_with_label(summaries, "table_name")
    distinct_df = union_df.groupBy(union_df.columns).agg(F.count("*").alias("copies"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    # Track a day's 48 half-hour slots in a bitmask to avoid a distinct aggregate.
    slot_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), slot_of_day("trx_date")
    )
    half_hours = F.bit_count(F.bit_or(F.when(is_response(), slot_bit)))
    is_misaligned = F.col("trx_date") != floor_time(
        "trx_date", timedelta(minutes=BUCKET_MINUTES)
    )
    return distinct_df.groupBy(
        "table_name", F.to_date("trx_date").alias("trx_day")
    ).agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.coalesce(half_hours, F.lit(0)).cast("long").alias("half_hours"),
        count_rows_where(is_misaligned).alias("off_grid_rows"),
        count_rows_where(F.col("total_trx").isNull() | (F.col("total_trx") < 1)).alias(
            "bad_count_rows"
        ),
        count_rows_where(~F.col("is_success").eqNullSafe(classify_outcome())).alias(
            "mislabelled_rows"
        ),
    )
