"""Detect level shifts in each feature's daily volume using binary segmentation."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchcast.functions.numbers import exact
from switchcast.functions.outcomes import is_response
from switchcast.sources.scratch import materialize_with_metrics


def segment_by_level_shifts(
    summary: DataFrame, min_days: int = 5, cost_ratio: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return one row per segment, with its first and last day and its mean daily total.

    A segment is split at the point that minimises the squared error, provided the error falls below
    ``cost_ratio`` of its previous value and both sides have at least ``min_days``. Each iteration
    splits the remaining segments of all features at once, using one row per feature and day. Only
    the newly created segments are passed to the next iteration.
    """
    daily_df = (
        summary.filter(is_response())
        .dropna(subset=["trx_date", "fitur", "total_trx"])
        .groupBy("fitur", F.to_date("trx_date").alias("day"))
        .agg(F.sum("total_trx").alias("y"))
        .withColumn("stretch", F.lit(0))
    )

    final_segment_dfs = []
    while True:
        splits_df, metrics = materialize_with_metrics(
            _with_split_point(daily_df, min_days, cost_ratio),
            splitting=F.count("split"),
        )
        final_segment_dfs.append(splits_df.filter(F.col("split").isNull()))
        if not metrics["splitting"]:
            break
        # The segment ID (`stretch`) is the number of the feature's days that precede the segment.
        id_offset = F.when(F.col("place") > F.col("split"), F.col("split")).otherwise(0)
        daily_df = splits_df.dropna(subset="split").withColumn(
            "stretch", F.col("stretch") + id_offset
        )

    return (
        reduce(lambda acc, df: acc.union(df), final_segment_dfs)
        .groupBy("fitur", "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_days"),
            F.avg("y").alias("mean_trx"),
        )
        .drop("stretch")
    )


def _with_split_point(
    daily_df: DataFrame, min_days: int, cost_ratio: Fraction
) -> DataFrame:
    """Add each day's position in its segment (``place``) and the position to ``split`` after.

    With offsets ``n * y - sum(y)``, the cost of a segment is ``sum(offset^2) / n^2``, and a split
    after ``k`` days lowers it by ``(sum of the first k offsets)^2 / (n * k * (n - k))``. The
    offsets are integers, so the threshold comparison has no rounding error at the boundary.
    """
    segment_window = Window.partitionBy("fitur", "stretch")
    ordered_window = segment_window.orderBy("day")
    count = F.col("count")
    position = F.col("place")
    offset = F.col("offset")
    daily_df = daily_df.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "count": F.count("*").over(segment_window),
            "offset": exact(F.col("y")) * F.count("*").over(segment_window)
            - F.sum("y").over(segment_window),
        }
    ).withColumns(
        {
            "lean": F.sum(offset).over(ordered_window),
            "cost": F.sum(offset * offset).over(segment_window),
        }
    )

    cusum_squared = F.col("lean") * F.col("lean")
    size_product = position * (count - position)
    min_gain = 1 - cost_ratio
    exceeds_min_gain = (
        min_gain.denominator * count * cusum_squared
        > min_gain.numerator * size_product * F.col("cost")
    )
    is_valid_split = (
        (position >= min_days) & (count - position >= min_days) & exceeds_min_gain
    )
    candidate = F.struct(
        (-cusum_squared.cast("double") / size_product).alias("loss"), position
    )
    best_split = F.min(F.when(is_valid_split, candidate)).over(segment_window)
    return daily_df.select(
        "fitur", "day", "y", "stretch", position, best_split["place"].alias("split")
    )
