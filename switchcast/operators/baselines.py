"""Time-of-day volume baselines and outlier detection for each series.

All public functions take the output of ``series.build_volume_series``. A series has about one point
per day in each slot, so group sizes grow with history length rather than transaction volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchcast.functions.numbers import exact
from switchcast.functions.timegrid import slot_of_day
from switchcast.operators.series import SERIES


def weekly_profile(points: DataFrame) -> DataFrame:
    """Compute mean, median and standard deviation per series, weekday (1 is Monday) and time slot."""
    keys = [*SERIES, "weekday", "slot"]
    # With many small groups, ranking is twice as fast as the median aggregate.
    rank_window = Window.partitionBy(keys).orderBy("y")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median_offset = (
        2 * F.row_number().over(rank_window) - F.count("*").over(full_window) - 1
    )
    return (
        points.withColumns(
            {"weekday": F.weekday(F.to_date("ds")) + 1, "slot": slot_of_day("ds")}
        )
        .withColumn("middle", F.when(F.abs(median_offset) <= 1, F.col("y")))
        .groupBy(keys)
        .agg(
            F.count("*").alias("n_points"),
            F.avg("y").alias("mean_trx"),
            F.avg("middle").alias("median_trx"),
            F.stddev_samp("y").alias("stddev_trx"),
        )
    )


def baseline_outliers(
    points: DataFrame, min_points: int = 7, threshold: float = 5
) -> DataFrame:
    """Return points over ``threshold`` median absolute deviations (MAD) from their slot's median.

    The MAD is floored at 1; otherwise any change in a constant series would be flagged.
    """
    slot_window = Window.partitionBy(*SERIES, "slot")
    residual = F.col("y") - F.col("median_trx")
    floored_mad = F.greatest("mad", F.lit(1.0))
    return (
        points.withColumn("slot", slot_of_day("ds"))
        .withColumns(
            {
                "peers": F.count("*").over(slot_window),
                "median_trx": F.median("y").over(slot_window),
            }
        )
        .filter(F.col("peers") >= min_points)
        .withColumn("mad", F.median(F.abs(residual)).over(slot_window))
        .filter(F.abs(residual) > threshold * floored_mad)
        .select(*SERIES, F.col("ds").alias("trx_date"), "y", "median_trx", "mad")
        .withColumn("score", residual / floored_mad)
    )


def clipped_baseline(points: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute the baseline volume per series and slot by sigma clipping until convergence.

    The iterations run on an array within each group's row, so they add no shuffles.
    """

    def make_state(
        inliers: Column, previous_size: Column, iterations: Column
    ) -> Column:
        fields = (
            inliers.alias("kept"),
            previous_size.alias("size_before"),
            iterations.alias("passes"),
        )
        return F.struct(*fields)

    def clip_step(state: Column, _: Column) -> Column:
        inliers = state["kept"]
        next_state = make_state(
            _sigma_clip(inliers, num_stddevs), F.size(inliers), state["passes"] + 1
        )
        return F.when(F.size(inliers) < state["size_before"], next_state).otherwise(
            state
        )

    values = F.col("values")
    final_state = F.aggregate(
        values, make_state(values, F.size(values) + 1, F.lit(0)), clip_step
    )
    inliers = F.col("kept")
    total = F.aggregate(inliers, F.lit(0.0), lambda acc, y: acc + y)
    return (
        points.groupBy(*SERIES, slot_of_day("ds").alias("slot"))
        .agg(F.collect_list("y").alias("values"))
        .select("*", F.inline(F.array(final_state)))
        .select(
            *SERIES,
            "slot",
            F.size(values).cast("long").alias("n_points"),
            F.size(inliers).cast("long").alias("n_kept"),
            (F.col("passes") - 1).alias("rounds"),
            (total / F.size(inliers)).alias("mean_trx"),
            F.array_max(inliers).alias("max_trx"),
        )
    )


def _sigma_clip(values: Column, num_stddevs: int) -> Column:
    """Keep the values within ``num_stddevs`` population standard deviations of their mean.

    The comparison uses exact integer arithmetic, so a value exactly on the threshold is kept.
    """
    count = F.size(values)

    def make_sums(total: Column, sum_of_squares: Column) -> Column:
        return F.struct(
            exact(total).alias("total"), exact(sum_of_squares).alias("squares")
        )

    def add_value(acc: Column, y: Column) -> Column:
        return make_sums(acc["total"] + y, acc["squares"] + exact(y) * y)

    def filter_inliers(sums: Column) -> Column:
        total = sums["total"]
        limit = num_stddevs**2 * (count * sums["squares"] - total * total)

        def is_inlier(y: Column) -> Column:
            scaled_deviation = exact(y) * count - total
            return scaled_deviation * scaled_deviation <= limit

        return F.filter(values, is_inlier)

    # Samuelson's inequality: all n values lie within sqrt(n - 1) standard deviations of their mean.
    clipped = F.aggregate(
        values, make_sums(F.lit(0), F.lit(0)), add_value, filter_inliers
    )
    return F.when(count - 1 <= num_stddevs**2, values).otherwise(clipped)
