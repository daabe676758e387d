from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from switchcast.clock import RunClock
from switchcast.functions import timegrid
from tests.support import parse_ts, make_df, collect_rows

# Bucket boundaries, a DST gap and overlap in the test session's time zone, and extreme years.
TIMES = [
    parse_ts(text)
    for text in (
        "14:30",
        "14:29:59.999999",
        "2023-12-31 23:59:59.5",
        "2023-03-12 02:45",
        "2023-11-05 01:45",
        "1969-12-31 23:59:59.5",
        "1582-10-10 00:01",
        "9999-12-31 23:59:59",
    )
]


def floor_time(ts: datetime, minutes: int) -> datetime:
    return ts.replace(minute=ts.minute // minutes * minutes, second=0, microsecond=0)


@given(
    st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)),
    st.sampled_from([1, 15, 30, 60]),
)
def test_cutoff_is_start_of_current_bucket(as_of, minutes):
    cutoff = RunClock(as_of, minutes).cutoff
    assert cutoff == floor_time(as_of, minutes) == RunClock(cutoff, minutes).cutoff


@pytest.mark.parametrize("minutes", [0, -30, 7, 45, 120])
def test_bucket_width_must_divide_an_hour(minutes):
    with pytest.raises(ValueError, match="divide 60"):
        RunClock(parse_ts("10:00"), minutes)


def test_rejects_timezone_aware_as_of():
    with pytest.raises(ValueError, match="no zone"):
        RunClock(datetime(2024, 1, 30, tzinfo=UTC))


@pytest.mark.parametrize(
    ("as_of", "last", "points"),
    [("00:00", "00:30", 2), ("14:47:10", "15:00", 31), ("23:59:59", "2024-01-31", 49)],
)
def test_grid_runs_from_midnight_to_one_bucket_past_the_cutoff(
    spark, as_of, last, points
):
    clock = RunClock(parse_ts(as_of))
    grid = (
        spark.range(1)
        .select(timegrid.time_grid(clock.midnight, clock.horizon))
        .first()[0]
    )
    assert (grid[0], grid[-1], len(grid)) == (parse_ts("00:00"), parse_ts(last), points)


def test_grid_is_empty_when_end_precedes_start(spark):
    assert (
        spark.range(1)
        .select(timegrid.time_grid(parse_ts("10:00"), parse_ts("09:30")))
        .first()[0]
        == []
    )


@pytest.mark.parametrize("minutes", [10, 30])
def test_bucketing_functions_agree_regardless_of_time_zone(spark, minutes):
    buckets_df = make_df(spark, "t timestamp_ntz", [(ts,) for ts in TIMES]).select(
        "t",
        timegrid.time_bucket("t", minutes).alias("window"),
        timegrid.floor_time("t", timedelta(minutes=minutes)).alias("floor"),
        timegrid.bucket_start(timegrid.bucket_number("t", minutes), minutes).alias(
            "number"
        ),
    )
    assert sorted(collect_rows(buckets_df)) == sorted(
        (t, *[floor_time(t, minutes)] * 3) for t in TIMES
    )


def test_formatting_and_instant_round_trip_preserve_wall_clock_time(spark):
    converted_df = make_df(spark, "t timestamp_ntz", [(ts,) for ts in TIMES]).select(
        timegrid.format_time("t"), timegrid.from_instant(timegrid.to_instant("t"))
    )
    assert collect_rows(converted_df) == [
        (str(t.replace(microsecond=0)), t) for t in TIMES
    ]


@pytest.mark.parametrize(
    "days",
    [[], [None], [date(2023, 12, 31), date(2024, 1, 29), date(2024, 1, 30), date.max]],
)
def test_day_filter_matches_given_days_and_is_null_safe(spark, days):
    timestamps = [*TIMES, parse_ts("2024-01-01"), None]
    df = make_df(spark, "t timestamp_ntz", [(ts,) for ts in timestamps])
    result_df = df.select(F.col("t"), timegrid.is_on_days("t", days).alias("chosen"))
    assert collect_rows(result_df) == [
        (ts, (ts and ts.date()) in days) for ts in timestamps
    ]
