from datetime import timedelta

from switchcast import schemas
from switchcast.operators.actuals import join_forecasts_to_actuals, window_actuals
from tests.support import assert_same_rows, parse_ts, forecast, make_df, trx


def test_window_boundaries_support_subsecond_precision(spark):
    second_offsets = ("09.9", "10", "10.25", "10.5", "10.75", "11")
    times = [
        parse_ts(f"{minute}:{seconds}")
        for minute in ("10:10", "10:40")
        for seconds in second_offsets
    ]
    transactions = [trx(time, amount=2**i) for i, time in enumerate(times)]
    forecasts_df = make_df(spark, schemas.FORECAST, map(forecast, times))
    actuals_df = window_actuals(
        forecasts_df, make_df(spark, schemas.TRANSACTION, transactions)
    )

    def sum_window_amount(start):
        return sum(
            row[5]
            for row in transactions
            if start <= row[1] < start + timedelta(minutes=30)
        )

    joined_df = join_forecasts_to_actuals(forecasts_df, actuals_df).select(
        "trx_date", "actual_amount"
    )
    assert_same_rows(joined_df, [(time, sum_window_amount(time)) for time in times])
