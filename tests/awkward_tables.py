"""Generate a small synthetic test dataset made up mostly of edge cases."""

from __future__ import annotations

import base64
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import parse_ts, config, forecast, total, trx, write_tables

LONG_NAME = "é" * 49 + "😀"
FEATURES = ["cash"] * 6 + [
    "CASH",
    "cash ",
    "",
    None,
    "o'neil",
    LONG_NAME + "a",
    LONG_NAME + "b",
]
CODES = ["00"] * 5 + ["91", "91", "Q1", "68", "q1", "00 ", "0", "", "51", None]
OUTCOMES = ["sukses", "sukses", "gagal_sistem", "gagal_bisnis"]
AMOUNTS = [None, 0, "-5.25", "0.01", 100, 100, 2500, "999999999.99"]
MESSAGE_TYPES = [210] * 8 + [200, 420, None]

HALF_HOUR = timedelta(minutes=30)
MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)


def _generate_transactions(choice) -> list[tuple]:
    offsets = [0 * MICROSECOND, MICROSECOND, -MICROSECOND] + [
        timedelta(minutes=m) for m in (5, 7, 10, 15, 20, 25)
    ]
    delays = [0 * MICROSECOND] * 4 + [
        timedelta(minutes=5),
        -HALF_HOUR,
        DAY,
        DAY + MICROSECOND,
        3 * HALF_HOUR,
    ]
    rows = []
    for trx_id in range(1, 4000):
        event_time = (
            parse_ts("2024-01-26") + choice(range(5 * 48)) * HALF_HOUR + choice(offsets)
        )
        received_at = min(event_time + choice(delays), parse_ts("23:40"))
        for delivery in range(choice([1, 1, 1, 1, 2])):
            payload = (
                choice(CODES),
                choice(AMOUNTS),
                choice(FEATURES),
                choice(MESSAGE_TYPES),
                choice([None, 1, 2, 3]),
            )
            arrival_time = received_at - delivery * choice(
                [MICROSECOND, 20 * HALF_HOUR]
            )
            rows += [trx(event_time, *payload, arrival_time, trx_id)] * choice(
                [1, 1, 1, 3]
            )
    invalid_times = [
        None,
        "1969-12-31 23:59:59.5",
        "1700-01-01 00:10",
        "2000-01-01",
        "2031-01-01",
    ]
    in_dst_gap = "2023-03-12 02:45"
    next_midnight = "2024-01-31"
    edge_case_times = [*invalid_times, in_dst_gap, next_midnight, "2024-01-20"]
    for i, event_time in enumerate(edge_case_times):
        rows.append(trx(event_time, received="2024-01-26 01:00", trx_id=5000 + i))
        rows.append(trx(event_time, "91", received="2024-01-30 01:00", trx_id=5000 + i))
    return rows


def _summary(
    choice, start_date: str, num_days: int, num_rows: int, with_nulls: bool = False
) -> list[tuple]:
    def maybe_null(value):
        return choice([value] * 30 + [None]) if with_nulls else value

    rows = []
    for _ in range(num_rows):
        day_offset = choice(range(num_days))
        trx_date = (
            parse_ts(start_date)
            + day_offset * DAY
            + choice([0, 1, 2, 17, 29, 30, 47]) * HALF_HOUR
        )
        trx_date += choice([0 * MICROSECOND] * 20 + [MICROSECOND, timedelta(minutes=7)])
        volume = choice([1, 2, 2, 3, 3, 3, 4, 5, 0, -1] * 4 + [400]) * (
            1 if day_offset < 12 else 20
        )
        feature = choice(FEATURES)
        rows += [
            total(
                maybe_null(trx_date),
                maybe_null(volume),
                choice(AMOUNTS),
                feature and feature[:50],
                maybe_null(choice([210, 210, 210, 420])),
                choice(CODES),
                maybe_null(choice(OUTCOMES)),
            )
        ] * choice([1, 1, 1, 2])
    return rows


def _generate_configs(choice) -> list[tuple]:
    valid_metrics = [
        "['total_trx']",
        '["total_trx","total_amount"]',
        " [ 'total_amount' ]\n",
    ]
    edge_case_metrics = [
        None,
        "[]",
        "['total_trx','total_trx']",
        "['fee']",
        "[1]",
        "[null]",
        "['total_trx'] x",
    ]
    return [
        config(
            config_id,
            choice(valid_metrics * 5 + edge_case_metrics),
            choice([*FEATURES, LONG_NAME, "absent"]),
            choice(MESSAGE_TYPES),
            choice([*OUTCOMES * 3, None]),
            choice([None] * 30 + ["SELECT * FROM summary_h1 WHERE fitur = '{fitur}'"]),
            choice(["trx_date"] * 12 + ["tanggal", None]),
            choice(["Y"] * 12 + ["y", "Y ", "N", None]),
        )
        for config_id in range(-5, 120)
    ]


def _generate_forecasts(choice) -> list[tuple]:
    values = [0.4, 1.0, 1.0, 12.0, 30.0, 0.0, -1.0, None, math.nan, math.inf]
    rows_by_key = {}
    for _ in range(1500):
        trx_date = parse_ts("2024-01-26") + choice(range(5 * 48 + 2)) * HALF_HOUR
        trx_date += choice(
            [0 * MICROSECOND] * 6
            + [MICROSECOND, timedelta(minutes=7), timedelta(minutes=10)]
        )
        feature = choice(["cash", "cash", "cash ", "", LONG_NAME, "gone"])
        outcome = choice(OUTCOMES)
        row = forecast(
            trx_date,
            choice(values),
            choice(values),
            feature,
            choice([210, 210, 420]),
            outcome,
        )
        rows_by_key[trx_date, feature, outcome] = row
    return list(rows_by_key.values())


def _generate_import_lines(choice) -> list[tuple]:
    timestamps = ["2023-12-20 08:30:00"] * 9 + [
        " 1753-01-01 00:00:00 ",
        "2023-03-12 02:30:00",
    ]
    timestamps += [
        "1752-12-31 23:59:59",
        "2023-02-29 00:00:00",
        "2023-12-20 24:00:00",
        "2023-12-20",
    ]
    timestamps += [
        "2023-12-20T08:30:00",
        "2023-12-20 08:30:00\n",
        "2023-12-20 08:30:00.5",
        "  ",
        None,
    ]
    integers = ["210"] * 12 + [
        " 0210 ",
        "-0",
        " " * 60 + "7",
        "2147483648",
        "-9223372036854775808",
    ]
    integers += ["9223372036854775808", "+1", "1.0", "1e3", "٣", "\t1", "", None]
    amounts = ["12.5"] * 8 + [None, "-0.01", "9" * 26 + ".99"]
    amounts += ["9" * 27, "1.234", ".5", "5.", "", "nan"]
    return [
        (
            line_number,
            *map(choice, (FEATURES, timestamps, CODES, integers, amounts, integers)),
        )
        for line_number in range(600)
    ]


def _generate_reports(choice) -> list[tuple]:
    texts = ["", ":", "a:b", ":é::😀:", " a : b "]
    base64_values = [base64.b64encode(text.encode()).decode() for text in texts]
    base64_values += [None, "YQ", "YQ=", "Y===", "====", "YQ==YQ==", "YQ= ", "YQ==\n"]
    base64_values += ["/w==", "7aCA", "YQ-_"]
    timestamps = [
        None,
        parse_ts("10:00:00.999999"),
        parse_ts("1969-12-31 23:59:59.5"),
        parse_ts("2023-03-12 02:30:00.25"),
    ]
    timestamps += [
        datetime(1752, 12, 31, 23, 59, 59, 999999),
        datetime(1753, 1, 1),
        datetime(1, 1, 1),
    ]
    return [
        (
            report_id,
            choice([None, 1]),
            choice(timestamps),
            choice(
                [
                    None,
                    date(1752, 12, 31),
                    date(1753, 1, 1),
                    date(1, 1, 1),
                    date(2024, 1, 1),
                ]
            ),
            choice(FEATURES),
            choice([None, math.nan, 0.5, -math.inf]),
            choice([None, True, False]),
            choice([None, [], [None], ["jam", 'a "b"', "x" * 80]]),
            choice(
                [
                    None,
                    {"model": None, "firmware": "1"},
                    {"model": "é", "firmware": "2"},
                ]
            ),
            choice(base64_values),
        )
        for report_id in range(200)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    choice = random.Random(seed).choice
    setting_names = [
        "alert_ratio",
        "alert_ratio",
        "ALERT_RATIO",
        "alert_ratio ",
        "owner",
        None,
    ]
    return write_tables(
        output_dir,
        atm_transaction=_generate_transactions(choice),
        summary_daily=_summary(choice, "2024-01-01", 27, 5000, with_nulls=True),
        summary_h1=_summary(choice, "2024-01-27", 2, 100),
        summary_realtime=_summary(choice, "2024-01-28", 3, 200),
        forecast_config=_generate_configs(choice),
        forecast_store=_generate_forecasts(choice),
        job_settings=[
            (seq, choice(FEATURES), choice(setting_names), choice([None, "", str(seq)]))
            for seq in range(80)
        ],
        summary_import=_generate_import_lines(choice),
        terminal_status=_generate_reports(choice),
    )
