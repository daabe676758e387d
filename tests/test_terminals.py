from switchcast import schemas
from switchcast.operators.terminals import detect_excess_failures
from tests.support import assert_same_rows, make_df, trx


def test_flags_isolated_terminal_failures_but_not_shared_outage(spark):
    isolated_failures = [trx(f"0{n % 5}:00", "91", terminal=99) for n in range(100)]
    successes = [trx("12:00", terminal=n % 10) for n in range(500)]
    outage_failures = [trx("13:00", "91", terminal=n % 10) for n in range(200)]
    flagged_df = detect_excess_failures(
        make_df(
            spark, schemas.TRANSACTION, isolated_failures + successes + outage_failures
        )
    )
    assert_same_rows(flagged_df.select("terminal_id", "system_failures"), [(99, 100)])
