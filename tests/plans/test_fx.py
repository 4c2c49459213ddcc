from datetime import date

from ledgerlake.plans.fx.rates import get_daily_rates, with_rate_as_of
from ledgerlake.sources.scratch import create_local_dataframe
from tests.builders import DAY, rate, make_raw_input
from tests.comparison import collect_rows


def test_invalid_rate_does_not_override_valid_rate(spark):
    raw_df = make_raw_input(
        spark,
        "fx_rates_raw",
        rate("EUR", "2024-01-05", "0.9"),
        rate(" eur", "2024-01-05", "0.8", ingestion_ts="2024-01-05 18:00:00"),
        rate("EUR", "2024-01-05", "0", ingestion_ts="2024-01-05 19:00:00"),
        rate("EUR", "2024-01-08", "n/a"),
    )
    assert collect_rows(get_daily_rates(raw_df)) == [("EUR", date(2024, 1, 5), 0.8, 1)]


def test_as_of_join_forward_fills_indefinitely_and_ignores_future_rates(spark):
    raw_df = make_raw_input(
        spark,
        "fx_rates_raw",
        rate("EUR", "2023-01-31", "1"),
        rate("EUR", "2023-05-02", "2"),
    )
    expected = {
        ("EUR", date(2023, 1, 30)): None,
        ("EUR", date(2023, 1, 31)): 1.0,
        ("EUR", date(2023, 3, 15)): 1.0,
        ("EUR", date(2023, 5, 1)): 1.0,
        ("EUR", date(2023, 5, 2)): 2.0,
        ("EUR", date.max): 2.0,
        ("EUR", None): None,
        ("XXX", DAY): None,
        (None, DAY): None,
    }
    joined_df = with_rate_as_of(
        create_local_dataframe(spark, expected, "currency string, day date"),
        get_daily_rates(raw_df),
        "day",
    )
    assert joined_df.count() == len(expected)
    assert {
        row[:2]: row[2] for row in collect_rows(joined_df, "currency", "day", "fx_rate")
    } == expected
