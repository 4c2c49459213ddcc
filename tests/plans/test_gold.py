"""Test gold-layer metrics against hand-calculated values."""

from ledgerlake.plans.gold import aggregates
from ledgerlake.plans.risk.monitoring import compute_weekly_trend
from tests.builders import DAY, customer, make_fact, transaction
from tests.comparison import collect_rows


def test_unmatched_customers_and_products_fall_back_to_transaction_attributes(spark):
    txn_attributes = {"country": " Sylvania", "product_category": "Cards"}
    fact_df = make_fact(
        spark,
        transaction("known", **txn_attributes),
        transaction("stranger", customer_id="c1", product_id=None, **txn_attributes),
        transaction("unknown status", status="Completed "),
        customers=[customer("C1", risk_rating=None)],
    )
    columns = (
        "transaction_id",
        "customer_segment",
        "customer_risk_rating",
        "customer_country",
        "product_category",
    )
    assert collect_rows(fact_df, *columns) == [
        ("known", "Retail", "Unknown", "Freedonia", "Payments"),
        ("stranger", "Unknown", "Unknown", " Sylvania", "Cards"),
    ]


def test_daily_kpi_counts_all_statuses_and_averages_non_null_amounts(spark):
    fact_df = make_fact(
        spark,
        transaction("T1", amount_usd="0.10"),
        transaction("T2", amount_usd="0.20", status="Failed", customer_id="C2"),
        transaction("T3", amount_usd="n/a", status="Pending"),
    )
    (kpi_row,) = collect_rows(aggregates.daily_kpi(fact_df))
    assert kpi_row[5:] == (3, 1, 1, 0.3, 0.15, 2, 33.33)


def test_volume_exactly_at_threshold_keeps_lower_risk_level(spark):
    one_cent_txns = [transaction(f"T{i}", amount_usd="0.01") for i in range(7)]
    fact_df = make_fact(
        spark, transaction("large", amount_usd="49999.93"), *one_cent_txns
    )
    assert collect_rows(
        aggregates.customer_360(fact_df), "total_volume", "risk_level"
    ) == [(50000.0, "LOW")]


def test_customer_without_transaction_dates_has_high_churn_risk(spark):
    fact_df = make_fact(
        spark,
        transaction("T1"),
        transaction("T2", customer_id="C2", transaction_date="?", amount_usd="?"),
    )
    rows = collect_rows(
        aggregates.customer_value(fact_df, DAY),
        "customer_id",
        "lifetime_value_usd",
        "churn_risk",
    )
    assert rows == [("C1", 100.0, "LOW"), ("C2", 0.0, "HIGH")]


def test_volume_ties_are_broken_by_customer_id(spark):
    fact_df = make_fact(
        spark,
        *(transaction(customer_id, customer_id=customer_id) for customer_id in "cBa"),
        transaction("T", amount_usd="101"),
    )
    assert collect_rows(
        aggregates.top_customers(fact_df, 3), "volume_rank", "customer_id"
    ) == [(1, "C1"), (2, "B"), (3, "a")]


def test_weekly_trend_window_spans_calendar_days_not_rows(spark):
    flags_by_date = {
        "2024-01-01": "1",
        "2024-01-07": "0",
        "2024-01-08": "0",
        "2024-01-22": "1",
    }
    fact_df = make_fact(
        spark,
        *(
            transaction(day, transaction_date=day, risk_flag=flag)
            for day, flag in flags_by_date.items()
        ),
    )
    trend_df = compute_weekly_trend(aggregates.risk_dashboard(fact_df))
    assert collect_rows(
        trend_df,
        "STRING(transaction_date)",
        "txns_7d",
        "risk_rate_7d",
        "previous_rate_7d",
    ) == [
        ("2024-01-01", 1, 100.0, None),
        ("2024-01-07", 2, 50.0, None),
        ("2024-01-08", 2, 0.0, 100.0),
        ("2024-01-22", 1, 100.0, None),
    ]
