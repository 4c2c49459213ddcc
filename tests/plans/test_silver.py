from datetime import date

import pytest
from ledgerlake.plans.silver import jobs
from ledgerlake.plans.silver.amounts import compute_list_price_fees
from ledgerlake.plans.silver.transactions import build_silver_transactions
from tests.builders import DAY, make_product, rate, make_raw_input, transaction
from tests.comparison import collect_rows

LATER_TIMESTAMP = "2024-01-12 00:00:00"


@pytest.fixture
def rates(spark):
    return make_raw_input(
        spark,
        "fx_rates_raw",
        rate("EUR", "2024-01-05", "0.5"),
        rate("EUR", "2024-01-12", "0.8"),
    )


def ledger(spark, *rows):
    return make_raw_input(spark, "transactions_raw", *rows)


def test_dedup_keeps_latest_valid_record_and_breaks_ties_lexicographically(
    spark, rates
):
    raw_df = ledger(
        spark,
        transaction("corrected", amount="1", ingestion_ts=LATER_TIMESTAMP),
        transaction("corrected", amount="2"),
        transaction("corrected", amount="3", ingestion_ts="tomorrow"),
        transaction("tied", amount="10"),
        transaction("tied", amount="9"),
        transaction(
            "tied", amount="99", customer_id=None, ingestion_ts=LATER_TIMESTAMP
        ),
    )
    assert collect_rows(
        build_silver_transactions(raw_df, rates, DAY), "transaction_id", "amount"
    ) == [("corrected", 1.0), ("tied", 9.0)]


def test_fx_conversion_uses_latest_rate_and_defaults_to_one(spark, rates):
    raw_df = ledger(
        spark,
        transaction("T1", currency=" eur", amount="0.02"),
        transaction("T2", currency="XXX"),
    )
    converted_rows = collect_rows(
        build_silver_transactions(raw_df, rates, DAY),
        "currency",
        "fx_rate",
        "amount_usd_fx_adjusted",
    )
    assert converted_rows == [("EUR", 0.8, 0.03), ("XXX", 1.0, 100.0)]


def test_list_price_fee_is_converted_before_subtraction(spark, rates):
    silver_df = build_silver_transactions(
        ledger(spark, transaction("T1", currency="EUR", fee_charged="2.10")), rates, DAY
    )
    fees_df = compute_list_price_fees(
        silver_df,
        make_raw_input(spark, "products_raw", make_product("P1", fee_percentage="2")),
    )
    assert collect_rows(fees_df) == [("T1", 2.0, 2.0, 2.5, 122.5, 123.0, 0.1)]


def test_rebuild_row_counts_reconcile(spark, lake, rates):
    raw_df = ledger(
        spark,
        transaction("T1"),
        transaction("T1"),
        transaction("T2", amount_usd="-1"),
        transaction(None),
    )
    assert jobs.rebuild(lake, raw_df, rates, DAY) == jobs.SilverLoadResult(
        4, 1, 1, 2, {"no_negative_amounts": 1}
    )


def test_upsert_logs_old_and_new_dates_of_corrected_transaction(spark, lake, rates):
    jobs.rebuild(
        lake,
        ledger(
            spark, transaction("T1", transaction_date="2023-06-01"), transaction("T2")
        ),
        rates,
        DAY,
    )
    batch_df = ledger(
        spark,
        transaction("T1", transaction_date="unknown", ingestion_ts=LATER_TIMESTAMP),
        transaction("T2"),
    )
    jobs.upsert_batch(lake, batch_df, rates, DAY)

    lake.register(lake.table("silver_transactions"))
    merged_rows = collect_rows(
        lake.view("silver_transactions"),
        "transaction_id",
        "transaction_date",
        "merge_action",
    )
    assert merged_rows == [("T1", None, "UPDATED"), ("T2", date(2024, 1, 10), None)]
    assert jobs.get_dates_changed_since(lake, 1) == {date(2023, 6, 1), None}
    assert jobs.get_dates_changed_since(lake, 2) == set()


def test_upsert_rewrites_only_affected_date_partition(spark, lake, rates):
    days = [f"2023-06-{day:02}" for day in range(1, 21)]
    initial_rows = [
        transaction(f"{day} {i}", transaction_date=day)
        for day in days
        for i in range(10)
    ]
    jobs.rebuild(lake, ledger(spark, *initial_rows), rates, DAY)
    original_files = set(lake.table("silver_transactions").read().inputFiles())

    assert (
        jobs.upsert_batch(
            lake,
            ledger(
                spark,
                initial_rows[0] | {"ingestion_ts": LATER_TIMESTAMP},
                initial_rows[-1],
            ),
            rates,
            DAY,
        )
        == 1
    )

    new_files = (
        set(lake.table("silver_transactions").read().inputFiles()) - original_files
    )
    assert (len(original_files), spark.read.parquet(*new_files).count()) == (20, 10)
