from datetime import date, datetime

from ledgerlake.plans.customers.dimension import (
    DimensionCounts,
    upsert_customer_dimension,
    build_customer_history,
)
from ledgerlake.plans.customers.drift import detect_crm_drift
from tests.builders import DAY, customer, make_raw_input
from tests.comparison import collect_rows


def make_customer_snapshot(spark, snapshot_date, *customers):
    return make_raw_input(
        spark,
        "customers_raw",
        *(row | {"snapshot_date": snapshot_date} for row in customers)
    )


def test_new_version_is_created_only_when_normalized_tracked_value_changes(spark, lake):
    initial_rows = [
        customer("rerated"),
        customer("moved"),
        customer("reworded", annual_income_usd="1000"),
        customer("gone"),
    ]
    updated_rows = [
        customer("rerated", risk_rating="High"),
        customer("moved", country="Sylvania"),
        customer("reworded", annual_income_usd="1e3", segment=" Retail "),
    ]
    assert upsert_customer_dimension(
        lake, make_customer_snapshot(spark, date(2024, 1, 1), *initial_rows), DAY
    ) == DimensionCounts(4, 4)
    assert upsert_customer_dimension(
        lake, make_customer_snapshot(spark, DAY, *updated_rows), DAY
    ) == DimensionCounts(5, 4)


def test_raw_pii_is_not_stored(spark, lake):
    raw_customer = customer("C1")
    upsert_customer_dimension(
        lake, make_customer_snapshot(spark, DAY, raw_customer), DAY
    )
    stored_text = repr(collect_rows(lake.table("silver_customers").read()))
    assert not [
        column
        for column in ("email", "phone", "date_of_birth")
        if raw_customer[column] in stored_text
    ]


def test_drift_at_or_before_watermark_requires_full_load(spark):
    watermark = datetime(2024, 1, 14)
    base_attributes = {
        "segment": "Retail",
        "risk_rating": "Low",
        "kyc_status": "Verified",
    }
    crm_df = make_raw_input(
        spark,
        "crm_customers",
        base_attributes | {"customer_id": "equal"},
        base_attributes
        | {"customer_id": "missed", "risk_rating": "High", "updated_at": watermark},
        base_attributes
        | {"customer_id": "new", "updated_at": watermark.replace(microsecond=1)},
    )
    drift_df = detect_crm_drift(
        crm_df,
        build_customer_history(
            make_customer_snapshot(spark, DAY, customer("equal"), customer("missed"))
        ),
        watermark,
    )
    assert collect_rows(drift_df.drop("updated_at")) == [
        ("missed", "outdated", "risk_rating", True),
        ("new", "missing", None, False),
    ]
