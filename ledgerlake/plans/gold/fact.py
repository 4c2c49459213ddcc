"""The star schema's fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerlake.operators.lookup import fits_broadcast, lookup_join
from ledgerlake.plans.customers.dimension import get_current_versions
from ledgerlake.sources.scratch import materialize

# Silver columns passed through to the fact table unchanged.
_PASSTHROUGH_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "amount_usd",
    "amount_usd_fx_adjusted",
    "fee_charged",
    "net_amount_usd",
    "transaction_date",
    "transaction_ts",
    "txn_year",
    "txn_month",
    "txn_hour",
    "currency",
    "channel",
    "status_clean",
    "is_completed",
    "is_failed",
    "is_international",
    "amount_band",
    "risk_flag",
    "anomaly_score",
)


def categorise_transactions(
    silver: DataFrame, products: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Drop unknown-status transactions and look up the product category, falling back to the transaction's own."""
    valid = silver.filter("status_clean <> 'UNKNOWN'")
    categories = products.selectExpr("product_id", "category")
    joined = lookup_join(
        valid,
        categories,
        ["product_id"],
        spread_by="transaction_id",
        traffic=key_source,
    )
    return joined.selectExpr(
        *_PASSTHROUGH_COLUMNS,
        "country",
        "coalesce(category, product_category) AS product_category",
    )


def build_fact(
    silver: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    batch_date: date,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Enrich the output of :func:`categorise_transactions` with current customer attributes.

    Transactions with no matching customer are kept and fall back to the transaction's country.
    ``key_source`` is passed to :func:`~ledgerlake.operators.lookup.lookup_join` as ``traffic``.
    """
    profiles = get_current_versions(customers).selectExpr(
        "customer_id", "segment", "risk_rating", "country AS home"
    )
    if not fits_broadcast(profiles):
        # Spark's size estimate includes expired versions and long tokens. The actual size may allow a broadcast join.
        profiles = materialize(profiles)
    transactions = categorise_transactions(silver, products, key_source)
    return lookup_join(
        transactions,
        profiles,
        ["customer_id"],
        spread_by="transaction_id",
        traffic=key_source,
    ).selectExpr(
        *_PASSTHROUGH_COLUMNS,
        "coalesce(segment, 'Unknown') AS customer_segment",
        "coalesce(risk_rating, 'Unknown') AS customer_risk_rating",
        "coalesce(home, country) AS customer_country",
        "product_category",
        f"'{batch_date}' AS gold_batch_date",
    )
