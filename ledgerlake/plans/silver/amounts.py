"""Derived views of the monetary columns in silver transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.functions.money import convert, difference, percent_of
from ledgerlake.functions.parsing import read_number
from ledgerlake.functions.rules import concat_matching_names
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.plans.silver.transactions import MONEY_COLUMNS


def fill_missing_amounts(silver_df: DataFrame) -> DataFrame:
    """Fill null monetary columns with 0 and list them in ``defaulted_fields`` to distinguish them from actual zeros."""
    defaulted_fields = concat_matching_names(
        {name: f"{name} IS NULL" for name in MONEY_COLUMNS}
    ).alias("defaulted_fields")
    return silver_df.select("transaction_id", *MONEY_COLUMNS, defaulted_fields).fillna(
        0.0, list(MONEY_COLUMNS)
    )


def compute_list_price_fees(silver_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute each transaction's fee and net amount at list price, and the difference from the fee charged.

    ``list_net_usd`` converts the fee before subtracting it. ``list_net_unconverted`` subtracts the
    local-currency fee from the USD amount, for reconciliation with legacy reports that did the same.
    """
    prices_df = products_df.select(
        "product_id", read_number("fee_percentage").alias("fee_percentage")
    )
    fees_df = (
        lookup_join(silver_df, prices_df, ["product_id"], spread_by="transaction_id")
        .withColumn("list_fee", percent_of("amount", "fee_percentage"))
        .withColumn("list_fee_usd", convert("list_fee", "fx_rate"))
    )
    return fees_df.select(
        "transaction_id",
        "fee_percentage",
        "list_fee",
        "list_fee_usd",
        difference("amount_usd_fx_adjusted", "list_fee_usd").alias("list_net_usd"),
        difference("amount_usd_fx_adjusted", "list_fee").alias("list_net_unconverted"),
        difference("fee_charged", "list_fee").alias("fee_difference"),
    )
