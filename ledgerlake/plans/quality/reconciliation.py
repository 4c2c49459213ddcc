"""Row count and amount reconciliation between layers, and referential integrity checks against dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import total
from ledgerlake.functions.parsing import read_date, read_number
from ledgerlake.functions.rules import LEDGER_STATUSES, normalize_status
from ledgerlake.plans.silver.transactions import (
    HAS_REQUIRED_FIELDS,
    get_latest_versions,
)


def reconcile(raw_df: DataFrame) -> DataFrame:
    """Rows and volume per delivery date and outcome: rejected, duplicate, unknown status or in the fact.

    It works like a ledger. Every usable row is first booked as a duplicate, and each transaction's
    winning row is then transferred to its real outcome. That way the copies of an id are counted
    where they lie and never have to be ranked in one task.
    """
    parsed_columns = {
        "delivery_date": read_date("batch_date"),
        "usd": read_number("amount_usd"),
    }
    initial_df = raw_df.withColumns(parsed_columns).selectExpr(
        "delivery_date",
        "usd",
        f"IF({HAS_REQUIRED_FIELDS}, 'duplicate', 'rejected') AS outcome",
        "1 AS sign",
    )
    latest_df = get_latest_versions(raw_df).withColumns(
        parsed_columns | {"status": normalize_status("status", LEDGER_STATUSES)}
    )
    adjustments_df = latest_df.selectExpr(
        "delivery_date",
        "usd",
        "stack(2, 'duplicate', -1, IF(status = 'UNKNOWN', 'unknown_status', 'in_fact'), 1) AS (outcome, sign)",
    )
    totals_df = (
        initial_df.unionByName(adjustments_df)
        .groupBy("delivery_date", "outcome")
        .agg(
            F.expr("sum(sign) AS row_count"),
            F.when(
                F.expr("sum(IF(usd IS NULL, 0, sign)) > 0"), total("sign * usd")
            ).alias("volume_usd"),
        )
    )
    return totals_df.filter("row_count > 0")


def find_orphan_keys(
    silver_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Find customer and product ids that are referenced by transactions but missing from the dimensions.

    Transactions are aggregated by id first, so the anti-join processes each id once.
    """
    keys_df = silver_df.unpivot(
        ["amount_usd", "transaction_date"],
        ["customer_id", "product_id"],
        "key_name",
        "key_value",
    )
    key_stats_df = keys_df.groupBy("key_name", "key_value").agg(
        F.expr("count(*) AS txn_count"),
        total("amount_usd").alias("volume_usd"),
        F.expr("min(transaction_date) AS first_date"),
        F.expr("max(transaction_date) AS last_date"),
    )
    customer_keys_df = customers_df.selectExpr(
        "'customer_id' AS key_name", "customer_id AS key_value"
    )
    dimension_keys_df = customer_keys_df.union(
        products_df.selectExpr("'product_id'", "product_id")
    ).distinct()
    return key_stats_df.join(dimension_keys_df, ["key_name", "key_value"], "left_anti")
