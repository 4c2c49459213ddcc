"""Test data builders with defaults, so tests specify only relevant values. All people and payments are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.plans.customers.dimension import build_customer_history
from ledgerlake.plans.gold.fact import build_fact
from ledgerlake.plans.silver.transactions import build_silver_transactions
from ledgerlake.schemas import (
    CUSTOMER_COLUMNS,
    INPUT_SCHEMAS,
    PRODUCT_COLUMNS,
    RATE_COLUMNS,
    TRANSACTION_COLUMNS,
)
from ledgerlake.sources.scratch import create_local_dataframe

DAY = date(2024, 1, 15)


def transaction(transaction_id: str | None, **values) -> dict:
    defaults = {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "product_id": "P1",
        "transaction_date": "2024-01-10",
        "transaction_ts": "2024-01-10 09:30:00",
        "amount": "100.00",
        "currency": "USD",
        "amount_usd": "100.00",
        "status": "Completed",
        "risk_flag": "0",
        "ingestion_ts": "2024-01-10 10:00:00",
    }
    return dict.fromkeys(TRANSACTION_COLUMNS) | defaults | values


def customer(customer_id: str | None, **values) -> dict:
    defaults = {
        "customer_id": customer_id,
        "email": "robin@example.org",
        "phone": "+1 555 0100",
        "date_of_birth": "1980-02-29",
        "country": "Freedonia",
        "segment": "Retail",
        "risk_rating": "Low",
        "kyc_status": "Verified",
        "updated_at": "2023-01-01 00:00:00",
    }
    return dict.fromkeys(CUSTOMER_COLUMNS) | defaults | values


def make_product(product_id: str, **values) -> dict:
    return (
        dict.fromkeys(PRODUCT_COLUMNS)
        | {"product_id": product_id, "category": "Payments"}
        | values
    )


def rate(currency: str | None, day: str, value: str, **values) -> dict:
    return (
        dict.fromkeys(RATE_COLUMNS)
        | {"quote_currency": currency, "rate_date": day, "exchange_rate": value}
        | values
    )


def event(
    event_id: str | None, event_ts: str = "2024-01-10T09:30:00", **values
) -> dict:
    defaults = {
        "customer_id": "C1",
        "product_id": "P1",
        "amount": 5.0,
        "amount_usd": 5.0,
        "currency": "USD",
    }
    return (
        defaults
        | {"event_id": event_id, "event_ts": event_ts, "status": "Completed"}
        | values
    )


def make_raw_input(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with the named raw input's schema, filling omitted columns with nulls."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    return create_local_dataframe(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def make_fact(
    spark: SparkSession, *transactions: Mapping, customers: Iterable[Mapping] = ()
) -> DataFrame:
    """Build fact rows from raw transactions, with one known product and no exchange rates."""
    silver_df = build_silver_transactions(
        make_raw_input(spark, "transactions_raw", *transactions),
        make_raw_input(spark, "fx_rates_raw"),
        DAY,
    )
    customer_history = build_customer_history(
        make_raw_input(
            spark, "customers_raw", *({"snapshot_date": DAY} | row for row in customers)
        )
    )
    return build_fact(
        silver_df,
        customer_history,
        make_raw_input(spark, "products_raw", make_product("P1")),
        DAY,
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, schema: str, rows: Iterable[tuple]
) -> list:
    """Evaluate the expression for each row and return the results in input order."""
    return (
        create_local_dataframe(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def to_csv_line(row: Mapping) -> str:
    return ",".join(value or "" for value in row.values())


def write_landing_csv(
    path: Path, first_row: Mapping, *other_rows: Mapping | str
) -> None:
    """Write a CSV file with a header. String rows are written verbatim to allow malformed records."""
    lines = [
        ",".join(first_row),
        *(
            row if isinstance(row, str) else to_csv_line(row)
            for row in (first_row, *other_rows)
        ),
    ]
    write_landing_lines(path, *lines)


def write_landing_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")


def write_landing_exports(landing_dir: Path) -> None:
    """Write landing CSV files for one customer, one product and one FX rate."""
    write_landing_csv(
        landing_dir / "customers" / "customers_2024-01-01.csv", customer("C1")
    )
    write_landing_csv(
        landing_dir / "products" / "products_2024-01-01.csv", make_product("P1")
    )
    write_landing_csv(
        landing_dir / "fx_rates" / "fx_rates_2024-01-01.csv",
        rate("EUR", "2024-01-01", "0.8"),
    )
