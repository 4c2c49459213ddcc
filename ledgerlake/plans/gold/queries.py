"""Gold layer jobs that run against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.defaults import BATCH_DATE, DELIVERY_START
from ledgerlake.lake import Lake, JobScopedLake
from ledgerlake.plans.bronze.entities import write_entity
from ledgerlake.plans.customers.dimension import upsert_customer_dimension
from ledgerlake.plans.gold import aggregates
from ledgerlake.plans.layers import Layers, open_layers
from ledgerlake.plans.silver import jobs as silver_jobs
from ledgerlake.plans.silver.transactions import split_by_batch_date
from ledgerlake.session import run_concurrently, map_concurrently


def quarter_weekend_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday KPIs by quarter and channel."""
    return aggregates.weekend_kpi(open_layers(spark, data_dir).activity)


def customer_value_churn(
    spark: SparkSession, data_dir: str, as_of_date: date = BATCH_DATE
) -> DataFrame:
    """Assign each customer a value tier by lifetime volume and a churn risk by days of inactivity."""
    return aggregates.customer_value(open_layers(spark, data_dir).activity, as_of_date)


def top_customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by completed volume for each month and segment."""
    return aggregates.top_customers(open_layers(spark, data_dir).fact)


def _write_silver_tables(
    lake: Lake, layers: Layers, raw_transactions: DataFrame, batch_date: date
) -> None:
    """Write the transaction, customer and product tables that the gold layer is built from."""
    run_concurrently(
        lake.spark,
        lambda: silver_jobs.rebuild(
            lake, raw_transactions, layers.raw_rates, batch_date
        ),
        lambda: upsert_customer_dimension(lake, layers.raw_customers, batch_date),
        lambda: write_entity(lake, "products", layers.products, batch_date),
    )
