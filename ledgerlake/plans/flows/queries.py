"""Entry points that run the end-to-end pipelines on the files archived in a data directory."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.defaults import BATCH_DATE, INGEST_RUN_TIME
from ledgerlake.lake import Lake, JobScopedLake
from ledgerlake.plans.bronze.entities import ENTITY_COLUMNS, write_entity
from ledgerlake.plans.customers.dimension import upsert_customer_dimension
from ledgerlake.plans.flows import gated
from ledgerlake.plans.flows.census import audit_catalog_tables
from ledgerlake.plans.flows.live_tables import refresh_live_tables
from ledgerlake.plans.layers import open_layers
from ledgerlake.session import run_concurrently
from ledgerlake.sources.inputs import read_input
from ledgerlake.sources.replay import restored_landing
from ledgerlake.streaming.layer import run_streaming_layer


def live_tables_refresh(
    spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Refresh the three live tables from the ledger export and return daily transaction counts and volume."""
    lake = JobScopedLake.scratch(spark)
    with restored_landing(spark, data_dir, "ledger") as landing:
        refresh_live_tables(lake, f"{landing}/ledger", batch_date, multi_line=True)
    return lake.table("gold_kpis_live").read()


def quality_gated_refresh(
    spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Refresh silver and gold twice: drop invalid amounts, then allow them into silver so gold's quality gate fails."""
    layers = open_layers(spark, data_dir)
    lake = JobScopedLake.scratch(spark)
    run_concurrently(
        spark,
        lambda: upsert_customer_dimension(lake, layers.raw_customers, batch_date),
        lambda: write_entity(lake, "products", layers.products, batch_date),
    )
    sources = {
        "bronze_transactions": layers.raw_transactions,
        "bronze_fx_rates": layers.raw_rates,
    }
    for action in ("drop", "warn"):
        gated.refresh(
            lake,
            gated.define_silver_to_gold_tables(batch_date, bad_amounts=action),
            sources,
        )
    return gated.refresh_log(lake).read().drop("built_from", "rules")
