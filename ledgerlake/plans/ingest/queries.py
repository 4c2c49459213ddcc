"""Ingestion jobs that use the inputs in a data directory to simulate the source systems."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.defaults import BATCH_DATE, INGEST_RUN_TIME
from ledgerlake.lake import JobScopedLake
from ledgerlake.plans.ingest.files import CsvCopy
from ledgerlake.plans.ingest.sources import (
    CSV_SOURCE_TYPE,
    DATABASE_SOURCE_TYPE,
    ingest_sources,
)
from ledgerlake.schemas import TRANSACTION_COLUMNS
from ledgerlake.sources.inputs import read_input
from ledgerlake.sources.landing import list_files, read_csv_records
from ledgerlake.sources.replay import restored_landing
from ledgerlake.sources.scratch import materialize

# Inputs that represent source system tables, as opposed to landing file lines, events and control data.
SOURCE_INPUTS = (
    "crm_customers",
    "customers_raw",
    "fx_rates_raw",
    "products_raw",
    "transactions_raw",
)


def ingest_csv_copy(
    spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Copy the landed transaction files and report copied and redirected record counts per file."""
    csv_copy = CsvCopy(JobScopedLake.scratch(spark), "bronze/ledger/transactions")
    with restored_landing(spark, data_dir, "transactions") as landing_dir:
        csv_copy.run(
            read_csv_records(
                spark, f"{landing_dir}/transactions", TRANSACTION_COLUMNS, batch_date
            )
        )
        return csv_copy.report(
            materialize(list_files(spark, f"{landing_dir}/transactions"))
        )
