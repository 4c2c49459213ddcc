"""Input tables for reports and models, either read from a lake or derived from a data directory."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.defaults import BATCH_DATE
from ledgerlake.lake import Lake
from ledgerlake.plans.bronze.entities import (
    read_current_products,
    read_customer_exports,
    read_raw_rates,
)
from ledgerlake.plans.customers.dimension import build_customer_history
from ledgerlake.plans.gold.fact import build_fact, categorise_transactions
from ledgerlake.plans.silver.transactions import (
    PROVENANCE_COLUMNS,
    build_silver_transactions,
)
from ledgerlake.schemas import EVENT_FIELDS, TRANSACTION_COLUMNS
from ledgerlake.sources.inputs import read_input


class DerivedLayers:
    """Lazy DataFrames that compute each table from a data directory's raw inputs without persisting it."""

    def __init__(
        self, spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._batch_date = batch_date

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return read_input(self._spark, self._data_dir, "transactions_raw")

    @cached_property
    def raw_rates(self) -> DataFrame:
        return read_input(self._spark, self._data_dir, "fx_rates_raw")

    @cached_property
    def raw_customers(self) -> DataFrame:
        return read_input(self._spark, self._data_dir, "customers_raw")

    @cached_property
    def products(self) -> DataFrame:
        return read_input(self._spark, self._data_dir, "products_raw")

    @cached_property
    def events(self) -> DataFrame:
        return read_input(self._spark, self._data_dir, "txn_events")

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension with its full version history."""
        return build_customer_history(self.raw_customers)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver transactions without the free-text provenance columns, which no report needs to read or shuffle."""
        return build_silver_transactions(
            self.raw_transactions.drop(*PROVENANCE_COLUMNS),
            self.raw_rates,
            self._batch_date,
        )

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact(
            self.silver,
            self.customers,
            self.products,
            self._batch_date,
            self.raw_transactions,
        )

    @cached_property
    def activity(self) -> DataFrame:
        """Fact rows without customer attributes. Skips building the customer history and avoids a large join."""
        return categorise_transactions(
            self.silver, self.products, self.raw_transactions
        )


class StoredLayers:
    """The latest published versions of the same tables in a lake, so reports read only the columns they need."""

    def __init__(self, lake: Lake):
        self._lake = lake

    @cached_property
    def raw_transactions(self) -> DataFrame:
        """Transaction records accepted into the bronze layer."""
        return (
            self._lake.table("bronze_transactions").read().select(*TRANSACTION_COLUMNS)
        )

    @cached_property
    def raw_rates(self) -> DataFrame:
        return read_raw_rates(self._lake)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return read_customer_exports(self._lake)

    @cached_property
    def products(self) -> DataFrame:
        return read_current_products(self._lake)

    @cached_property
    def events(self) -> DataFrame:
        return (
            self._lake.stream_table("silver_transactions_stream")
            .read()
            .select(*EVENT_FIELDS)
        )

    @cached_property
    def customers(self) -> DataFrame:
        return self._lake.table("silver_customers").read()

    @cached_property
    def silver(self) -> DataFrame:
        return self._lake.table("silver_transactions").read()

    @cached_property
    def fact(self) -> DataFrame:
        return self._lake.table("gold_fact_transactions").read()

    @property
    def activity(self) -> DataFrame:
        return self.fact


Layers = DerivedLayers | StoredLayers


def open_layers(
    spark: SparkSession, path: str, batch_date: date = BATCH_DATE
) -> Layers:
    """Return the stored layers if ``path`` is a lake root, otherwise derive them from its raw inputs."""
    lake = Lake(spark, path)
    if lake.table("bronze_transactions").exists():
        return StoredLayers(lake)
    return DerivedLayers(spark, path, batch_date)
