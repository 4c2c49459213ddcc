"""Data lake layout: a root folder with the bronze, silver and gold tables, and a catalog namespace."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import UNIFIED_PROJECTIONS, UNIFIED_VIEW, quoted
from ledgerlake.sources.filesystem import Folder
from ledgerlake.sources.journal import Journal
from ledgerlake.sources.keyed_tables import KeyedTable
from ledgerlake.sources.scratch import new_scratch_path
from ledgerlake.sources.stream_tables import StreamTable
from ledgerlake.sources.tables import Table

_MONTH_PARTITION_COLUMNS = ("txn_year", "txn_month")
_DAY_PARTITION_COLUMNS = (*_MONTH_PARTITION_COLUMNS, "txn_day")

# Partition columns, chosen so that jobs rewrite only the affected data. Other tables are unpartitioned.
PARTITION_COLUMNS = {
    "bronze_transactions": ("year", "month", "day"),
    "bronze_quarantine": ("bronze_batch_date",),
    "bronze_customers": ("bronze_batch_date",),
    "bronze_customer_changes": ("bronze_batch_date",),
    "bronze_products": ("bronze_batch_date",),
    "bronze_fx_rates": ("bronze_batch_date",),
    "silver_transactions": _DAY_PARTITION_COLUMNS,
    "silver_transaction_batches": ("silver_batch_date",),
    "silver_transactions_merged": _DAY_PARTITION_COLUMNS,
    "silver_customers": ("is_current",),
    "gold_fact_transactions": _MONTH_PARTITION_COLUMNS,
    "gold_daily_kpi": _MONTH_PARTITION_COLUMNS,
    "gold_hourly_kpi": ("window_date",),
    "gold_customer_sessions": ("end_hour", "span_hours"),
    "state_velocity_events": ("event_hour",),
    "state_payment_attempts": ("event_hour",),
}

# Key columns for tables where each batch updates a few scattered rows.
TABLE_KEYS = {
    "gold_live_customer_totals": ("customer_id",),
    "gold_customer_sessions": ("customer_id", "session_start"),
    "gold_velocity_alerts": ("customer_id", "window_start"),
}


class Lake:
    """Opens tables under ``root`` by name. Published tables are immediately queryable as ``<namespace>.<name>``."""

    partitioning = PARTITION_COLUMNS

    def __init__(self, spark: SparkSession, root: str, namespace: str = "ledgerlake"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._unifying = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake with its own namespace in the cluster's shared storage."""
        root = new_scratch_path(spark)
        return cls(spark, root, f"ledgerlake_{root[-12:]}")

    def path(self, name: str) -> str:
        """Resolve a path inside the lake. Names can come from configuration, so path traversal is rejected."""
        if any(segment in ("", ".", "..") for segment in name.split("/")):
            raise ValueError(f"not a relative path inside the lake: {name!r}")
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        partition_by = self.partitioning.get(name, ())
        if name in TABLE_KEYS:
            return KeyedTable(
                self.spark,
                self.path(name),
                TABLE_KEYS[name],
                self.published,
                partition_by,
            )
        return Table(
            self.spark, self.path(name), partition_by, on_publish=self.published
        )

    def stream_table(self, name: str) -> StreamTable:
        return StreamTable(self.spark, self.path(name))

    def journal(self, name: str, schema: str) -> Journal:
        return Journal(self.spark, self.path(name), schema)

    def published(self, table: Table) -> None:
        """Register a table when a new version is published, skipping internal streaming state tables."""
        if not table.name.startswith("state_"):
            self.register(table)

    def register(self, table: Table | StreamTable) -> None:
        """Refresh a table's catalog entry. Once both its sources exist, create the unified view over them by name."""
        if table.name not in UNIFIED_PROJECTIONS:
            self._create_view(table.name, table.view_text())
            return
        batch_name, stream_name = UNIFIED_PROJECTIONS
        other_table = (
            self.stream_table(stream_name)
            if table.name == batch_name
            else self.table(batch_name)
        )
        with self._unifying:
            self._create_view(table.name, table.view_text())
            if other_table.exists() and not self.spark.catalog.tableExists(
                self._qualified(UNIFIED_VIEW)
            ):
                self._create_view(other_table.name, other_table.view_text())
                selects = (
                    f"SELECT {', '.join(columns)} FROM {self._qualified(name)}"
                    for name, columns in UNIFIED_PROJECTIONS.items()
                )
                self._create_view(UNIFIED_VIEW, " UNION ALL ".join(selects))

    def register_all(self) -> None:
        """Register every table directly under the root. Required in a new session with an empty catalog."""
        root = Folder(self.spark, self.root)
        for marker, open_table in (
            ("_versions", self.table),
            ("_schemas", self.stream_table),
        ):
            for path in root.find(f"*/{marker}"):
                self.register(open_table(path.partition("/")[0]))

    def view(self, name: str) -> DataFrame:
        """Read a registered table or view through the catalog."""
        return self.spark.table(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(name)}"

    def _create_view(self, name: str, query: str) -> None:
        namespace = quoted(self.namespace)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION :folder",
            {"folder": self.path("_catalog")},
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {query}")


class JobScopedLake(Lake):
    """A lake that is written and read by a single job.

    Its tables have no other consumers, so they are only added to the catalog when explicitly registered.
    Transactions are partitioned by month to reduce file count, unless created with :meth:`for_merges`.
    """

    partitioning = PARTITION_COLUMNS | {"silver_transactions": _MONTH_PARTITION_COLUMNS}

    @classmethod
    def for_merges(cls, spark: SparkSession) -> Lake:
        lake = cls.scratch(spark)
        lake.partitioning = PARTITION_COLUMNS
        return lake

    def published(self, table: Table) -> None:
        """Skip automatic catalog registration."""
