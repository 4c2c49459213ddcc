"""Reconcile catalog tables against the row counts recorded in the audit log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.audit import audit_log
from ledgerlake.functions.money import total
from ledgerlake.lake import Lake
from ledgerlake.plans.gold.jobs import COVERAGE
from ledgerlake.sources.scratch import create_local_dataframe
from ledgerlake.streaming.layer import VOLUME_COLUMNS

# Maps each analyst-facing table to its USD amount column, if any.
_SERVED_TABLE_VOLUME_COLUMNS = {
    "bronze_transactions": None,
    "silver_transactions": "amount_usd",
    "silver_customers": None,
    **{name: volume_col for name, (_, volume_col) in COVERAGE.items()},
    **VOLUME_COLUMNS,
}


def audit_catalog_tables(lake: Lake, flow: str) -> DataFrame:
    """Return each served table's current row count and volume, with the row count last logged by ``flow``."""
    view_names = {
        row.viewName
        for row in lake.spark.sql(
            "SHOW VIEWS IN IDENTIFIER(?)", [lake.namespace]
        ).collect()
    }
    table_metrics = (
        lake.view(name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(volume_col or "DOUBLE(NULL)").alias("volume_usd"),
        )
        for name, volume_col in _SERVED_TABLE_VOLUME_COLUMNS.items()
        if name in view_names
    )
    successful_steps = (
        audit_log(lake)
        .read()
        .filter((F.col("flow") == flow) & (F.col("status") == "SUCCEEDED"))
    )
    by_table = successful_steps.groupBy(
        F.expr("replace(step_name, '_scd2') AS table_name")
    )
    logged_counts = by_table.agg(
        F.max_by("rows_written", "finished_at").alias("rows_logged")
    )
    report = reduce(DataFrame.unionByName, table_metrics).join(
        logged_counts, "table_name", "left"
    )
    return create_local_dataframe(lake.spark, report.collect(), report.schema)
