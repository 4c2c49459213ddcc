"""A minimal three-table pipeline for previewing an export, without validation or deduplication."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from ledgerlake.functions.money import total
from ledgerlake.functions.parsing import normalize_code, read_integer, read_number
from ledgerlake.lake import Lake
from ledgerlake.schemas import TRANSACTION_COLUMNS
from ledgerlake.sources.landing import read_csv_export


def refresh_live_tables(
    lake: Lake, export_dir: str, batch_date: date, multi_line: bool = False
) -> None:
    """Overwrite ``bronze_transactions_live``, ``silver_transactions_live`` and ``gold_kpis_live``."""
    bronze = lake.table("bronze_transactions_live")
    silver = lake.table("silver_transactions_live")
    export = read_csv_export(
        lake.spark, export_dir, TRANSACTION_COLUMNS, batch_date, multi_line
    )
    bronze.replace(
        export.selectExpr(
            *TRANSACTION_COLUMNS, "current_timestamp() AS bronze_ingestion_ts"
        )
    )
    typed_columns = {
        "amount_usd": read_number("amount_usd"),
        "currency": normalize_code("currency"),
        "is_suspicious": read_integer("risk_flag").eqNullSafe(1).cast("int"),
    }
    silver.replace(bronze.read().withColumns(typed_columns))
    daily_kpis = (
        silver.read()
        .groupBy("transaction_date")
        .agg(
            F.expr("count(*) AS total_txns"),
            total("amount_usd").alias("total_volume"),
            F.expr("sum(is_suspicious) AS suspicious_count"),
        )
    )
    lake.table("gold_kpis_live").replace(daily_kpis)
