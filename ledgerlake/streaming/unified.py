"""Unified batch and streaming transactions. Each source keeps its own status and scoring rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import sum_or_zero
from ledgerlake.schemas import UNIFIED_PROJECTIONS


def union_batch_and_stream(
    silver_transactions: DataFrame, silver_events: DataFrame
) -> DataFrame:
    """Union batch and streaming rows using the unified view's schema, excluding the processing timestamp."""
    (*batch_exprs, _), (*stream_exprs, _) = UNIFIED_PROJECTIONS.values()
    return silver_transactions.selectExpr(*batch_exprs).unionByName(
        silver_events.selectExpr(*stream_exprs)
    )


def compute_customer_totals(unified_df: DataFrame) -> DataFrame:
    """Aggregate activity per customer, with separate batch and streaming counts and volumes."""
    return (
        unified_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr("count_if(source_type = 'batch') AS batch_count"),
            F.expr("count_if(source_type = 'streaming') AS stream_count"),
            sum_or_zero("IF(source_type = 'batch', amount_usd, NULL)").alias(
                "batch_volume_usd"
            ),
            sum_or_zero("IF(source_type = 'streaming', amount_usd, NULL)").alias(
                "stream_volume_usd"
            ),
            F.expr("sum(is_suspicious) AS suspicious_count"),
            F.expr("sum(is_failed) AS failed_count"),
        )
    )
