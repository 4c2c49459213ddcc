"""Hourly event KPIs, computed in batch from stored events or as a streaming aggregation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.money import mean, percentage, total
from ledgerlake.lake import Lake
from ledgerlake.plans.gold.jobs import publish
from ledgerlake.streaming.lateness import ALLOWED_LATENESS
from ledgerlake.streaming.scoring import score, parse_event_times

# Spark's watermark starts at 1970 and drops older events, so shift event times about 2,000 years forward.
_WATERMARK_LEAD_HOURS = 2000 * 366 * 24


def aggregate_hourly_kpi(scored_events: DataFrame) -> DataFrame:
    """Aggregate scored events by hourly ``event_time`` window, currency, channel and severity."""
    group_keys = ("currency", "channel", "alert_severity")
    hourly_kpis = scored_events.groupBy(
        F.window("event_time", "1 hour"), *group_keys
    ).agg(
        F.expr("count(event_id) AS total_events"),
        total("amount_usd").alias("total_volume_usd"),
        mean("amount_usd").alias("avg_amount_usd"),
        F.expr("sum(is_suspicious) AS suspicious_count"),
        F.expr("sum(is_completed) AS completed_count"),
        F.expr("sum(is_failed) AS failed_count"),
        percentage("sum(is_completed)", "count(event_id)").alias("success_rate"),
        percentage("sum(is_suspicious)", "count(event_id)").alias("flag_rate"),
    )
    return hourly_kpis.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def publish_hourly_kpi(lake: Lake, batch_date: date) -> int:
    """Rebuild ``gold_streaming_kpi`` from the silver stream table, so that late events are included."""
    events = lake.stream_table("silver_transactions_stream").read()
    return publish(
        lake,
        "gold_streaming_kpi",
        aggregate_hourly_kpi(parse_event_times(events)),
        batch_date,
    )


def start_live_hourly_kpi(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each hourly window to ``gold_streaming_kpi_live`` once the watermark has passed its end."""
    shifted_events = parse_event_times(score(events)).withColumn(
        "event_time", _shift_by_hours("event_time", _WATERMARK_LEAD_HOURS)
    )
    shifted_kpis = aggregate_hourly_kpi(
        shifted_events.withWatermark("event_time", ALLOWED_LATENESS)
    )
    hourly_kpis = shifted_kpis.withColumns(
        {
            column: _shift_by_hours(column, -_WATERMARK_LEAD_HOURS)
            for column in ("window_start", "window_end")
        }
    )
    return lake.stream_table("gold_streaming_kpi_live").start_appending(
        hourly_kpis, every
    )


def _shift_by_hours(timestamp_col: str, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp_col) + hours * 3_600_000_000)
