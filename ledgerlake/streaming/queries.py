"""Streaming job entry points. Each processes all available input in a data directory and returns its output table."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.defaults import BATCH_DATE
from ledgerlake.lake import Lake, JobScopedLake
from ledgerlake.plans.fx.rates import get_daily_rates
from ledgerlake.plans.layers import open_layers
from ledgerlake.plans.silver import jobs as silver_jobs
from ledgerlake.schemas import EVENT_FIELDS, EXTENDED_EVENT_FIELDS, UNIFIED_VIEW
from ledgerlake.session import run_concurrently
from ledgerlake.sources.inputs import read_input, stream_input
from ledgerlake.sources.landing import stream_lines
from ledgerlake.sources.replay import replay_in_deliveries, restored_landing
from ledgerlake.streaming import (
    customers,
    enrichment,
    hourly,
    json_events,
    lateness,
    layer,
    recovery,
    redelivery,
    retries,
    unified,
)
from ledgerlake.streaming.scoring import to_silver

log = logging.getLogger(__name__)


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid events from the JSON landing files, recording each event's source file."""
    lake = JobScopedLake.scratch(spark)
    with _stream_landed_lines(spark, data_dir) as lines:
        json_events.start_event_ingest(lake, lines).awaitTermination()
    return lake.stream_table("bronze_events").read().drop("event_time")


def stream_json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid event lines so the rejection reasons can be reported to the producer."""
    lake = JobScopedLake.scratch(spark)
    with _stream_landed_lines(spark, data_dir) as lines:
        json_events.start_event_quarantine(lake, lines).awaitTermination()
    return lake.stream_table("bronze_event_quarantine").read()


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events from the old and new producers into one table with a merged schema."""
    lake = JobScopedLake.scratch(spark)
    fields = EVENT_FIELDS | EXTENDED_EVENT_FIELDS
    with _stream_landed_lines(spark, data_dir) as lines:
        json_events.start_event_ingest(lake, lines, fields).awaitTermination()
    return lake.stream_table("bronze_events").read().drop("source_file")


def stream_silver_events(
    spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Write every streaming event to silver with its normalized status, anomaly score and severity."""
    lake = JobScopedLake.scratch(spark)
    layer.load_silver_events(lake, _events(spark, data_dir), batch_date)
    return (
        lake.stream_table(layer.SILVER_EVENTS_TABLE).read().drop("stream_processed_ts")
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for every suspicious streaming event."""
    lake = JobScopedLake.scratch(spark)
    layer.start_alerts(lake, _events(spark, data_dir)).awaitTermination()
    return lake.stream_table(layer.ALERTS_TABLE).read().drop("stream_processed_ts")


def gold_streaming_kpi(
    spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Publish hourly KPIs over all stored events, including late arrivals."""
    lake = JobScopedLake.scratch(spark)
    layer.start_silver_events(
        lake, _events(spark, data_dir), batch_date
    ).awaitTermination()
    hourly.publish_hourly_kpi(lake, batch_date)
    return (
        lake.table("gold_streaming_kpi")
        .read()
        .drop("gold_batch_date", "gold_processed_ts")
    )


def stream_hourly_kpi_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly KPIs from a streaming aggregation with a ten-minute event-time watermark."""
    lake = JobScopedLake.scratch(spark)
    hourly.start_live_hourly_kpi(lake, _events(spark, data_dir)).awaitTermination()
    return lake.stream_table("gold_streaming_kpi_live").read()


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events that lag earlier batches by over ten minutes, flagging those dropped as too late."""
    lake = JobScopedLake.scratch(spark)
    lateness.start_late_events(lake, _events(spark, data_dir)).awaitTermination()
    return lake.table("silver_late_events").read()


def late_events_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish KPIs as each hourly window closes, then backfill the events that arrived after it closed."""
    lake = JobScopedLake.scratch(spark)
    recovery.start_closing_hours(lake, _events(spark, data_dir)).awaitTermination()
    recovery.recover_lost_events(lake)
    return lake.table(recovery.KPI_TABLE).read().drop("live", "window_date")


def lateness_allowance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late events at several lateness thresholds to help choose a watermark delay."""
    return lateness.compare_lateness_thresholds(open_layers(spark, data_dir).events)


def unified_transactions_view(
    spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Write the batch and streaming silver tables and read them through the unified view."""
    lake = JobScopedLake.scratch(spark)
    run_concurrently(
        spark,
        lambda: _write_batch_silver(lake, data_dir, batch_date),
        lambda: layer.start_silver_events(
            lake, _events(spark, data_dir), batch_date
        ).awaitTermination(),
    )
    lake.register(lake.stream_table(layer.SILVER_EVENTS_TABLE))
    view = lake.view(UNIFIED_VIEW)
    log.info(
        "%s: %s", UNIFIED_VIEW, dict(view.groupBy("source_type").count().collect())
    )
    return view.drop("processed_ts")


def unified_customer_totals(
    spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Return one row per customer with batch and streaming totals."""
    layers = open_layers(spark, data_dir, batch_date)
    return unified.compute_customer_totals(
        unified.union_batch_and_stream(
            layers.silver, to_silver(layers.events, batch_date)
        )
    )


def streaming_layer_run(
    spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Run the streaming layer on the JSON landing files and return the size of each output."""
    lake = JobScopedLake.scratch(spark)

    def run_layer() -> None:
        with restored_landing(spark, data_dir, "events") as landing_dir:
            layer.run_streaming_layer(lake, f"{landing_dir}/events", batch_date)

    run_concurrently(
        spark, run_layer, lambda: _write_batch_silver(lake, data_dir, batch_date)
    )
    lake.register(lake.table("silver_transactions"))
    return layer.summarize_layer(lake)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by ID, regardless of how often or how late duplicates arrive."""
    lake = JobScopedLake.scratch(spark)
    redelivery.start_unique_events(lake, _events(spark, data_dir)).awaitTermination()
    return lake.stream_table("silver_unique_events").read()


def stream_silver_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_date: date = BATCH_DATE,
    num_batches: int = 3,
) -> DataFrame:
    """Build the silver table by upserting raw transactions one micro-batch at a time."""
    lake = JobScopedLake.scratch(spark)
    rates = read_input(spark, data_dir, "fx_rates_raw")
    with replay_in_deliveries(spark, data_dir, "transactions_raw", num_batches) as raw:
        redelivery.start_silver_merge(lake, raw, rates, batch_date).awaitTermination()
    return (
        lake.table("silver_transactions_merged")
        .read()
        .drop("raw_text", *silver_jobs.AUDIT_COLUMNS)
    )


def stream_enriched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write alerts enriched with customer and product attributes."""
    layers = open_layers(spark, data_dir)
    lake = JobScopedLake.scratch(spark)
    events = _events(spark, data_dir)
    enrichment.start_enriched_alerts(
        lake, events, layers.customers, layers.products
    ).awaitTermination()
    return lake.table("gold_enriched_alerts").read()


def stream_fx_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write streaming events, filling in missing USD amounts using daily FX rates."""
    lake = JobScopedLake.scratch(spark)
    rates = get_daily_rates(read_input(spark, data_dir, "fx_rates_raw"))
    enrichment.start_fx_conversion(
        lake, _events(spark, data_dir), rates
    ).awaitTermination()
    return lake.stream_table("silver_converted_events").read()


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's running event count, volume, alerts and risk level."""
    lake = JobScopedLake.scratch(spark)
    customers.start_customer_totals(lake, _events(spark, data_dir)).awaitTermination()
    return lake.table("gold_live_customer_totals").read()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain velocity alerts for ten-minute windows in which a customer made at least five payments."""
    lake = JobScopedLake.scratch(spark)
    customers.start_velocity_alerts(lake, _events(spark, data_dir)).awaitTermination()
    return lake.table("gold_velocity_alerts").read()


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events, ending a session after more than 30 minutes of inactivity."""
    lake = JobScopedLake.scratch(spark)
    customers.start_sessions(lake, _events(spark, data_dir)).awaitTermination()
    return lake.table("gold_customer_sessions").read().drop("end_hour", "span_hours")


def stream_failed_retry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed payment to its successful retries within the next ten minutes."""
    lake = JobScopedLake.scratch(spark)
    retries.start_retry_matching(lake, _events(spark, data_dir)).awaitTermination()
    return lake.table("gold_payment_retries").read()


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "txn_events")


@contextmanager
def _stream_landed_lines(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    with restored_landing(spark, data_dir, "events") as landing_dir:
        yield stream_lines(spark, f"{landing_dir}/events")


def _write_batch_silver(lake: Lake, data_dir: str, batch_date: date) -> None:
    layers = open_layers(lake.spark, data_dir)
    silver_jobs.rebuild(lake, layers.raw_transactions, layers.raw_rates, batch_date)
