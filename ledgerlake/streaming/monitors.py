"""Registry of optional streaming jobs that an operator can select by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.lake import Lake
from ledgerlake.plans.fx.rates import get_daily_rates
from ledgerlake.plans.layers import StoredLayers
from ledgerlake.sources.landing import stream_lines
from ledgerlake.sources.stream_tables import await_all
from ledgerlake.streaming import (
    customers,
    enrichment,
    hourly,
    lateness,
    recovery,
    redelivery,
    retries,
)
from ledgerlake.streaming.json_events import parse_valid_events


def _start_enriched_alerts(
    lake: Lake, events: DataFrame, every: str | None
) -> StreamingQuery:
    layers = StoredLayers(lake)
    return enrichment.start_enriched_alerts(
        lake, events, layers.customers, layers.products, every
    )


def _start_fx_conversion(
    lake: Lake, events: DataFrame, every: str | None
) -> StreamingQuery:
    return enrichment.start_fx_conversion(
        lake, events, get_daily_rates(StoredLayers(lake).raw_rates), every
    )


MONITORS = {
    "alerts": _start_enriched_alerts,
    "bursts": customers.start_velocity_alerts,
    "conversion": _start_fx_conversion,
    "hours": hourly.start_live_hourly_kpi,
    "late": lateness.start_late_events,
    "recoverable-hours": recovery.start_closing_hours,
    "retries": retries.start_retry_matching,
    "sessions": customers.start_sessions,
    "totals": customers.start_customer_totals,
    "unique": redelivery.start_unique_events,
}


def run_monitors(
    lake: Lake, folder: str, names: Iterable[str], every: str | None = None
) -> None:
    """Run the named :data:`MONITORS` on the JSON files in ``folder`` until all finish or one fails."""
    events = parse_valid_events(stream_lines(lake.spark, folder)).drop("source_file")
    await_all(MONITORS[name](lake, events, every) for name in dict.fromkeys(names))
    lake.register_all()
