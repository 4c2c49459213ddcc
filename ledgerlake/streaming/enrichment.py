"""Enrich streaming events with dimension attributes and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.dates import utc_date
from ledgerlake.functions.money import convert
from ledgerlake.functions.parsing import normalize_code, read_event_time
from ledgerlake.lake import Lake
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.plans.customers.dimension import get_current_versions
from ledgerlake.plans.fx.rates import with_rate_as_of
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.stream_tables import start_foreach_batch
from ledgerlake.streaming.scoring import score, to_alerts


def start_enriched_alerts(
    lake: Lake,
    events: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append alerts with the customer's masked profile and the product's category to ``gold_enriched_alerts``.

    Customer profiles are snapshotted once, when the stream starts.
    """
    table = lake.table("gold_enriched_alerts")
    current_customers = get_current_versions(customers)
    profiles = materialize(
        current_customers.select(
            "customer_id", "segment", "risk_rating", "country", "email"
        )
    )
    categories = products.select("product_id", "category")

    def append_enriched_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with_customer = lookup_join(batch_df, profiles, ["customer_id"])
        enriched = lookup_join(
            with_customer, categories, ["product_id"], traffic=batch_df
        ).selectExpr(
            "event_id",
            "customer_id",
            "event_ts",
            "amount_usd",
            "alert_severity",
            "coalesce(segment, 'Unknown') AS customer_segment",
            "coalesce(risk_rating, 'Unknown') AS customer_risk_rating",
            "country AS customer_country",
            "email AS masked_email",
            "category AS product_category",
        )
        table.append(enriched, batch_id)

    return start_foreach_batch(
        to_alerts(score(events)), table, append_enriched_alerts, every
    )


def fill_usd_amounts(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Fill missing ``amount_usd`` values where possible and record each value's origin in ``usd_source``."""
    normalized = events.withColumns(
        {
            "currency": normalize_code("currency"),
            "event_time": read_event_time("event_ts"),
        }
    )
    with_rates = with_rate_as_of(
        normalized.withColumn("event_date", utc_date("event_time")), rates, "event_date"
    )
    usd_source = F.expr(
        "CASE WHEN amount_usd IS NOT NULL THEN 'given' WHEN amount IS NULL THEN 'unknown'"
        " WHEN currency = 'USD' THEN 'same_currency' WHEN fx_rate IS NOT NULL THEN 'converted' ELSE 'unknown' END"
    )
    return with_rates.withColumns(
        {"usd_source": usd_source, "converted": convert("amount", "fx_rate")}
    ).selectExpr(
        "event_id",
        "event_ts",
        "amount",
        "currency",
        "coalesce(amount_usd, IF(currency = 'USD', amount, converted)) AS amount_usd",
        "usd_source",
        "IF(usd_source = 'converted', rate_date, NULL) AS rate_date",
    )


def start_fx_conversion(
    lake: Lake, events: DataFrame, rates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Fill missing USD amounts using the daily ``rates`` and append the events to ``silver_converted_events``."""
    converted = fill_usd_amounts(events, materialize(rates))
    return lake.stream_table("silver_converted_events").start_appending(
        converted, every
    )
