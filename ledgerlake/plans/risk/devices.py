"""Graph analysis of customers linked by shared payment devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.components import connected_components
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.operators.proximity import find_nearest_origins
from ledgerlake.sources.scratch import materialize


def _build_device_edges(events_df: DataFrame) -> DataFrame:
    return events_df.selectExpr("customer_id AS member", "device_id AS group")


def find_device_rings(scored_events_df: DataFrame) -> DataFrame:
    """Return each customer's ring (connected component), with its size and alert count.

    ``ring_id`` is the minimum customer id in the ring.
    """
    by_customer = scored_events_df.filter("customer_id IS NOT NULL").groupBy(
        "customer_id"
    )
    components_df = connected_components(
        _build_device_edges(scored_events_df)
    ).withColumnRenamed("member", "customer_id")
    alerts_df = by_customer.agg(F.expr("sum(is_suspicious) AS alerts")).join(
        components_df, "customer_id", "left"
    )
    members_df = materialize(
        alerts_df.withColumn("component", F.coalesce("component", "customer_id"))
    )
    rings_df = members_df.groupBy("component").agg(
        F.expr("min(customer_id) AS ring_id"),
        F.expr("count(*) AS ring_size"),
        F.expr("sum(alerts) AS ring_alerts"),
    )
    joined_df = lookup_join(
        members_df, rings_df, ["component"], spread_by="customer_id"
    )
    return joined_df.select("customer_id", "ring_id", "ring_size", "ring_alerts")


def compute_hops_from_critical_alerts(scored_events_df: DataFrame) -> DataFrame:
    """Count the shared-device hops from each reachable customer to the nearest customer with a critical alert."""
    critical_df = scored_events_df.filter(
        "is_suspicious = 1 AND alert_severity = 'CRITICAL'"
    )
    distances_df = find_nearest_origins(
        _build_device_edges(scored_events_df), _build_device_edges(critical_df)
    )
    return distances_df.selectExpr(
        "member AS customer_id", "hops", "origin AS nearest_origin"
    )
