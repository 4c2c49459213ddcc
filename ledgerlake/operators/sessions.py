"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Aggregators = Mapping[str, Callable[[str], Column]]


def preaggregate_sessions(
    spans: DataFrame,
    key: str,
    start: str,
    end: str,
    gap_seconds: int,
    aggregators: Aggregators,
) -> DataFrame:
    """Pre-aggregate each key's events into fixed time buckets of ``gap_seconds``.

    Events in the same bucket always belong to the same session, so they can be partially aggregated
    before the shuffle. Even a hot key is reduced to one row per bucket.
    """
    time_bucket = F.expr(f"floor(unix_seconds({start}) / {gap_seconds})")
    return _aggregate_spans(
        spans.withColumn("_group", time_bucket), key, start, end, aggregators
    )


def merge_sessions(
    spans: DataFrame,
    key: str,
    start: str,
    end: str,
    gap_seconds: int,
    aggregators: Aggregators,
) -> DataFrame:
    """Merge each key's partial and existing sessions that are at most ``gap_seconds`` apart.

    ``aggregators`` maps each additional column to its aggregate function.
    """
    window_prefix = f"PARTITION BY {key} ORDER BY {start}, {end} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    idle_micros = f"unix_micros({start}) - max(unix_micros({end})) OVER ({window_prefix} 1 PRECEDING)"
    flagged = spans.withColumn(
        "_opens", F.expr(f"IF({idle_micros} <= {gap_seconds * 1_000_000}, 0, 1)")
    )
    sessionized = flagged.withColumn(
        "_group", F.expr(f"sum(_opens) OVER ({window_prefix} CURRENT ROW)")
    )
    return _aggregate_spans(sessionized, key, start, end, aggregators)


def _aggregate_spans(
    spans: DataFrame, key: str, start: str, end: str, aggregators: Aggregators
) -> DataFrame:
    agg_exprs = [
        agg_fn(name).alias(name)
        for name, agg_fn in {start: F.min, end: F.max, **aggregators}.items()
    ]
    return spans.groupBy(key, "_group").agg(*agg_exprs).drop("_group")
