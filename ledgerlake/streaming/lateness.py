"""Detect events that are late relative to earlier source batches and that a watermark would drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.money import percentage, sum_or_zero
from ledgerlake.lake import Lake
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.stream_tables import start_foreach_batch
from ledgerlake.streaming.scoring import parse_event_times

ALLOWED_LATENESS = "10 minutes"

# Lateness thresholds to compare, in minutes: from the current setting up to two days.
CANDIDATE_LATENESS_MINUTES = (10, 60, 6 * 60, 24 * 60, 48 * 60)


def start_late_events(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append late events to ``silver_late_events``.

    An event is late if it is more than :data:`ALLOWED_LATENESS` behind the maximum event time of all
    lower ``batch_num`` values. A watermark drops late rows without exposing them, so the job tracks
    these maximums itself. Source batches must arrive in order, but a micro-batch may contain several.
    ``hour_closed`` flags the events that the live hourly KPIs drop because their window had closed.
    """
    late_table = lake.table("silver_late_events")
    state_table = lake.table("state_newest_event_times")

    def append_late_events(batch_df: DataFrame, batch_id: int) -> None:
        batch_with_state = (
            batch_df.unionByName(state_table.read(), allowMissingColumns=True)
            if state_table.exists()
            else batch_df
        )
        state_table.replace(get_max_event_times(batch_with_state))
        late_events = add_prior_max_event_time(batch_df, state_table.read()).filter(
            _build_late_event_predicate(ALLOWED_LATENESS)
        )
        lag_seconds = F.expr(
            "(unix_micros(newest_before) - unix_micros(event_time)) DIV 1000000"
        )
        hour_closed = F.expr(f"INT({build_hour_closed_predicate('newest_before')})")
        late_table.append(
            late_events.withColumns(
                {"seconds_behind": lag_seconds, "hour_closed": hour_closed}
            ),
            batch_id,
        )

    return start_foreach_batch(
        _select_batched_events(events), late_table, append_late_events, every
    )


def compare_lateness_thresholds(
    events: DataFrame, threshold_minutes: Sequence[int] = CANDIDATE_LATENESS_MINUTES
) -> DataFrame:
    """Return the count, percentage and USD volume of stored events that would be late under each threshold."""

    def build_lateness_metrics(allowed_minutes: int) -> Column:
        is_late = _build_late_event_predicate(f"{allowed_minutes} minutes")
        return F.struct(
            F.lit(allowed_minutes).alias("allowed_minutes"),
            F.expr("count(*) AS total_events"),
            F.expr(f"count_if({is_late}) AS late_events"),
            percentage(f"count_if({is_late})", "count(*)").alias("late_pct"),
            sum_or_zero(f"IF({is_late}, amount_usd, NULL)").alias("late_volume_usd"),
        )

    batched_events = _select_batched_events(events)
    with_prior_max = add_prior_max_event_time(
        batched_events, materialize(get_max_event_times(batched_events))
    )
    return with_prior_max.agg(
        F.array(*map(build_lateness_metrics, threshold_minutes)).alias("losses")
    ).select(F.inline("losses"))


def _select_batched_events(events: DataFrame) -> DataFrame:
    batched_events = parse_event_times(events).filter("batch_num IS NOT NULL")
    return batched_events.select(
        "event_id", "customer_id", "amount_usd", "batch_num", "event_time"
    )


def get_max_event_times(events: DataFrame) -> DataFrame:
    """Return the maximum event time per ``batch_num``. Materialize this small result before joining so its size is known."""
    return (
        events.groupBy("batch_num")
        .agg(F.max("event_time").alias("event_time"))
        .coalesce(1)
    )


def add_prior_max_event_time(
    events: DataFrame, max_event_times: DataFrame
) -> DataFrame:
    """Add ``newest_before``, the maximum event time of all earlier batches, from :func:`get_max_event_times` output."""
    prior_max_sql = "max(event_time) OVER (ORDER BY batch_num ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return lookup_join(
        events,
        max_event_times.selectExpr("batch_num", f"{prior_max_sql} AS newest_before"),
        ["batch_num"],
    )


def build_hour_closed_predicate(
    max_event_time: str, event_time: str = "event_time"
) -> str:
    """Build a SQL predicate for whether ``event_time``'s hourly window is closed at ``max_event_time``; false if null."""
    hour_end = (
        f"timestamp_seconds((floor(unix_seconds({event_time}) / 3600) + 1) * 3600)"
    )
    return (
        f"coalesce({hour_end} + INTERVAL {ALLOWED_LATENESS} <= {max_event_time}, false)"
    )


def _build_late_event_predicate(allowed_lateness: str) -> str:
    return f"event_time < newest_before - INTERVAL {allowed_lateness}"
