"""Per-customer streaming aggregations: running totals, velocity alerts and activity sessions."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions import rules
from ledgerlake.functions.dates import epoch_hour
from ledgerlake.functions.money import total
from ledgerlake.functions.parsing import read_event_time
from ledgerlake.lake import Lake
from ledgerlake.operators.sessions import merge_sessions, preaggregate_sessions
from ledgerlake.sources.scratch import materialize, temporary_folder
from ledgerlake.sources.stream_tables import start_foreach_batch, state_on_disk
from ledgerlake.sources.tables import Table
from ledgerlake.streaming.event_log import append_and_read_nearby_events
from ledgerlake.streaming.scoring import score, parse_event_times

# A burst is at least this many payments in a sliding window of this length; windows overlap by half.
MIN_BURST_EVENTS = 5
BURST_WINDOW_SECONDS = 10 * 60

SESSION_GAP_SECONDS = 30 * 60
_SESSION_SPEC = ("customer_id", "session_start", "last_event_time", SESSION_GAP_SECONDS)
_SESSION_MEASURES = {
    "event_count": F.sum,
    "volume_usd": total,
    "failed_count": F.sum,
    "suspicious_count": F.sum,
}


def start_customer_totals(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert running totals into ``gold_live_customer_totals``, writing only the customers in each micro-batch."""
    table = lake.table("gold_live_customer_totals")
    totals = (
        score(events)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS total_events"),
            total("amount_usd").alias("total_volume"),
            F.expr("sum(is_suspicious) AS suspicious_count"),
            F.max(read_event_time("event_ts")).alias("last_event_time"),
        )
    )
    with_risk_level = totals.withColumn(
        "risk_level", rules.level("total_volume", rules.VOLUME_LEVELS)
    )
    with state_on_disk(events.sparkSession):
        return start_foreach_batch(
            with_risk_level, table, table.upsert, every, output_mode="update"
        )


def detect_new_bursts(payments: DataFrame) -> DataFrame:
    """Return the customer windows with at least :data:`MIN_BURST_EVENTS` payments where any payment ``is_new``."""
    sliding_window = F.window(
        "event_time",
        f"{BURST_WINDOW_SECONDS} seconds",
        f"{BURST_WINDOW_SECONDS // 2} seconds",
    )
    window_stats = payments.groupBy("customer_id", sliding_window).agg(
        F.expr("count(*) AS event_count"),
        F.expr("min(event_time) AS first_event_time"),
        F.expr("max(event_time) AS last_event_time"),
        F.expr("bool_or(is_new) AS is_new"),
    )
    return window_stats.filter(
        f"is_new AND event_count >= {MIN_BURST_EVENTS}"
    ).selectExpr(
        "customer_id",
        "window.start AS window_start",
        "window.end AS window_end",
        "event_count",
        "first_event_time",
        "last_event_time",
    )


def start_velocity_alerts(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per customer and burst window into ``gold_velocity_alerts``.

    A burst is reported as soon as it reaches the threshold and updated when more events arrive for it.
    """
    alerts_table = lake.table("gold_velocity_alerts")
    state_table = lake.table("state_velocity_events")

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table.upsert(
            detect_new_bursts(
                append_and_read_nearby_events(
                    state_table, batch_df, batch_id, BURST_WINDOW_SECONDS
                )
            ),
            batch_id,
        )

    payments = (
        parse_event_times(events)
        .select("event_id", "customer_id", "event_time")
        .dropna()
    )
    return start_foreach_batch(payments, alerts_table, upsert_alerts, every)


def start_sessions(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize events into ``gold_customer_sessions``. A late event may extend a session or merge two.

    The stored sessions are the only state. Regardless of lateness, each micro-batch reads only the
    hourly partitions around its events and writes only the affected sessions.
    """
    table = lake.table("gold_customer_sessions")

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = preaggregate_sessions(
            batch_df, *_SESSION_SPEC, _SESSION_MEASURES
        )
        if not table.exists():
            table.upsert(_merged(partial_sessions), batch_id)
            return
        with temporary_folder(lake.spark) as folder:
            partial_sessions = materialize(partial_sessions, folder)
            affected_sessions = materialize(
                _find_sessions_to_extend(table, partial_sessions), folder
            )
            merged = _merged(
                partial_sessions.unionByName(
                    affected_sessions.drop(*table.partition_by)
                )
            )
            table.upsert(merged, batch_id, removing=affected_sessions)

    single_event_sessions = (
        parse_event_times(score(events))
        .filter("customer_id IS NOT NULL")
        .selectExpr(
            "customer_id",
            "event_time AS session_start",
            "event_time AS last_event_time",
            "1 AS event_count",
            "amount_usd AS volume_usd",
            "is_failed AS failed_count",
            "is_suspicious AS suspicious_count",
        )
    )
    return start_foreach_batch(single_event_sessions, table, upsert_sessions, every)


def _merged(partial_sessions: DataFrame) -> DataFrame:
    """Merge sessions and add the partition columns ``end_hour`` and ``span_hours`` (upper bound on end minus start hour)."""
    sessions = merge_sessions(
        partial_sessions, *_SESSION_SPEC, _SESSION_MEASURES
    ).withColumn("end_hour", epoch_hour("last_event_time"))
    span_bit_length = F.length(F.bin(F.col("end_hour") - epoch_hour("session_start")))
    return sessions.withColumn("span_hours", F.pow(2, span_bit_length).cast("long") - 1)


def _find_sessions_to_extend(table: Table, partial_sessions: DataFrame) -> DataFrame:
    """Return the stored sessions within the session gap of a new partial session for the same customer.

    The range join is binned by customer and hour, so even the busiest customer has few rows per join key.
    """
    gap = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
    padded_ranges = partial_sessions.selectExpr(
        "customer_id AS arriving",
        f"session_start - {gap} AS earliest",
        f"last_event_time + {gap} AS latest",
    )
    binned_ranges = _explode_by_hour(
        padded_ranges, "earliest", "latest", "reached_hour"
    )
    hours = sorted(
        hour for (hour,) in binned_ranges.select("reached_hour").distinct().collect()
    )

    def may_overlap(end_hour: int, span_hours: int) -> bool:
        return bisect_left(hours, end_hour - span_hours) < bisect_right(hours, end_hour)

    candidates = table.read(
        [
            partition
            for partition in table.partitions()
            if may_overlap(*map(int, partition))
        ]
    )
    join_condition = "customer_id = arriving AND hour = reached_hour AND last_event_time >= earliest AND session_start <= latest"
    matched = _explode_by_hour(
        candidates, "session_start", "last_event_time", "hour"
    ).join(binned_ranges, F.expr(join_condition), "left_semi")
    return matched.drop("hour").distinct()


def _explode_by_hour(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    return df.withColumn(
        output_col, F.explode(F.sequence(epoch_hour(start_col), epoch_hour(end_col)))
    )
