"""Hourly KPIs, published as each window closes and backfilled with late events.

Spark's watermark drops late rows without exposing them, so this job closes windows itself, keeping
partial aggregates of the open windows as state. Each published row stores its live aggregates
separately, so a backfill is recomputed from the live and recovered aggregates and never double-counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.dates import utc_date
from ledgerlake.functions.money import percentage, total, sum_or_zero
from ledgerlake.lake import Lake
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_folder,
)
from ledgerlake.sources.stream_tables import start_foreach_batch
from ledgerlake.sources.tables import Table
from ledgerlake.streaming.lateness import (
    build_hour_closed_predicate,
    get_max_event_times,
    add_prior_max_event_time,
)
from ledgerlake.streaming.scoring import score, parse_event_times

KPI_TABLE = "gold_hourly_kpi"
LOST_EVENTS_TABLE = "silver_lost_events"

_GROUP_KEYS = ("window_start", "window_end", "currency", "channel", "alert_severity")

# Each event's contribution to its group. Partial aggregates of these measures can be re-aggregated.
_MEASURE_EXPRESSIONS = {
    "rows": "1L",
    "identified": "BIGINT(event_id IS NOT NULL)",
    "priced": "BIGINT(amount_usd IS NOT NULL)",
    "suspicious": "BIGINT(is_suspicious)",
    "completed": "BIGINT(is_completed)",
    "failed": "BIGINT(is_failed)",
    "volume": "amount_usd",
    "newest": "event_time",
}
_MEASURE_AGGREGATORS: dict[str, Callable] = dict.fromkeys(
    _MEASURE_EXPRESSIONS, F.sum
) | {"volume": total, "newest": F.max}


def start_closing_hours(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append hourly windows to ``gold_hourly_kpi`` as they close, and later arrivals to ``silver_lost_events``.

    A micro-batch may span several source batches (``batch_num``). Rows with a null ``batch_num`` are ordered last.
    """
    kpi_table = lake.table(KPI_TABLE)
    lost_table = lake.table(LOST_EVENTS_TABLE)
    state_table = lake.table("state_open_hours")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = (
            state_table.read()
            if state_table.exists()
            else _select_measures(batch_df).limit(0)
        )
        # The latest event's window is always open, so the state contains the maximum event time.
        (prior_max_micros,) = state_df.selectExpr(
            "coalesce(STRING(unix_micros(max(newest))), 'NULL')"
        ).first()
        was_closed = build_hour_closed_predicate(
            f"greatest(newest_before, timestamp_micros(BIGINT({prior_max_micros})))"
        )
        with temporary_folder(lake.spark) as temp_dir:
            annotated_df = add_prior_max_event_time(
                batch_df, materialize(get_max_event_times(batch_df), temp_dir)
            )
            aggregates = _aggregate_measures(
                _select_measures(annotated_df.filter(f"NOT {was_closed}")).unionByName(
                    state_df
                )
            )
            aggregates, max_micros = materialize_with_metrics(
                aggregates, ["coalesce(unix_micros(max(newest)), 0)"], temp_dir
            )
            is_closed = build_hour_closed_predicate(
                f"timestamp_micros({max_micros}L)", "window_start"
            )
            _append_idempotently(
                lost_table,
                annotated_df.filter(was_closed).drop("batch_num", "newest_before"),
                batch_id,
            )
            _append_idempotently(
                kpi_table,
                _build_kpi_rows(
                    aggregates.filter(is_closed).withColumn("is_live", F.lit(True))
                ),
                batch_id,
            )
            state_table.publish(
                state_table.draft(aggregates.filter(f"NOT {is_closed}")), None, batch_id
            )

    hour_start = "floor(unix_seconds(event_time) / 3600) * 3600"
    derived_columns = {
        "window_start": F.expr(f"timestamp_seconds({hour_start})"),
        "window_end": F.expr(f"timestamp_seconds({hour_start} + 3600)"),
        "batch_num": F.coalesce("batch_num", F.lit(2**31)),
    }
    return start_foreach_batch(
        parse_event_times(score(events)).withColumns(derived_columns),
        state_table,
        process_batch,
        every,
    )


def recover_lost_events(lake: Lake) -> int:
    """Backfill published KPI groups that are missing late events, and return the number of groups updated.

    Only affected date partitions are rewritten. Run this while the stream is stopped, as tables are single-writer.
    """
    kpi_table = lake.table(KPI_TABLE)
    join_key = F.struct(*_GROUP_KEYS).alias("key")
    with temporary_folder(lake.spark) as temp_dir:
        recovered_counts = (
            kpi_table.read()
            .filter("recovered_rows > 0")
            .select(join_key, "recovered_rows")
        )
        lost_aggregates = lookup_join(
            _aggregate_measures(
                _select_measures(lake.table(LOST_EVENTS_TABLE).read())
            ).select("*", join_key),
            recovered_counts,
            ["key"],
        )
        pending_df, group_count, partitions = materialize_with_metrics(
            lost_aggregates.filter("NOT rows <=> recovered_rows").withColumn(
                "day", utc_date("window_start")
            ),
            ["count(*)", "collect_set(struct(day))"],
            temp_dir,
        )
        if group_count:
            published_df = kpi_table.read(partitions).select("*", join_key)
            pending_keys = pending_df.select("key")
            live_df = published_df.join(pending_keys, "key", "left_semi").selectExpr(
                *_GROUP_KEYS, "live.*", "true AS is_live"
            )
            corrected_df = _build_kpi_rows(
                live_df.unionByName(
                    pending_df.selectExpr(
                        *_GROUP_KEYS, *_MEASURE_EXPRESSIONS, "false AS is_live"
                    )
                )
            )
            kpi_table.replace_partitions(
                corrected_df.unionByName(
                    published_df.join(pending_keys, "key", "left_anti").drop("key")
                ),
                partitions,
            )
    return group_count


def _select_measures(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        *_GROUP_KEYS,
        *(f"{expr} AS {name}" for name, expr in _MEASURE_EXPRESSIONS.items()),
    )


def _aggregate_measures(measures: DataFrame, *extra_aggs) -> DataFrame:
    return measures.groupBy(*_GROUP_KEYS).agg(
        *(
            agg_func(name).alias(name)
            for name, agg_func in _MEASURE_AGGREGATORS.items()
        ),
        *extra_aggs,
    )


def _build_kpi_rows(partial_aggregates: DataFrame) -> DataFrame:
    """Build one KPI row per group from its live aggregate row, its recovered aggregate row, or both."""
    live_measures = F.expr(
        f"max(IF(is_live, struct({', '.join(_MEASURE_EXPRESSIONS)}), NULL)) AS live"
    )
    return _aggregate_measures(
        partial_aggregates,
        live_measures,
        sum_or_zero("IF(is_live, NULL, volume)").alias("recovered_volume_usd"),
    ).select(
        *_GROUP_KEYS,
        F.expr("identified AS total_events"),
        F.expr("volume AS total_volume_usd"),
        F.expr("try_divide(volume, priced) AS avg_amount_usd"),
        *(
            F.col(outcome).alias(f"{outcome}_count")
            for outcome in ("suspicious", "completed", "failed")
        ),
        percentage("completed", "identified").alias("success_rate"),
        percentage("suspicious", "identified").alias("flag_rate"),
        F.expr("coalesce(live.rows, 0) AS live_rows"),
        F.expr("rows - coalesce(live.rows, 0) AS recovered_rows"),
        "recovered_volume_usd",
        "live",
        utc_date("window_start").alias("window_date"),
    )


def _append_idempotently(table: Table, df: DataFrame, batch_id: int) -> None:
    if table.version().delivery != batch_id:
        table.append(df, batch_id)
