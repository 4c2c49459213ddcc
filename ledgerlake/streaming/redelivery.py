"""Streaming deduplication of redelivered events and upserts of corrected transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.lake import Lake
from ledgerlake.operators.dedup import deduplicate_within_batches
from ledgerlake.operators.merge import draft_merge
from ledgerlake.plans.fx.rates import get_latest_rates
from ledgerlake.plans.silver.jobs import stamped
from ledgerlake.plans.silver.transactions import (
    COLUMN_PARSERS,
    conform,
    get_latest_versions,
    build_version_ordering,
)
from ledgerlake.schemas import TRANSACTION_COLUMNS
from ledgerlake.sources.scratch import materialize
from ledgerlake.sources.stream_tables import start_foreach_batch, state_on_disk

_REWRITTEN_COLUMNS = (*COLUMN_PARSERS, "currency")


def start_unique_events(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each event ID to ``silver_unique_events``.

    Duplicates can arrive at any time, so every ID is retained in the RocksDB state store. Spark's
    streaming deduplication has no map-side combine, so each input task deduplicates locally before
    the shuffle. This prevents a heavily duplicated ID from overloading a single task.
    """
    locally_deduplicated_df = deduplicate_within_batches(
        events.filter("event_id IS NOT NULL"), "event_id"
    )
    with state_on_disk(events.sparkSession):
        return lake.stream_table("silver_unique_events").start_appending(
            locally_deduplicated_df.dropDuplicates(["event_id"]), every
        )


def start_silver_merge(
    lake: Lake,
    raw: DataFrame,
    raw_rates: DataFrame,
    batch_date: date,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of raw transactions into ``silver_transactions_merged``.

    ``raw_text`` preserves the original strings of the columns that silver transforms, so existing and
    incoming versions are compared exactly as in a full rebuild, regardless of arrival order.
    """
    table = lake.table("silver_transactions_merged")
    rates = materialize(get_latest_rates(raw_rates))
    raw_column_paths = {
        name: f"raw_text.{name}" if name in _REWRITTEN_COLUMNS else name
        for name in TRANSACTION_COLUMNS
    }

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_versions(batch_df).withColumn(
            "raw_text", F.struct(*_REWRITTEN_COLUMNS)
        )
        silver_df = stamped(conform(latest_df, rates, batch_date, traffic=batch_df))
        draft_merge(
            table,
            silver_df,
            "transaction_id",
            F.struct(*build_version_ordering(raw_column_paths)),
            source=batch_df,
        ).publish(batch_id)

    return start_foreach_batch(raw, table, upsert_batch, every)
