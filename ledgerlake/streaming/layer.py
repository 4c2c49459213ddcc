"""The streaming layer's main job: silver events, alerts, hourly KPIs and the unified view."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.audit import Step, run_steps
from ledgerlake.functions.money import total
from ledgerlake.lake import Lake
from ledgerlake.schemas import UNIFIED_VIEW
from ledgerlake.sources.landing import stream_lines
from ledgerlake.sources.stream_tables import await_all
from ledgerlake.streaming.hourly import publish_hourly_kpi
from ledgerlake.streaming.json_events import parse_valid_events, start_event_quarantine
from ledgerlake.streaming.scoring import score, to_alerts, to_silver

log = logging.getLogger(__name__)

SILVER_EVENTS_TABLE = "silver_transactions_stream"
ALERTS_TABLE = "gold_realtime_alerts"
QUARANTINE_TABLE = "bronze_event_quarantine"

# The USD amount column of each output.
VOLUME_COLUMNS = {
    SILVER_EVENTS_TABLE: "amount_usd",
    ALERTS_TABLE: "amount_usd",
    "gold_streaming_kpi": "total_volume_usd",
    UNIFIED_VIEW: "amount_usd",
}


def start_silver_events(
    lake: Lake, events: DataFrame, batch_date: date, every: str | None = None
) -> StreamingQuery:
    """Score every event and append it to the silver stream table."""
    return lake.stream_table(SILVER_EVENTS_TABLE).start_appending(
        to_silver(events, batch_date), every
    )


def start_alerts(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append suspicious events to the alerts table. The query has its own checkpoint and runs independently of silver."""
    return lake.stream_table(ALERTS_TABLE).start_appending(
        to_alerts(score(events)), every
    )


def load_silver_events(lake: Lake, events: DataFrame, batch_date: date) -> int:
    """Process all available events and return the silver stream table's total row count."""
    start_silver_events(lake, events, batch_date).awaitTermination()
    row_count = lake.stream_table(SILVER_EVENTS_TABLE).read().count()
    log.info("%s: %d rows", SILVER_EVENTS_TABLE, row_count)
    return row_count


@dataclass(frozen=True)
class _RunContext:
    lake: Lake
    folder: str
    batch_date: date

    def lines(self) -> DataFrame:
        return stream_lines(self.lake.spark, self.folder)

    def events(self) -> DataFrame:
        return parse_valid_events(self.lines()).drop("source_file")

    def caught_up(self, table_name: str, query: StreamingQuery) -> int:
        """Wait for the query to finish, register its target table and return the table's total row count."""
        await_all([query])
        self.lake.register(self.lake.stream_table(table_name))
        return self.lake.stream_table(table_name).read().count()


def _append_silver_events(run: _RunContext) -> int:
    table = run.lake.stream_table(SILVER_EVENTS_TABLE)
    initial_count = table.read().count() if table.exists() else 0
    return (
        run.caught_up(
            SILVER_EVENTS_TABLE,
            start_silver_events(run.lake, run.events(), run.batch_date),
        )
        - initial_count
    )


_STEPS = (
    Step(1, 1, SILVER_EVENTS_TABLE, _append_silver_events),
    Step(
        2,
        1,
        ALERTS_TABLE,
        lambda run: run.caught_up(ALERTS_TABLE, start_alerts(run.lake, run.events())),
    ),
    Step(
        3,
        1,
        QUARANTINE_TABLE,
        lambda run: run.caught_up(
            QUARANTINE_TABLE, start_event_quarantine(run.lake, run.lines())
        ),
    ),
    Step(
        4,
        2,
        "gold_streaming_kpi",
        lambda run: publish_hourly_kpi(run.lake, run.batch_date),
    ),
)


def run_streaming_layer(lake: Lake, folder: str, batch_date: date) -> None:
    """Process the JSON files that arrived in ``folder`` since the last run, recording each step in the audit log.

    The log records the number of appended rows for silver events and the total row count for the other tables.
    """
    run_steps("stream", _RunContext(lake, folder, batch_date), _STEPS)


def summarize_layer(lake: Lake) -> DataFrame:
    """Return the row count and USD volume of each output. The unified view requires the batch layer's tables."""
    outputs = {
        SILVER_EVENTS_TABLE: lake.stream_table(SILVER_EVENTS_TABLE).read(),
        ALERTS_TABLE: lake.stream_table(ALERTS_TABLE).read(),
        "gold_streaming_kpi": lake.table("gold_streaming_kpi").read(),
        UNIFIED_VIEW: lake.view(UNIFIED_VIEW),
    }
    row_count = F.expr("count(*) AS row_count")
    summaries = [
        df.agg(
            F.lit(name).alias("table_name"),
            row_count,
            total(VOLUME_COLUMNS[name]).alias("volume_usd"),
        )
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
