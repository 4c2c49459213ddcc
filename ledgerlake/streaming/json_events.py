"""Parse JSON lines into events and quarantine invalid lines with a rejection reason."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.json_text import quote_numbers, read_json_number, read_object
from ledgerlake.functions.parsing import read_event_time
from ledgerlake.lake import Lake
from ledgerlake.schemas import EVENT_FIELDS, to_ddl

_REJECTION_REASON_SQL = """
    CASE WHEN event IS NULL THEN 'malformed_json'
         WHEN event.event_id IS NULL THEN 'missing_event_id'
         WHEN event.customer_id IS NULL THEN 'missing_customer_id' END
"""


def _parse_lines(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    permissive_schema = to_ddl(
        {
            name: "string" if data_type == "string" else "variant"
            for name, data_type in fields.items()
        }
    )
    json_text = quote_numbers(
        "line", [name for name, data_type in fields.items() if data_type == "string"]
    )
    parsed = lines.filter("trim(line) <> ''").withColumn(
        "event", read_object(json_text, permissive_schema)
    )
    return parsed.withColumn("reason", F.expr(_REJECTION_REASON_SQL))


def parse_valid_events(
    lines: DataFrame, fields: Mapping[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Return ``fields`` and ``source_file`` for each JSON object that has an ``event_id`` and a ``customer_id``."""
    columns = [
        (
            F.expr(f"event.{name}")
            if data_type == "string"
            else read_json_number(f"event.{name}", data_type)
        ).alias(name)
        for name, data_type in fields.items()
    ]
    return (
        _parse_lines(lines, fields)
        .filter("reason IS NULL")
        .select(*columns, "source_file")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw text and rejection reason of each invalid, non-blank line."""
    parsed = _parse_lines(lines, {"event_id": "string", "customer_id": "string"})
    return parsed.filter("reason IS NOT NULL").selectExpr(
        "source_file", "line AS raw_line", "reason"
    )


def start_event_ingest(
    lake: Lake,
    lines: DataFrame,
    fields: Mapping[str, str] = EVENT_FIELDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append the valid events to ``bronze_events``. Restarting with additional ``fields`` evolves the schema."""
    events = parse_valid_events(lines, fields).withColumn(
        "event_time", read_event_time("event_ts")
    )
    return lake.stream_table("bronze_events").start_appending(events, every)


def start_event_quarantine(
    lake: Lake, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the rejected lines to ``bronze_event_quarantine``."""
    return lake.stream_table("bronze_event_quarantine").start_appending(
        get_rejected_lines(lines), every
    )
