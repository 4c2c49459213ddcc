"""An event log table that holds the state of streams with unbounded lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import epoch_hour
from ledgerlake.sources.tables import Table

# Compact fragmented hourly partitions after more than this many appends, to limit small files.
MAX_APPENDS = 32


def append_and_read_nearby_events(
    log_table: Table, batch_df: DataFrame, delivery: int, window_seconds: int
) -> DataFrame:
    """Append a micro-batch to the log and return its events plus same-customer events within ``window_seconds``.

    Events are deduplicated and flagged ``is_new`` if no earlier batch contained them. The log is
    partitioned by ``event_hour`` and only the batch's hours and adjacent ones are read, so
    ``window_seconds`` must not exceed one hour.
    """
    metadata_columns = {
        "delivery": F.lit(delivery),
        "event_hour": epoch_hour("event_time"),
    }
    write_result = log_table.append(
        log_table.gathered(batch_df.distinct().withColumns(metadata_columns))
    )
    appended_events = log_table.read_back(write_result)
    if not write_result.base.number:
        return appended_events.selectExpr(*batch_df.columns, "true AS is_new")

    log_table.consolidate(MAX_APPENDS)
    bucket_sql = f"floor(unix_seconds(event_time) / {window_seconds})"
    nearby_buckets = appended_events.selectExpr(
        "customer_id", f"explode(sequence({bucket_sql} - 1, {bucket_sql} + 1)) AS slot"
    ).distinct()
    hour_partitions = {
        (int(hour) + offset,)
        for (hour,) in write_result.partitions
        for offset in (-1, 0, 1)
    }
    logged_events = log_table.read(hour_partitions).withColumn(
        "slot", F.expr(bucket_sql)
    )
    nearby_events = logged_events.join(
        nearby_buckets, ["customer_id", "slot"], "left_semi"
    )
    return nearby_events.groupBy(*batch_df.columns).agg(
        F.expr(f"min(delivery) = {delivery} AS is_new")
    )
