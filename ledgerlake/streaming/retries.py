"""Match failed payments to their successful retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.lake import Lake
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.session import get_shuffle_partitions
from ledgerlake.sources.scratch import materialize, temporary_folder
from ledgerlake.sources.stream_tables import start_foreach_batch
from ledgerlake.streaming.event_log import append_and_read_nearby_events
from ledgerlake.streaming.scoring import score, parse_event_times

RETRY_WINDOW_SECONDS = 600

# Each salt bucket joins roughly this many failures of a payment with as many completions.
ATTEMPTS_PER_SALT_BUCKET = 256

# A retry must match the failed payment on these columns.
_PAYMENT_KEYS = ("customer_id", "product_id", "currency", "amount")
_ATTEMPT_COLUMNS = ("event_id", "event_time", "is_failed", *_PAYMENT_KEYS)


def match_retries(attempts: DataFrame, temp_dir: str) -> DataFrame:
    """Join failures to completions within the retry window, where at least one side has ``is_new`` set.

    The join key includes a time bucket the size of the retry window, so distant attempts are never
    compared. Skewed keys are salted on both sides to distribute their pairs across tasks. The
    result is only readable while ``temp_dir`` exists.
    """
    time_bucket = f"floor(unix_seconds(event_time) / {RETRY_WINDOW_SECONDS})"
    bucketed_df = materialize(
        attempts.selectExpr(
            "*", f"explode(sequence({time_bucket}, {time_bucket} + is_failed)) AS slot"
        ),
        temp_dir,
    )
    join_keys = [*_PAYMENT_KEYS, "slot", "grid_row", "grid_column"]
    # Set the partition count explicitly, as Spark would size partitions by the join's input rather than its output.
    salted_df = _salt_attempts(bucketed_df, temp_dir).repartition(
        get_shuffle_partitions(attempts.sparkSession), *join_keys
    )
    failures = salted_df.filter("is_failed = 1").selectExpr(
        *join_keys,
        "event_id AS failed_event_id",
        "event_time AS failed_time",
        "is_new AS failure_is_new",
    )
    completions = salted_df.filter("is_failed = 0").selectExpr(
        *join_keys, "event_id AS retry_event_id", "event_time AS retry_time", "is_new"
    )
    matches = failures.join(completions, join_keys).filter(
        "(is_new OR failure_is_new) AND retry_event_id <> failed_event_id"
        f" AND retry_time >= failed_time AND retry_time <= failed_time + INTERVAL {RETRY_WINDOW_SECONDS} SECONDS"
    )
    return matches.select(
        "failed_event_id", "failed_time", "retry_event_id", "retry_time", *_PAYMENT_KEYS
    )


def _salt_attempts(bucketed_df: DataFrame, temp_dir: str) -> DataFrame:
    """Salt skewed keys on a 2D grid, replicating each failure across one row and each completion down one column."""
    axis_predicates = {"grid_row": "is_failed = 1", "grid_column": "is_failed = 0"}
    grid_sizes = (
        F.expr(f"1 + count_if({predicate}) DIV {ATTEMPTS_PER_SALT_BUCKET} AS {axis}s")
        for axis, predicate in axis_predicates.items()
    )
    skewed_keys = (
        bucketed_df.groupBy(*_PAYMENT_KEYS, "slot")
        .agg(*grid_sizes)
        .filter("grid_rows * grid_columns > 1")
    )
    salted_df = lookup_join(
        bucketed_df,
        materialize(skewed_keys, temp_dir),
        [*_PAYMENT_KEYS, "slot"],
        spread_by="event_id, event_time",
    )
    for axis, predicate in axis_predicates.items():
        salt_count = f"coalesce({axis}s, 1)"
        salts = f"IF({predicate}, array(pmod(xxhash64(event_id, event_time), {salt_count})), sequence(0, {salt_count} - 1))"
        salted_df = salted_df.withColumn(axis, F.expr(f"explode({salts})"))
    return salted_df


def start_retry_matching(
    lake: Lake, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each match to ``gold_payment_retries`` in the micro-batch where its second event arrives.

    An attempt is only marked as new on first arrival, so redelivered events produce no duplicate matches.
    """
    matches_table = lake.table("gold_payment_retries")
    state_table = lake.table("state_payment_attempts")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(lake.spark) as temp_dir:
            matches_table.append(
                match_retries(
                    append_and_read_nearby_events(
                        state_table, batch_df, batch_id, RETRY_WINDOW_SECONDS
                    ),
                    temp_dir,
                ),
                batch_id,
            )

    terminal_events = parse_event_times(score(events)).filter(
        "is_failed = 1 OR is_completed = 1"
    )
    return start_foreach_batch(
        terminal_events.select(*_ATTEMPT_COLUMNS).dropna(),
        matches_table,
        process_batch,
        every,
    )
