"""Check that small micro-batches do little I/O on large tables and that skewed keys are spread across tasks."""

import pytest

from ledgerlake.sources import keyed_tables
from ledgerlake.sources.scratch import new_scratch_path
from ledgerlake.sources.tables import Table
from ledgerlake.streaming import customers, event_log, lateness, retries
from tests.builders import event, make_raw_input
from tests.comparison import largest_task_share, get_query_plan, collect_rows

# Two days of hourly payments for each of 50 customers.
HISTORY = [
    event(
        f"{day} {hour} {customer}",
        f"2024-01-{day}T{hour:02}:00:00",
        customer_id=f"C{customer}",
        batch_num=day,
    )
    for day in (10, 11)
    for hour in range(24)
    for customer in range(50)
]


@pytest.mark.parametrize(
    ("start", "times", "most_read", "most_written"),
    [
        (customers.start_customer_totals, ["11T23:05:00"], 0, 1),
        (customers.start_sessions, ["11T23:05:00"], 100, 2),
        (customers.start_sessions, ["10T02:05:00", "11T23:05:00"], 250, 4),
        (customers.start_velocity_alerts, ["11T23:05:00"], 101, 1),
        (retries.start_retry_matching, ["11T23:05:00"], 101, 1),
    ],
)
def test_incremental_io_is_limited_to_hours_near_new_events(
    spark, deliver, monkeypatch, start, times, most_read, most_written
):
    deliver(start, make_raw_input(spark, "txn_events", *HISTORY))
    reads = []
    writes = []
    original_read = Table.read
    original_draft = Table.draft
    monkeypatch.setattr(
        Table, "read", lambda *args: reads.append(original_read(*args)) or reads[-1]
    )
    monkeypatch.setattr(
        Table, "draft", lambda *args: writes.append(original_draft(*args)) or writes[-1]
    )

    deliver(
        start,
        make_raw_input(
            spark, "txn_events", *(event(time, f"2024-01-{time}") for time in times)
        ),
    )

    assert max((df.count() for df in reads), default=0) <= most_read
    assert 0 < sum(write.row_count for write in writes) <= most_written


@pytest.mark.parametrize(
    ("start", "state", "result", "counts"),
    [
        (
            customers.start_sessions,
            "gold_customer_sessions",
            "gold_customer_sessions",
            [(5,)],
        ),
        (
            customers.start_velocity_alerts,
            "state_velocity_events",
            "gold_velocity_alerts",
            [(5,), (5,)],
        ),
    ],
)
def test_hourly_partitions_are_compacted(
    spark, lake, deliver, monkeypatch, start, state, result, counts
):
    monkeypatch.setattr(keyed_tables, "UPDATES_PER_COMPACTION", 1)
    monkeypatch.setattr(event_log, "MAX_APPENDS", 1)
    for seconds in ("3", "42", "1", "5"):
        deliver(
            start,
            make_raw_input(
                spark,
                "txn_events",
                *(event(sec, f"2024-01-11T10:00:0{sec}") for sec in seconds),
            ),
        )
    assert len(lake.table(state).version().folders) == 2
    assert collect_rows(lake.view(result), "event_count") == counts


def test_skewed_retry_join_key_is_spread_across_tasks(spark, at_scale):
    attempts = spark.range(2000).selectExpr(
        "STRING(id) AS event_id",
        "timestamp_seconds(id % 2) AS event_time",
        "INT(1 - id % 2) AS is_failed",
        *(
            f"'same' AS {name}"
            for name in ("customer_id", "product_id", "currency", "amount")
        ),
        "true AS is_new",
    )
    matches = retries.match_retries(attempts, new_scratch_path(spark)).select(
        "failed_event_id", "retry_event_id"
    )
    assert matches.count() == matches.distinct().count() == 1000 * 1000
    assert largest_task_share(matches) < 0.35


def test_lateness_report_does_not_shuffle_events(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    plan = get_query_plan(
        lateness.compare_lateness_thresholds(
            make_raw_input(spark, "txn_events", *HISTORY)
        )
    )
    assert "hashpartitioning" not in plan
