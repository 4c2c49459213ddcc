"""Check that streaming output is the same regardless of micro-batch boundaries and restarts."""

from functools import partial, partialmethod

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake.sources.inputs import read_input, stream_input
from ledgerlake.sources.stream_tables import await_all
from ledgerlake.sources.tables import Table
from ledgerlake.streaming import (
    customers,
    lateness,
    layer,
    recovery,
    redelivery,
    retries,
)
from tests.builders import DAY
from tests.comparison import STATEMENTS, assert_matches_sql, collect_rows, run_sql

HASHED_BATCHES = [f"pmod(hash(*), 3) = {bucket}" for bucket in range(3)]
ORDERED_BATCHES = [
    "batch_num <= 9",
    "batch_num BETWEEN 10 AND 19 OR batch_num IS NULL",
    "batch_num >= 20",
]
NULLS_LAST_BATCHES = [
    "batch_num <= 9",
    "batch_num BETWEEN 10 AND 19",
    "batch_num >= 20 OR batch_num IS NULL",
]
OVERLAPPING_BATCHES = [
    f"pmod(hash(*), 4) IN ({bucket}, {bucket + 1})" for bucket in range(3)
]

# Query name -> (job start function, output table, filter predicate for each input batch).
JOBS = {
    "stream_customer_totals": (
        customers.start_customer_totals,
        "gold_live_customer_totals",
        HASHED_BATCHES,
    ),
    "stream_customer_sessions": (
        customers.start_sessions,
        "gold_customer_sessions",
        HASHED_BATCHES,
    ),
    "stream_velocity_alerts": (
        customers.start_velocity_alerts,
        "gold_velocity_alerts",
        OVERLAPPING_BATCHES,
    ),
    "stream_failed_retry_match": (
        retries.start_retry_matching,
        "gold_payment_retries",
        OVERLAPPING_BATCHES,
    ),
    "stream_late_events": (
        lateness.start_late_events,
        "silver_late_events",
        ORDERED_BATCHES,
    ),
    "late_events_reprocess": (
        recovery.start_closing_hours,
        recovery.KPI_TABLE,
        NULLS_LAST_BATCHES,
    ),
}


@pytest.fixture
def events(spark, odd_data):
    return read_input(spark, odd_data, "txn_events")


def assert_matches_query(query: str, actual_df, data_dir: str) -> None:
    statement = STATEMENTS.statement(query)
    assert not actual_df.isEmpty()
    assert_matches_sql(
        actual_df.select(*run_sql(statement, data_dir).columns), statement, data_dir
    )


@pytest.mark.parametrize("query", JOBS)
def test_job_recovers_from_crash_before_or_after_publish(
    lake, deliver, events, odd_data, monkeypatch, query
):
    start, table_name, (first, second, third) = JOBS[query]
    original_publish = Table.publish

    def simulate_crash(table, *args, after_publish):
        if table.name != table_name:
            return original_publish(table, *args)
        if after_publish:
            original_publish(table, *args)
        raise OSError("power cut")

    deliver(start, events.filter(first))
    for batch_filter, after_publish in ((second, False), (third, True)):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(
                Table,
                "publish",
                partialmethod(simulate_crash, after_publish=after_publish),
            )
            deliver(start, events.filter(batch_filter))
        deliver(start, None)
    if table_name == recovery.KPI_TABLE:
        recovery.recover_lost_events(lake)
    assert_matches_query(query, lake.table(table_name).read(), odd_data)


def test_events_and_alerts_are_appended_exactly_once(lake, deliver, events, odd_data):
    for batch_filter in HASHED_BATCHES:
        deliver(
            partial(layer.start_silver_events, batch_date=DAY),
            events.filter(batch_filter),
        )
        deliver(layer.start_alerts, None)
    deliver(layer.start_alerts, None)
    assert_matches_query(
        "stream_silver_events",
        lake.stream_table(layer.SILVER_EVENTS_TABLE).read(),
        odd_data,
    )
    assert_matches_query(
        "stream_alerts", lake.stream_table(layer.ALERTS_TABLE).read(), odd_data
    )


def test_events_are_deduplicated_by_event_id(lake, deliver, events):
    for batch_filter in OVERLAPPING_BATCHES:
        deliver(redelivery.start_unique_events, events.filter(batch_filter))
    stored = collect_rows(lake.stream_table("silver_unique_events").read())
    delivered = set(collect_rows(events))
    assert set(stored) <= delivered
    assert sorted(row[0] for row in stored) == sorted(
        {row[0] for row in delivered} - {None}
    )


def test_silver_merge_handles_out_of_order_and_duplicate_transactions(
    spark, lake, deliver, odd_data
):
    raw, rates = (
        read_input(spark, odd_data, name)
        for name in ("transactions_raw", "fx_rates_raw")
    )
    for batch_filter in OVERLAPPING_BATCHES:
        start = partial(redelivery.start_silver_merge, raw_rates=rates, batch_date=DAY)
        deliver(start, raw.filter(batch_filter), "transactions_raw")
    assert_matches_query(
        "silver_transactions", lake.table("silver_transactions_merged").read(), odd_data
    )


def test_await_all_stops_other_streams_when_one_fails(spark, lake, odd_data):
    stream = stream_input(spark, odd_data, "txn_events")
    healthy_query = layer.start_alerts(lake, stream, every="1 second")
    failing_query = layer.start_silver_events(
        lake, stream.filter("raise_error('bad disk') IS NULL"), DAY
    )
    with pytest.raises(StreamingQueryException, match="bad disk"):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive
