"""Test event-time boundaries of hourly windows, sessions, velocity alerts and retries across micro-batches."""

from ledgerlake.streaming import customers, hourly, lateness, recovery, retries
from tests.builders import event, make_raw_input
from tests.comparison import collect_rows


def at(spark, *times: str):
    return make_raw_input(
        spark, "txn_events", *(event(time, f"2024-01-{time}") for time in times)
    )


def test_hourly_window_is_emitted_once_and_drops_events_after_closing(
    spark, lake, deliver
):
    def get_hourly_counts() -> list[tuple]:
        windows = collect_rows(
            lake.stream_table("gold_streaming_kpi_live").read(),
            "window_start",
            "total_events",
        )
        return [(start.hour, count) for start, count in windows]

    deliver(hourly.start_live_hourly_kpi, at(spark, "10T09:00:00", "10T10:09:59"))
    assert get_hourly_counts() == []
    deliver(hourly.start_live_hourly_kpi, at(spark, "10T09:59:59", "10T10:10:00"))
    assert get_hourly_counts() == [(9, 2)]
    deliver(hourly.start_live_hourly_kpi, at(spark, "10T09:30:00", "10T11:10:00"))
    assert sorted(get_hourly_counts()) == [(9, 2), (10, 2)]


def test_hourly_windows_before_1970_are_emitted(spark, lake, deliver):
    events = make_raw_input(
        spark, "txn_events", event("old", "1900-01-01T00:20:00"), event("new")
    )
    deliver(hourly.start_live_hourly_kpi, events)
    [(start, end)] = collect_rows(
        lake.stream_table("gold_streaming_kpi_live").read(),
        "window_start",
        "window_end",
    )
    assert (start.isoformat(), end.isoformat()) == (
        "1900-01-01T00:00:00",
        "1900-01-01T01:00:00",
    )


def test_late_event_is_flagged_as_dropped_only_if_its_window_had_closed(
    spark, lake, deliver
):
    times = [
        (1, "10:10:00"),
        (2, "09:59:59"),
        (2, "10:00:00"),
        (2, "11:09:59"),
        (3, "10:30:00"),
    ]
    events = [
        event(time, f"2024-01-10T{time}", batch_num=batch_num)
        for batch_num, time in times
    ]
    deliver(lateness.start_late_events, make_raw_input(spark, "txn_events", *events))
    late_events = collect_rows(
        lake.view("silver_late_events"), "event_id", "seconds_behind", "hour_closed"
    )
    assert late_events == [("09:59:59", 601, 1), ("10:30:00", 2399, 0)]


def test_recovery_backfills_dropped_events_into_their_windows_once(
    spark, lake, deliver
):
    def get_hourly_kpis() -> list[tuple]:
        windows = collect_rows(
            kpi_table.read(),
            "window_start",
            "total_events",
            "recovered_rows",
            "total_volume_usd",
        )
        return sorted((start.day, start.hour, *metrics) for start, *metrics in windows)

    kpi_table = lake.table(recovery.KPI_TABLE)
    deliver(
        recovery.start_closing_hours,
        at(spark, "08T09:00:00", "10T09:00:00", "10T10:10:00"),
    )
    deliver(
        recovery.start_closing_hours,
        at(spark, "10T07:00:00", "10T09:59:59", "10T10:00:00"),
    )
    assert get_hourly_kpis() == [(8, 9, 1, 0, 5.0), (10, 9, 1, 0, 5.0)]
    unaffected_files = kpi_table.read([("2024-01-08",)]).inputFiles()

    assert [recovery.recover_lost_events(lake) for _ in range(2)] == [2, 0]
    deliver(recovery.start_closing_hours, at(spark, "10T09:30:00"))
    assert recovery.recover_lost_events(lake) == 1

    assert get_hourly_kpis() == [
        (8, 9, 1, 0, 5.0),
        (10, 7, 1, 1, 5.0),
        (10, 9, 3, 2, 15.0),
    ]
    assert kpi_table.read([("2024-01-08",)]).inputFiles() == unaffected_files


def test_late_event_merges_two_sessions_across_midnight(spark, lake, deliver):
    deliver(
        customers.start_sessions,
        at(spark, "08T12:00:00", "10T23:30:00", "11T00:30:00", "11T01:00:00.000001Z"),
    )
    sessions = lake.table("gold_customer_sessions")
    unaffected_files = sessions.read([min(sessions.partitions())]).inputFiles()

    deliver(customers.start_sessions, at(spark, "11T00:00:00"))

    rows = collect_rows(sessions.read(), "session_start", "event_count")
    assert sorted((start.day, start.hour, count) for start, count in rows) == [
        (8, 12, 1),
        (10, 23, 3),
        (11, 1, 1),
    ]
    assert sessions.read([min(sessions.partitions())]).inputFiles() == unaffected_files


def test_late_event_merges_into_session_ending_many_hours_later(spark, lake, deliver):
    half_hourly_times = [
        f"10T{hour:02}:{minute}:00" for hour in range(2, 24) for minute in ("00", "30")
    ]
    deliver(customers.start_sessions, at(spark, "10T01:00:00", *half_hourly_times))
    deliver(customers.start_sessions, at(spark, "10T01:30:00"))
    deliver(customers.start_sessions, at(spark, "10T12:10:00", "11T00:00:00"))
    [(start, count)] = collect_rows(
        lake.view("gold_customer_sessions"), "session_start", "event_count"
    )
    assert (start.isoformat(), count) == ("2024-01-10T01:00:00", 48)


def test_velocity_alert_counts_late_events_but_not_duplicates(spark, lake, deliver):
    times = ["11T00:00:00", "11T00:01:00", "11T00:02:00", "11T00:04:59"]
    deliver(customers.start_velocity_alerts, at(spark, *times, times[0], "11T00:10:00"))
    assert lake.table("gold_velocity_alerts").read().count() == 0
    deliver(customers.start_velocity_alerts, at(spark, times[1], "10T23:55:00"))
    ((start, count),) = collect_rows(
        lake.table("gold_velocity_alerts").read(), "window_start", "event_count"
    )
    assert (start.isoformat(), count) == ("2024-01-10T23:55:00", 5)


def test_retries_match_within_ten_minutes_despite_out_of_order_arrival(
    spark, lake, deliver
):
    completion_times = [
        "10T23:54:59",
        "10T23:55:00",
        "11T00:05:00",
        "11T00:05:00.000001Z",
    ]
    deliver(retries.start_retry_matching, at(spark, *completion_times))
    failure = event("failed", "2024-01-10T23:55:00", status="Failed")
    deliver(
        retries.start_retry_matching,
        make_raw_input(
            spark, "txn_events", failure, failure, failure | {"amount": 6.0}
        ),
    )
    matches = collect_rows(
        lake.table("gold_payment_retries").read(), "failed_event_id", "retry_event_id"
    )
    assert matches == [("failed", "10T23:55:00"), ("failed", "11T00:05:00")]
