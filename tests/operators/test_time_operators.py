"""Test rolling sums and sessionization against plain Python reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.sessions import merge_sessions, preaggregate_sessions
from ledgerlake.operators.trailing import add_rolling_sums
from ledgerlake.sources.scratch import create_local_dataframe
from tests.comparison import sort_rows, largest_task_share, collect_rows

SCHEMA = "key string, second int, value int"
PERIOD = 10


@pytest.fixture
def events():
    """Return events spanning the Unix epoch, dense enough to include timestamp ties and gaps of exactly one period."""
    rng = random.Random(4)
    return [
        (rng.choice("aaabc"), rng.randrange(-400, 400), rng.choice([1, 5, -3, None]))
        for _ in range(400)
    ]


def test_rolling_sum_covers_window_ending_at_each_row(spark, events):
    df = create_local_dataframe(spark, [*events, ("a", None, 1)], SCHEMA).withColumn(
        "at", F.timestamp_seconds("second")
    )
    expected = []
    for key, second, value in events:
        window_values = [
            v or 0 for k, s, v in events if k == key and second - PERIOD < s <= second
        ]
        expected.append((key, second, value, len(window_values), sum(window_values)))
    rolling_df = add_rolling_sums(
        df, "key", "at", PERIOD, {"count": "1", "sum": "value"}
    )
    assert collect_rows(rolling_df.drop("at")) == sort_rows(expected)


def test_rolling_sums_distribute_single_key_across_tasks(spark, at_scale):
    df = spark.range(20_000).selectExpr(
        "'a' AS key", "timestamp_seconds(id DIV 4) AS at"
    )
    assert (
        largest_task_share(add_rolling_sums(df, "key", "at", PERIOD, {"count": "1"}))
        < 0.2
    )


def test_session_ends_when_inactivity_exceeds_gap(spark, events):
    expected = []
    for key, second in sorted(event[:2] for event in events):
        if not expected or expected[-1][0] != key or second - expected[-1][2] > PERIOD:
            expected.append([key, second, second, 0])
        expected[-1][2:] = second, expected[-1][3] + 1

    ts_expr = "timestamp_seconds(second)"
    intervals_df = create_local_dataframe(spark, events, SCHEMA).selectExpr(
        "key", f"{ts_expr} AS first", f"{ts_expr} AS last", "1 AS events"
    )
    session_args = ("key", "first", "last", PERIOD, {"events": F.sum})
    sessions_df = merge_sessions(
        preaggregate_sessions(intervals_df, *session_args), *session_args
    )
    assert collect_rows(
        sessions_df, "key", "unix_seconds(first)", "unix_seconds(last)", "events"
    ) == sort_rows(expected)
