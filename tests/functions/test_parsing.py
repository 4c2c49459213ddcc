from datetime import UTC, date, datetime

import pytest

from ledgerlake.functions import parsing
from ledgerlake.functions.dates import is_weekend, utc_date, utc_hour
from tests.builders import evaluate_expression

NOON = datetime(2024, 3, 10, 12, 0, 0, tzinfo=UTC)

VALID_INPUTS = {
    parsing.read_number: {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+1e3": 1000.0,
        "1E-2": 0.01,
        "007": 7.0,
    },
    parsing.read_integer: {
        "0": 0,
        " +1 ": 1,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    },
    parsing.read_date: {"2024-02-29": date(2024, 2, 29), "9999-12-31": date.max},
    # 02:30 on this date falls in the session time zone's daylight saving gap.
    parsing.read_timestamp: {
        "2024-03-10 12:00:00": NOON,
        "2024-03-10 02:30:00": NOON.replace(hour=2, minute=30),
    },
    parsing.read_event_time: {
        "2024-03-10T12:00:00": NOON,
        "2024-03-10T12:00:00.000042Z": NOON.replace(microsecond=42),
    },
}
INVALID_INPUTS = {
    parsing.read_number: [
        "abc",
        "1,204.50",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1\n",
        "\t1",
        "１",
    ],
    parsing.read_integer: ["1.0", "1e0", "true", "2147483648", "1 1"],
    parsing.read_date: [
        "2023-02-29",
        "2024-1-5",
        "2024-01",
        " 2024-01-05",
        "2024-01-05 00:00:00",
        "05/01/2024",
    ],
    parsing.read_timestamp: [
        "2024-03-10",
        "2024-03-10T12:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 12:00:60",
    ],
    parsing.read_event_time: [
        "2024-03-10 12:00:00",
        "2024-03-10T12:00:00Z",
        "2024-03-10T12:00:00.123Z",
        "yesterday",
    ],
}


@pytest.mark.parametrize("read", VALID_INPUTS)
def test_parses_valid_input(spark, read):
    rows = [(text,) for text in VALID_INPUTS[read]]
    assert evaluate_expression(spark, read("text"), "text string", rows) == list(
        VALID_INPUTS[read].values()
    )


@pytest.mark.parametrize("read", INVALID_INPUTS)
def test_returns_null_for_invalid_input(spark, read):
    rows = [(text,) for text in [None, "", " ", *INVALID_INPUTS[read]]]
    assert evaluate_expression(spark, read("text"), "text string", rows) == [
        None
    ] * len(rows)


def test_normalize_code_trims_spaces_but_not_other_whitespace(spark):
    codes = [(" eur ",), ("\tusd",), (None,)]
    assert evaluate_expression(
        spark, parsing.normalize_code("code"), "code string", codes
    ) == ["EUR", "\tUSD", None]


def test_date_and_hour_are_extracted_in_utc(spark):
    timestamps = [
        (datetime(2024, 1, 1, 0, 0, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, 59, tzinfo=UTC),),
        (None,),
    ]
    assert evaluate_expression(spark, utc_date("at"), "at timestamp", timestamps) == [
        date(2024, 1, 1),
        date(1969, 12, 31),
        None,
    ]
    assert evaluate_expression(spark, utc_hour("at"), "at timestamp", timestamps) == [
        0,
        23,
        None,
    ]


def test_is_weekend_flags_saturday_and_sunday(spark):
    friday_to_monday = [(date(2024, 1, day),) for day in range(12, 16)]
    assert evaluate_expression(
        spark, is_weekend("day"), "day date", friday_to_monday
    ) == [0, 1, 1, 0]
