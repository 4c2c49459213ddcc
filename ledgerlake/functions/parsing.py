"""Strict parsers for raw strings. Values that don't match an accepted format become null.

Spark's casts are too permissive (``NaN``, ``1d``, ``2024-1-5``) and raise on other malformed input, so
every value is validated against a regex first. Results don't depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r" *[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)? *"
_INTEGER_PATTERN = r" *[+-]?\d+ *"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def _matches(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'^{pattern}\z'"


def read_number(column: str) -> Column:
    """Parse a finite double with optional sign, fraction and exponent, ignoring surrounding spaces."""
    value = f"try_cast({column} AS DOUBLE)"
    return F.expr(
        f"IF({_matches(column, _NUMBER_PATTERN)} AND abs({value}) < DOUBLE('Infinity'), {value}, NULL)"
    )


def read_integer(column: str) -> Column:
    """Parse a 32-bit integer with an optional sign, ignoring surrounding spaces."""
    return F.expr(
        f"IF({_matches(column, _INTEGER_PATTERN)}, try_cast({column} AS INT), NULL)"
    )


def read_date(column: str) -> Column:
    """Parse ``yyyy-MM-dd`` as a date."""
    return F.expr(
        f"IF({_matches(column, _DATE_PATTERN)}, try_cast({column} AS DATE), NULL)"
    )


def read_timestamp(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp."""
    matches_format = _matches(column, f"{_DATE_PATTERN} {_TIME_PATTERN}")
    return F.expr(f"IF({matches_format}, try_cast({column} || 'Z' AS TIMESTAMP), NULL)")


def parse_timestamp_ntz(column: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone."""
    matches_format = _matches(column, f"{_DATE_PATTERN} {_TIME_PATTERN}")
    return F.expr(f"IF({matches_format}, try_cast({column} AS TIMESTAMP_NTZ), NULL)")


def read_event_time(column: str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss``, with an optional ``.ffffffZ`` suffix, as a UTC timestamp."""
    matches_format = _matches(
        column, _DATE_PATTERN + "T" + _TIME_PATTERN + r"(?:\.\d{6}Z)?"
    )
    return F.expr(
        f"IF({matches_format}, try_cast(replace({column}, 'Z', '') || 'Z' AS TIMESTAMP), NULL)"
    )


def normalize_code(column: str) -> Column:
    """Trim and uppercase a code, such as a currency code."""
    return F.expr(f"upper(trim({column}))")
