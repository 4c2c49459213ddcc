"""Calendar attributes, always computed in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(INT(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.expr(f"INT(pmod(unix_seconds({timestamp}), 86400) DIV 3600)")


def epoch_hour(timestamp: str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return F.expr(f"floor(unix_seconds({timestamp}) / 3600)")


def is_weekend(date_col: str) -> Column:
    """Return 1 for Saturday and Sunday, 0 for other days."""
    return F.expr(f"INT(weekday({date_col}) >= 5)")
