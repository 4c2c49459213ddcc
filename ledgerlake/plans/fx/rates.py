"""Validation, deduplication and as-of lookup of exchange rates, quoted in currency units per USD."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import (
    normalize_code,
    read_date,
    read_number,
    parse_timestamp_ntz,
)
from ledgerlake.operators.lookup import lookup_join


def _parse_valid_rates(raw_rates: DataFrame) -> DataFrame:
    parsed = raw_rates.withColumns(
        {
            "currency": normalize_code("quote_currency"),
            "rate_date": read_date("rate_date"),
            "fx_rate": read_number("exchange_rate"),
            "received": parse_timestamp_ntz("ingestion_ts"),
        }
    )
    return parsed.filter(
        "currency IS NOT NULL AND rate_date IS NOT NULL AND fx_rate > 0"
    )


def get_daily_rates(raw_rates: DataFrame) -> DataFrame:
    """Deduplicate rates per currency and day, keeping the latest ingested and breaking ties by highest rate."""
    grouped = _parse_valid_rates(raw_rates).groupBy("currency", "rate_date")
    deduped = grouped.agg(F.expr("max(struct(received, fx_rate)).fx_rate AS fx_rate"))
    return deduped.withColumn(
        "is_latest",
        F.expr("INT(rate_date = max(rate_date) OVER (PARTITION BY currency))"),
    )


def get_latest_rates(raw_rates: DataFrame) -> DataFrame:
    """Return (``currency``, ``fx_rate``) for each currency's latest date in :func:`get_daily_rates`."""
    latest_rate = F.expr("max(struct(rate_date, received, fx_rate)).fx_rate AS fx_rate")
    return _parse_valid_rates(raw_rates).groupBy("currency").agg(latest_rate)


def summarize_rates(rates: DataFrame) -> DataFrame:
    """Return each currency's trading day count, date range and min, max and mean daily rate."""
    return rates.groupBy("currency").agg(
        F.count("*").alias("trading_days"),
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        F.min("fx_rate").alias("min_rate"),
        F.max("fx_rate").alias("max_rate"),
        F.avg("fx_rate").alias("mean_rate"),
    )


def with_rate_as_of(df: DataFrame, rates: DataFrame, date_col: str) -> DataFrame:
    """Add the currency's latest ``rate_date`` and ``fx_rate`` as of ``date_col``, or nulls if there is none.

    Each daily rate is exploded into one row per week in which it is valid. This turns the as-of join
    into an equi-join with at most seven candidates per row, which also works on a stream. Dates after
    the currency's last rate are clamped to that rate's date for the lookup.
    """
    valid_to = "coalesce(lead(rate_date) OVER (PARTITION BY currency ORDER BY rate_date) - 1, rate_date)"
    intervals = rates.selectExpr(
        "currency", "rate_date", "fx_rate", f"{valid_to} AS _valid_to"
    )
    by_week = intervals.withColumn(
        "_week",
        F.expr(f"explode(sequence({_week('rate_date')}, {_week('_valid_to')}))"),
    )

    last_rate_dates = rates.groupBy("currency").agg(
        F.max("rate_date").alias("_last_day")
    )
    lookup_date = f"IF({date_col} > _last_day, _last_day, {date_col})"
    with_week = lookup_join(df, last_rate_dates, ["currency"]).withColumn(
        "_week", F.expr(_week(lookup_date))
    )
    joined = lookup_join(
        with_week,
        by_week,
        ["currency", "_week"],
        condition=f"{lookup_date} BETWEEN rate_date AND _valid_to",
    )
    return joined.drop("_last_day", "_week", "_valid_to")


def _week(date_expr: str) -> str:
    return f"unix_date({date_expr}) DIV 7"
