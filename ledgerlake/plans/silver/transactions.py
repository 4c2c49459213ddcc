"""Transform raw string-typed transactions into silver rows."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import rules
from ledgerlake.functions.dates import utc_hour
from ledgerlake.functions.money import convert
from ledgerlake.functions.parsing import (
    normalize_code,
    read_date,
    read_integer,
    read_number,
    read_timestamp,
    parse_timestamp_ntz,
)
from ledgerlake.operators.dedup import deduplicate_with_bitmap
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.plans.fx.rates import get_latest_rates
from ledgerlake.schemas import REQUIRED_TRANSACTION_COLUMNS, TRANSACTION_COLUMNS

MONEY_COLUMNS = ("amount", "amount_usd", "fee_charged", "net_amount_usd")

# Parser for each column that has a non-string type in silver.
COLUMN_PARSERS = {
    "transaction_date": read_date,
    "transaction_ts": read_timestamp,
    **dict.fromkeys(MONEY_COLUMNS, read_number),
    "risk_flag": read_integer,
    "is_international": read_integer,
}

# These follow all business columns in the deduplication tie-break, so omitting them doesn't affect other values.
PROVENANCE_COLUMNS = ("reference_number", "batch_date", "source_system")

HAS_REQUIRED_FIELDS = " AND ".join(
    f"{name} IS NOT NULL" for name in REQUIRED_TRANSACTION_COLUMNS
)


def build_version_ordering(raw_exprs: Mapping[str, str]) -> list[Column]:
    """Build the sort keys for a transaction's versions: ``ingestion_ts``, then each column's raw string value.

    The raw values break ties independently of row order. ``raw_exprs`` maps each column name
    to the SQL expression for its raw value.
    """
    tie_breakers = [
        F.expr(raw_exprs[name]) for name in TRANSACTION_COLUMNS[1:] if name in raw_exprs
    ]
    return [parse_timestamp_ntz("ingestion_ts"), *tie_breakers]


def get_latest_versions(raw_df: DataFrame) -> DataFrame:
    """Drop rows with missing required fields and return the latest raw row for each transaction."""
    columns = [name for name in raw_df.columns if name in TRANSACTION_COLUMNS]
    valid_df = raw_df.filter(HAS_REQUIRED_FIELDS).selectExpr(*columns)
    return deduplicate_with_bitmap(
        valid_df,
        ["transaction_id"],
        build_version_ordering({name: name for name in columns}),
    )


def conform(
    transactions_df: DataFrame,
    rates_df: DataFrame,
    batch_date: date,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Cast raw columns, convert amounts using ``rates_df`` (one row per currency) and derive the business columns.

    ``traffic`` is passed to :func:`~ledgerlake.operators.lookup.lookup_join`.
    """
    typed_df = transactions_df.withColumns(
        {
            **{name: parser(name) for name, parser in COLUMN_PARSERS.items()},
            "currency": normalize_code("currency"),
            "status_clean": rules.normalize_status("status", rules.LEDGER_STATUSES),
        }
    )
    with_rates_df = lookup_join(
        typed_df, rates_df, ["currency"], spread_by="transaction_id", traffic=traffic
    ).fillna({"fx_rate": 1.0})
    enriched_df = with_rates_df.withColumns(
        {
            "amount_usd_fx_adjusted": convert("amount", "fx_rate"),
            "txn_year": F.year("transaction_date"),
            "txn_month": F.month("transaction_date"),
            "txn_day": F.day("transaction_date"),
            "txn_hour": utc_hour("transaction_ts"),
            "amount_band": rules.amount_band("amount_usd"),
        }
    )
    return enriched_df.withColumns(
        {
            "anomaly_score": rules.ledger_anomaly_score("risk_flag", "amount_band"),
            **rules.outcome_flags("status_clean"),
            "is_suspicious": rules.ledger_suspicious_flag("risk_flag", "amount_usd"),
            "silver_batch_date": F.lit(batch_date.isoformat()),
        }
    )


def build_silver_transactions(
    raw_df: DataFrame, raw_rates: DataFrame, batch_date: date
) -> DataFrame:
    """Deduplicate and conform raw transactions using each currency's latest FX rate. No row is shuffled twice."""
    return conform(
        get_latest_versions(raw_df),
        get_latest_rates(raw_rates),
        batch_date,
        traffic=raw_df,
    )


def split_by_batch_date(
    raw_df: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into those with a batch date before ``split_date`` and the rest, including null or invalid dates."""
    is_before_split = (read_date("batch_date") < F.lit(split_date)).eqNullSafe(True)
    return raw_df.filter(is_before_split), raw_df.filter(~is_before_split)
