"""Impact of ledger corrections made after a transaction's first export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import difference, sum_or_zero
from ledgerlake.functions.parsing import read_number, parse_timestamp_ntz
from ledgerlake.functions.rules import concat_matching_names
from ledgerlake.plans.silver.transactions import HAS_REQUIRED_FIELDS, PROVENANCE_COLUMNS
from ledgerlake.schemas import TRANSACTION_COLUMNS

_BUSINESS_COLUMNS = [
    name
    for name in TRANSACTION_COLUMNS[1:]
    if name not in (*PROVENANCE_COLUMNS, "ingestion_ts")
]


def compute_correction_impact(raw_df: DataFrame) -> DataFrame:
    """Aggregate transactions whose latest version differs from their first, grouped by ``changed_fields``.

    ``net_change_usd`` is the net change in volume over transactions where both amounts can be parsed.
    ``max_delay_hours`` indicates how long a published figure may still be affected by such a correction.
    """
    version = F.struct(
        parse_timestamp_ntz("ingestion_ts").alias("exported"), *_BUSINESS_COLUMNS
    )
    grouped = (
        raw_df.filter(HAS_REQUIRED_FIELDS)
        .select("transaction_id", version.alias("version"))
        .groupBy("transaction_id")
    )
    first_and_latest_df = grouped.agg(
        F.min("version").alias("original"), F.max("version").alias("winner")
    )
    changed_fields = concat_matching_names(
        {name: f"NOT original.{name} <=> winner.{name}" for name in _BUSINESS_COLUMNS}
    )
    diff_df = first_and_latest_df.select(
        changed_fields.alias("changed_fields"),
        read_number("original.amount_usd").alias("original_usd"),
        read_number("winner.amount_usd").alias("winning_usd"),
        F.expr(
            "(winner.exported - original.exported) DIV INTERVAL 1 HOUR AS delay_hours"
        ),
    )
    corrected_df = diff_df.filter("changed_fields <> ''").withColumn(
        "change", difference("winning_usd", "original_usd")
    )
    return corrected_df.groupBy("changed_fields").agg(
        F.expr("count(*) AS txn_count"),
        sum_or_zero("change").alias("net_change_usd"),
        F.expr("max(delay_hours) AS max_delay_hours"),
    )
