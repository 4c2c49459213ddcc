"""Data profiling of raw batches before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.masking import fingerprint
from ledgerlake.functions.money import percentage, total
from ledgerlake.functions.parsing import (
    read_date,
    read_event_time,
    read_integer,
    read_number,
)
from ledgerlake.functions.rules import LEDGER_STATUSES
from ledgerlake.operators.expectations import Expectation
from ledgerlake.plans.silver.transactions import HAS_REQUIRED_FIELDS, COLUMN_PARSERS
from ledgerlake.schemas import TRANSACTION_COLUMNS
from ledgerlake.sources.scratch import create_local_dataframe


def build_transaction_expectations() -> list[Expectation]:
    """Build the expectations for raw transactions. A flag other than 0 or 1 indicates a source schema change."""
    return [
        Expectation(
            "has_ids", "transaction_id IS NOT NULL AND customer_id IS NOT NULL", "drop"
        ),
        Expectation("valid_amount", read_number("amount_usd") >= 0, "drop"),
        Expectation("valid_date", read_date("transaction_date").isNotNull(), "warn"),
        Expectation("known_status", F.upper("status").isin(*LEDGER_STATUSES), "warn"),
        Expectation(
            "binary_flag",
            F.coalesce(read_integer("risk_flag"), F.lit(0)).isin(0, 1),
            "fail",
        ),
    ]


def compute_duplicate_rate(raw_df: DataFrame) -> DataFrame:
    """Return one row of deduplication metrics. Rows are shuffled as SHA-256 digests rather than full text."""
    digests_df = (
        raw_df.filter(HAS_REQUIRED_FIELDS)
        .groupBy("transaction_id", F.unhex(fingerprint(*TRANSACTION_COLUMNS[1:])))
        .count()
    )
    counts_df = digests_df.groupBy("transaction_id").agg(
        F.expr("sum(count) AS copies"), F.expr("count(*) AS versions")
    )
    return counts_df.agg(
        F.expr("coalesce(sum(copies), 0) AS raw_count"),
        F.expr("count(*) AS deduped_count"),
        F.expr("coalesce(sum(copies - 1), 0) AS dupes_removed"),
        F.coalesce(percentage("sum(copies - 1)", "sum(copies)"), F.lit(0.0)).alias(
            "dup_pct"
        ),
        F.expr("coalesce(sum(copies - versions), 0) AS exact_repeats"),
        F.expr("count_if(versions > 1) AS conflicting_ids"),
    )


def summarize_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count null, valid and unparseable values per typed column, and report the most frequent unparseable value."""
    failures = {
        name: F.when(parser(name).isNull(), F.expr(f"struct({name} AS text)"))
        for name, parser in COLUMN_PARSERS.items()
    }
    # Aggregate before unpivoting: nearly all rows parse cleanly and collapse into a single group.
    patterns_df = raw_df.withColumns(failures).groupBy(*COLUMN_PARSERS).count()
    # Add a zero-count row so that every column is reported even when the input is empty.
    padded_df = patterns_df.unionByName(
        create_local_dataframe(raw_df.sparkSession, [(0,)], "count bigint"),
        allowMissingColumns=True,
    )
    unpivoted_df = padded_df.unpivot(
        "count", list(COLUMN_PARSERS), "column_name", "fault"
    )
    counts_df = unpivoted_df.groupBy("column_name", "fault").agg(
        F.expr("sum(count) AS copies")
    )
    is_failure = "fault.text IS NOT NULL"
    return counts_df.groupBy("column_name").agg(
        F.expr(
            "sum(IF(fault IS NOT NULL AND fault.text IS NULL, copies, 0)) AS null_count"
        ),
        F.expr("sum(IF(fault IS NULL, copies, 0)) AS readable_count"),
        F.expr(f"sum(IF({is_failure}, copies, 0)) AS failed_count"),
        F.expr(
            f"min_by(fault.text, struct(-copies, fault.text)) FILTER (WHERE {is_failure}) AS commonest_failure"
        ),
    )


def profile_transactions(raw_df: DataFrame) -> DataFrame:
    """Return row count, date range, volume, flagged count and category count per raw status and overall."""
    typed_df = raw_df.withColumns(
        {
            name: COLUMN_PARSERS[name](name)
            for name in ("transaction_date", "amount_usd", "risk_flag")
        }
    )
    subtotals_df = typed_df.groupBy("status", "product_category").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(transaction_date) AS first_date"),
        F.expr("max(transaction_date) AS last_date"),
        total("amount_usd").alias("volume_usd"),
        F.expr("count_if(risk_flag = 1) AS flagged_count"),
    )
    measures = [
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        total("volume_usd").alias("volume_usd"),
        F.expr("coalesce(sum(flagged_count), 0) AS flagged_count"),
        F.expr("count(DISTINCT product_category) AS category_count"),
    ]
    per_status_df = (
        subtotals_df.groupBy("status").agg(*measures).selectExpr("0 AS is_total", "*")
    )
    return per_status_df.unionByName(
        subtotals_df.agg(*measures).selectExpr(
            "1 AS is_total", "STRING(NULL) AS status", "*"
        )
    )


def profile_events(events_df: DataFrame) -> DataFrame:
    """Return row, id, flag and failure counts and the event time range for each batch of streaming events."""
    return (
        events_df.withColumn("event_time", read_event_time("event_ts"))
        .groupBy("batch_num")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT event_id) AS distinct_events"),
            F.expr("count_if(risk_flag = 1) AS flagged_count"),
            F.expr("count_if(upper(status) = 'FAILED') AS failed_count"),
            F.expr(
                "count_if(event_id IS NULL OR customer_id IS NULL) AS missing_id_count"
            ),
            F.expr("min(event_time) AS first_event_time"),
            F.expr("max(event_time) AS last_event_time"),
        )
    )


def summarize_late_arrivals(raw_df: DataFrame) -> DataFrame:
    """Report late-arriving rows per batch date: their count, maximum lag, volume and number of dates affected."""
    parsed_df = raw_df.select(
        read_date("batch_date").alias("delivery_date"),
        read_date("transaction_date").alias("day"),
        read_number("amount_usd").alias("amount_usd"),
    ).dropna(subset=["delivery_date", "day"])
    return parsed_df.groupBy("delivery_date").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(day < delivery_date) AS late_count"),
        F.expr("max(datediff(delivery_date, day)) AS max_lag_days"),
        F.expr("count(DISTINCT IF(day < delivery_date, day, NULL)) AS days_reopened"),
        total("IF(day < delivery_date, amount_usd, NULL)").alias("late_volume_usd"),
    )
