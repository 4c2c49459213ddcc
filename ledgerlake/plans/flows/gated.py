"""Declarative silver and gold tables with data quality rules that warn, drop rows or block publishing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.money import total
from ledgerlake.lake import Lake
from ledgerlake.operators.expectations import Expectation, inspect_draft
from ledgerlake.plans.bronze.entities import get_latest_products
from ledgerlake.plans.gold import jobs as gold
from ledgerlake.plans.gold.fact import build_fact
from ledgerlake.plans.silver import jobs as silver
from ledgerlake.plans.silver.transactions import build_silver_transactions
from ledgerlake.session import map_concurrently
from ledgerlake.sources.journal import Journal

_REFRESH_REPORT_SCHEMA = (
    "refresh_no int, table_name string, status string, drop_rows bigint, warn_rows bigint, fail_rows bigint,"
    " row_count bigint, volume_usd double, built_from array<string>,"
    " rules array<struct<name string, action string, passed_rows bigint, failed_rows bigint>>"
)


@dataclass(frozen=True)
class TableDefinition:
    """A table that ``build`` computes from its ``inputs``. ``volume`` is the name of its USD amount column."""

    name: str
    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    volume: str
    rules: Sequence[Expectation] = ()


def define_silver_to_gold_tables(
    batch_date: date, bad_amounts: str = "drop"
) -> list[TableDefinition]:
    """Define the silver, fact and aggregate tables. ``bad_amounts`` is silver's action for invalid amounts."""

    def build_silver_table(
        raw_transactions: DataFrame, raw_rates: DataFrame
    ) -> DataFrame:
        return silver.stamped(
            build_silver_transactions(raw_transactions, raw_rates, batch_date)
        )

    def build_fact_table(
        transactions: DataFrame, customers: DataFrame, products: DataFrame
    ) -> DataFrame:
        return gold.stamped(
            build_fact(
                transactions, customers, get_latest_products(products), batch_date
            ),
            batch_date,
        )

    def define_aggregate_table(name: str) -> TableDefinition:
        agg_fn, (_, volume_col) = gold.AGGREGATES[name], gold.COVERAGE[name]
        return TableDefinition(
            name,
            [gold.FACT],
            lambda df: gold.stamped(agg_fn(df), batch_date),
            volume_col,
        )

    silver_rules = [
        Expectation("usable_amount", "amount_usd >= 0", bad_amounts),
        Expectation("known_status", "status_clean <> 'UNKNOWN'"),
    ]
    fact_rules = [
        Expectation("dated", "transaction_date IS NOT NULL", "drop"),
        Expectation("known_segment", "customer_segment <> 'Unknown'"),
        Expectation(
            "no_negative_amount", "amount_usd IS NULL OR amount_usd >= 0", "fail"
        ),
    ]
    silver_inputs = ["bronze_transactions", "bronze_fx_rates"]
    fact_inputs = ["silver_transactions", "silver_customers", "bronze_products"]
    return [
        TableDefinition(
            "silver_transactions",
            silver_inputs,
            build_silver_table,
            "amount_usd",
            silver_rules,
        ),
        TableDefinition(
            gold.FACT, fact_inputs, build_fact_table, "amount_usd", fact_rules
        ),
        *map(define_aggregate_table, gold.AGGREGATES),
    ]


def refresh_log(lake: Lake) -> Journal:
    """Return the log of status, violations, post-refresh metrics, inputs and rule counts per refresh and table."""
    return lake.journal("refresh_log", _REFRESH_REPORT_SCHEMA)


def refresh(
    lake: Lake,
    tables: Sequence[TableDefinition],
    sources: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Rebuild each table from its stored inputs and return the :func:`refresh_log` entries for this refresh.

    A table that violates a fail rule is ``FAILED`` and its downstream tables are ``SKIPPED``. Both keep their existing data.
    ``sources`` provides DataFrames for inputs that are external to the lake.
    """
    journal = refresh_log(lake)
    definitions = {table.name: table for table in tables}
    blocked_tables = set()
    (refresh_no,) = (
        journal.read().selectExpr("coalesce(max(refresh_no), 0) + 1").first()
    )

    def refresh_table(table: TableDefinition) -> None:
        result = (
            {"status": "SKIPPED"}
            if blocked_tables.intersection(table.inputs)
            else _build_table(lake, table, sources or {})
        )
        if result["status"] != "PUBLISHED":
            blocked_tables.add(table.name)
        journal.record(
            refresh_no=refresh_no,
            table_name=table.name,
            **result,
            **_compute_table_metrics(lake, table),
        )

    sorter = TopologicalSorter(
        {table.name: definitions.keys() & table.inputs for table in tables}
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        map_concurrently(lake.spark, refresh_table, map(definitions.get, ready))
        sorter.done(*ready)
    return journal.read().filter(F.col("refresh_no") == refresh_no)


def _build_table(
    lake: Lake, definition: TableDefinition, sources: Mapping[str, DataFrame]
) -> dict:
    table = lake.table(definition.name)
    df = definition.build(
        *(
            sources[name] if name in sources else lake.table(name).read()
            for name in definition.inputs
        )
    )
    validation = inspect_draft(table.gathered(df), definition.rules, table)
    if not validation.fatal:
        table.publish(validation.draft)
    rule_results = [
        {
            "name": rule.name,
            "action": rule.action,
            "passed_rows": validation.row_count - failed,
            "failed_rows": failed,
        }
        for rule, failed in validation.failures
    ]
    violations = {
        f"{action}_rows": count for action, count in validation.rows_by_action.items()
    }
    status = "FAILED" if validation.fatal else "PUBLISHED"
    return {
        "status": status,
        "built_from": list(definition.inputs),
        "rules": rule_results,
        **violations,
    }


def _compute_table_metrics(lake: Lake, definition: TableDefinition) -> dict:
    table = lake.table(definition.name)
    if not table.exists():
        return {"row_count": 0}
    metrics = table.read().agg(
        F.count("*").alias("row_count"), total(definition.volume).alias("volume_usd")
    )
    return metrics.first().asDict()
