"""Test the physical plan properties that affect performance at scale."""

import re

import pytest

from ledgerlake.cli import get_builtin_queries
from ledgerlake.plans.layers import open_layers
from tests.comparison import get_query_plan


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"Arguments: (hashpartitioning.*|SinglePartition)", plan)


def test_silver_shuffles_once_with_filter_pushdown_and_column_pruning(spark, odd_data):
    plan = get_query_plan(
        open_layers(spark, odd_data).silver.select("transaction_id", "amount_usd")
    )
    assert len(find_shuffles(plan)) == 1
    assert (
        "PushedFilters: [IsNotNull(transaction_id), IsNotNull(customer_id), IsNotNull(amount_usd)]"
        in plan
    )
    assert "reference_number" not in plan
    assert (
        "fx_rates_raw" not in plan
    ), "the join to the rates should go when none of its columns is used"


def test_top_customers_applies_partial_limit_before_ranking(spark, odd_data):
    assert "row_number(), 10, Partial" in get_query_plan(
        get_builtin_queries()["top_customers_by_segment"](spark, odd_data)
    )


@pytest.mark.parametrize("name", ["customer_value_churn", "quarter_weekend_kpi"])
def test_report_without_customer_attributes_skips_customer_scan(spark, odd_data, name):
    assert "customers_raw" not in get_query_plan(
        get_builtin_queries()[name](spark, odd_data)
    )
