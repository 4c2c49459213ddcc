import pytest

from ledgerlake.operators.lookup import find_hot_keys, lookup_join
from tests.comparison import (
    largest_task_share,
    get_query_plan,
    collect_rows,
    collect_values,
)


@pytest.fixture
def payments(spark):
    """Return skewed payments: a third belong to customer 0 and another third have a null customer."""
    customer_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS customer"
    return spark.range(30_000, numPartitions=24).selectExpr("id", customer_expr)


@pytest.fixture
def versions(spark):
    """Return a dimension covering 90% of customers, with two versions each."""
    return spark.range(1800).selectExpr(
        "id DIV 2 AS customer", "id % 2 AS parity", "id AS version"
    )


def test_small_dimension_is_broadcast(payments, versions):
    assert "BroadcastHashJoin" in get_query_plan(
        lookup_join(payments, versions, ["customer"])
    )


def test_only_frequent_keys_are_hot(payments):
    assert collect_values(find_hot_keys(payments, ["customer"]), "customer") == [
        0,
        None,
    ]
    assert find_hot_keys(payments, ["id"]) is None


@pytest.mark.parametrize("spread_by", ["id", "spark_partition_id()"])
def test_salting_hot_keys_reduces_skew_without_changing_result(
    at_scale, payments, versions, spread_by
):
    join_condition = (payments.customer == versions.customer) & (
        payments.id % 2 == versions.parity
    )
    unsalted_df = payments.join(versions, join_condition, "left").drop(
        versions.customer
    )
    salted_df = lookup_join(
        payments, versions, ["customer"], spread_by, condition="id % 2 = parity"
    )

    assert "SortMergeJoin" in get_query_plan(salted_df)
    assert salted_df.columns == unsalted_df.columns
    assert collect_rows(salted_df) == collect_rows(unsalted_df)
    assert largest_task_share(salted_df) < 0.3 < largest_task_share(unsalted_df)
