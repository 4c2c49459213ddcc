"""Simulate executor loss by failing each task partway through its first attempt."""

import pytest
from pyspark import TaskContext
from ledgerlake.plans.layers import open_layers
from ledgerlake.plans.silver.jobs import AUDIT_COLUMNS, rebuild
from tests.builders import DAY
from tests.comparison import STATEMENTS, assert_matches_sql


@pytest.fixture
def unreliable(configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return lambda df: df.mapInArrow(fail_first_attempt, df.schema)


def test_silver_output_and_metrics_are_unchanged_after_task_retries(
    spark, lake, odd_data, unreliable
):
    layers = open_layers(spark, odd_data)
    baseline_metrics = rebuild(lake, layers.raw_transactions, layers.raw_rates, DAY)
    assert (
        rebuild(lake, unreliable(layers.raw_transactions), layers.raw_rates, DAY)
        == baseline_metrics
    )
    actual_df = lake.table("silver_transactions").read().drop(*AUDIT_COLUMNS)
    assert_matches_sql(actual_df, STATEMENTS.statement("silver_transactions"), odd_data)
