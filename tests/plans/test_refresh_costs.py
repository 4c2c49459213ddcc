"""Test that a refresh shuffles few full rows and sorts in small splits. All customers and payments are synthetic."""

import pyarrow.parquet as pq

from ledgerlake.plans.customers.dimension import build_customer_history
from ledgerlake.plans.gold.fact import build_fact
from ledgerlake.plans.silver.transactions import (
    get_latest_versions,
    build_silver_transactions,
)
from ledgerlake.sources import tables
from ledgerlake.sources.scratch import materialize
from tests.builders import DAY, customer, make_product, make_raw_input, transaction
from tests.comparison import get_query_plan, collect_rows, collect_values


def stored(spark, name, row, count, **column_exprs):
    """Materialize ``count`` copies of a raw row in one file, overriding columns with SQL over the row index ``id``."""
    template_df = make_raw_input(spark, name, row)
    select_exprs = [
        f"{column_exprs.get(column, column)} AS {column}"
        for column in template_df.columns
    ]
    return materialize(
        spark.range(count).crossJoin(template_df).selectExpr(*select_exprs).coalesce(1)
    )


def test_only_duplicate_transactions_are_shuffled(spark, at_scale):
    column_exprs = {
        "transaction_id": "STRING(id % 990)",
        "amount": "format_string('%04d', id)",
    }
    latest_df = get_latest_versions(
        stored(spark, "transactions_raw", transaction(None), 1000, **column_exprs)
    )
    latest_rows = collect_rows(latest_df, "INT(amount)", "spark_partition_id()")
    assert sorted(
        amount for amount, partition_id in latest_rows if partition_id == 0
    ) == list(range(10, 990))
    assert sorted(
        amount for amount, partition_id in latest_rows if partition_id > 0
    ) == list(range(990, 1000))


def test_fact_avoids_shuffling_transactions_with_large_customer_history(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    column_exprs = {
        "customer_id": "'C' || id % 10",
        "snapshot_date": "date_from_unix_date(INT(id))",
        "segment": "STRING(id)",
    }
    history_df = materialize(
        build_customer_history(
            stored(spark, "customers_raw", customer(None), 5000, **column_exprs)
        )
    )
    silver_df = build_silver_transactions(
        make_raw_input(spark, "transactions_raw", transaction("T1")),
        make_raw_input(spark, "fx_rates_raw"),
        DAY,
    )

    fact_df = build_fact(
        materialize(silver_df),
        history_df,
        make_raw_input(spark, "products_raw", make_product("P1")),
        DAY,
    )

    assert "hashpartitioning" not in get_query_plan(fact_df)
    assert collect_values(fact_df, "customer_segment") == ["4991"]


def test_partitioned_write_sorts_in_small_splits_and_preserves_session_config(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "SORTED_SPLIT_BYTES", 1 << 17, raising=False)
    df = spark.range(10_000, numPartitions=1).selectExpr(
        "sha2(STRING(id), 256) AS text", "id % 12 + 1 AS txn_month"
    )
    df.write.option("parquet.block.size", 1 << 16).parquet(lake.path("source"))
    table = tables.Table(spark, lake.path("monthly"), ["txn_month"])
    config_keys = ("maxPartitionBytes", "openCostInBytes")
    original_config = [
        spark.conf.get(f"spark.sql.files.{name}") for name in config_keys
    ]

    assert table.replace(spark.read.parquet(lake.path("source"))).row_count == 10_000

    assert table.file_count() >= 4 * 12
    assert [
        spark.conf.get(f"spark.sql.files.{name}") for name in config_keys
    ] == original_config


def test_tables_use_zstd_compression(spark, tmp_path):
    tables.Table(spark, str(tmp_path)).replace(spark.range(10, numPartitions=1))
    (part_file,) = tmp_path.glob("*/part-*")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"
