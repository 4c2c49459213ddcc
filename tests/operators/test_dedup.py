import pytest

from ledgerlake.operators.dedup import (
    BITMAP_WORDS,
    deduplicate_by_key,
    deduplicate_with_bitmap,
    deduplicate_within_batches,
)
from ledgerlake.sources.scratch import create_local_dataframe
from tests.comparison import sort_rows, get_query_plan, collect_rows


def test_keeps_max_row_per_key_with_nulls_ranked_lowest(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("b", None, None),
        (None, 1, "x"),
        (None, 3, "y"),
    ]
    deduplicated_df = deduplicate_by_key(
        create_local_dataframe(spark, rows * 2, "key string, at int, text string"),
        ["key"],
        ["at", "text"],
    )
    assert collect_rows(deduplicated_df) == sort_rows(
        [("a", 2, "b"), ("b", None, None), (None, 3, "y")]
    )


def test_partially_deduplicates_before_shuffle(spark):
    plan = get_query_plan(
        deduplicate_by_key(
            spark.range(100).selectExpr("id % 3 AS key", "id"), ["key"], ["id"]
        )
    )
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize("bitmap_words", [1, 16, BITMAP_WORDS])
@pytest.mark.parametrize("keys", [["key"], ["key", "part"], ["id"]])
def test_bitmap_dedup_keeps_max_rows_despite_hash_collisions(
    spark, at_scale, keys, bitmap_words
):
    key_expr = "CASE WHEN id >= 1000 THEN id WHEN id % 10 > 0 THEN id % 400 END AS key"
    df = spark.range(3000, numPartitions=4).selectExpr(
        "id", key_expr, "nullif(id % 3, 0) AS part"
    )
    df = df.union(df.filter("id % 50 = 0"))
    deduplicated_df = deduplicate_with_bitmap(df, keys, ["part", "id"], bitmap_words)
    assert deduplicated_df.schema == df.schema
    assert collect_rows(deduplicated_df) == collect_rows(
        deduplicate_by_key(df, keys, ["part", "id"])
    )


def test_batch_dedup_preserves_all_keys_and_keeps_rows_intact(spark):
    df = spark.range(3000, numPartitions=3).selectExpr(
        "STRING(IF(id % 3 = 0, 0, id)) AS key", "id"
    )
    deduplicated_rows = collect_rows(deduplicate_within_batches(df, "key"))
    assert set(deduplicated_rows) <= set(collect_rows(df))
    assert (len(deduplicated_rows), len(dict(deduplicated_rows))) == (2003, 2001)
