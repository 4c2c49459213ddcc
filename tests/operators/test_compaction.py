from itertools import pairwise

from pyspark.sql import functions as F

from ledgerlake.operators.compaction import compact
from tests.comparison import collect_rows


def test_compaction_clusters_the_same_rows_into_fewer_files(spark, lake):
    table = lake.table("payments")
    table.replace(
        spark.range(6000, numPartitions=30).selectExpr(
            "IF(id % 2 = 0, 7, id % 97) AS customer", "id"
        )
    )
    original_df = table.read()

    result = compact(table, ["customer", "id"], target_file_bytes=table.size() // 5 + 1)

    assert (result.files_before, result.files_after, result.row_count) == (30, 5, 6000)
    assert collect_rows(table.read()) == collect_rows(original_df)
    file_stats_df = (
        table.read()
        .groupBy(F.col("_metadata.file_name"))
        .agg(F.min("customer"), F.max("customer"), F.count("*"))
    )
    key_ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert all(left[1] <= right[0] for left, right in pairwise(key_ranges))
    assert (
        max(count for _, _, count in key_ranges) < 2000
    ), "the busy customer should span several files"
