"""Time-based rolling sums that avoid shuffling all rows of a key into a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIODS_PER_BLOCK = 8


def add_rolling_sums(
    df: DataFrame, key: str, time_col: str, seconds: int, measures: Mapping[str, str]
) -> DataFrame:
    """Add per-key rolling sums of the SQL ``measures`` over the window ``(time_col - seconds, time_col]``.

    Timestamps are truncated to seconds, rows without one are dropped, and null measures count as
    zero. Rows are pre-aggregated by key and second, then split into blocks of several window lengths,
    each overlapping the previous block by one window. This bounds the partition size even for hot
    keys. Each rolling sum is the difference of two cumulative sums, so measures should be integers.
    """
    timestamped = df.withColumn("_second", F.unix_seconds(time_col)).filter(
        "_second IS NOT NULL"
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({measure}), 0)").alias(name)
        for name, measure in measures.items()
    ]
    per_second = timestamped.groupBy(key, "_second").agg(*sum_exprs)

    current_block, last_block = (
        F.floor((F.col("_second") + offset) / (seconds * PERIODS_PER_BLOCK))
        for offset in (0, seconds)
    )
    with_blocks = per_second.withColumn(
        "_block", F.explode(F.sequence(current_block, last_block))
    )
    block_window = Window.partitionBy(F.xxhash64(key, "_block"), key, "_block").orderBy(
        "_second"
    )
    cumulative_frame, expired_frame = (
        block_window.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -seconds)
    )
    rolling_sums = {
        name: F.sum(name).over(cumulative_frame)
        - F.nvl(F.sum(name).over(expired_frame), F.lit(0))
        for name in measures
    }
    totals = with_blocks.withColumns(rolling_sums).filter(
        F.col("_block") == current_block
    )
    # Force a sort-merge join: both sides grow with the input, even if Spark's estimate for a few columns is small.
    return timestamped.join(totals.hint("merge"), ["_second", key]).select(
        *df.columns, *measures
    )
