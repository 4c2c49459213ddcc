"""Skew-aware left joins from a large table to a dimension of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ledgerlake.session import get_shuffle_partitions
from ledgerlake.sources.scratch import create_local_dataframe

SAMPLE_FRACTION = 0.01

# Keys with fewer sampled rows than this are too rare to cause a straggler task.
MIN_SAMPLED_ROWS = 10


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str = "spark_partition_id()",
    condition: str | None = None,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Left join ``df`` to ``dimension`` on ``keys`` and an optional SQL ``condition``.

    A dimension within the session's broadcast threshold is broadcast. A larger one uses a shuffle
    join in which hot keys are salted across several tasks and only their dimension rows are
    replicated. The salt is derived from ``spread_by``, a column that is unique within each key. It
    defaults to the input partition ID, which also spreads exact duplicates.
    If given, ``traffic`` is sampled for hot keys instead of ``df``. It should have a similar key
    distribution and be cheaper to read. An undetected hot key affects performance, not correctness.
    """
    key_aliases = {key: f"_dimension_{key}" for key in keys}
    predicates = [f"{key} = {alias}" for key, alias in key_aliases.items()] + (
        [f"({condition})"] if condition else []
    )
    if fits_broadcast(dimension):
        dimension = F.broadcast(dimension)
    elif (
        not df.isStreaming
        and (hot_keys := find_hot_keys(df if traffic is None else traffic, keys))
        is not None
    ):
        df = _with_salt(
            df, hot_keys, keys, f"INT(pmod(xxhash64({spread_by}), coalesce(_tasks, 1)))"
        )
        dimension = _with_salt(
            dimension, hot_keys, keys, "explode(sequence(0, coalesce(_tasks, 1) - 1))"
        )
        key_aliases["_salt"] = "_dimension_salt"
        predicates.append("_salt = _dimension_salt")
    joined = df.join(
        dimension.withColumnsRenamed(key_aliases),
        F.expr(" AND ".join(predicates)),
        "left",
    )
    return joined.drop("_salt", *key_aliases.values())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on the input files, is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with over half an average shuffle partition's rows, and the ``_tasks`` each needs.

    The result is bounded by twice the number of shuffle partitions. It is collected to the driver
    so that both sides of a join see the same hot keys, even after a retry.
    """
    spark = df.sparkSession
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    sample = df.select(F.struct(*keys).alias("key")).sample(SAMPLE_FRACTION, seed=0)
    key_counts = (
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    sample_size = max((count for _, count in key_counts), default=0)
    hot_keys = [
        (*key, math.ceil(2 * max_hot_keys * count / sample_size))
        for key, count in key_counts
        if key is not None
        and count >= MIN_SAMPLED_ROWS
        and count * max_hot_keys > sample_size
    ]
    schema = df.select(*keys).schema.toNullable().add("_tasks", IntegerType())
    return create_local_dataframe(spark, hot_keys, schema) if hot_keys else None


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_expr: str
) -> DataFrame:
    key_aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    joined = df.join(
        F.broadcast(hot_keys.withColumnsRenamed(key_aliases)), join_condition, "left"
    )
    return joined.withColumn("_salt", F.expr(salt_expr)).drop(
        "_tasks", *key_aliases.values()
    )
