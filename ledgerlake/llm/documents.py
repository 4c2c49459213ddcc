"""DataFrame helpers shared by the corpus operators: document keys, labels and training samples."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.filesystem import escape_glob

# Join key for matching results back to documents. The text hash distinguishes rows with null or duplicate ids.
# The hash is nullable to match its stored schema. Otherwise a join would cast the key and add an extra shuffle.
DOC_KEY = "struct(doc_id, nvl2(text, xxhash64(text), NULL) AS text_hash) AS doc_key"

_SAMPLING_BUCKETS = 1 << 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return (``doc_key``, ``row``), with all columns nested in the ``row`` struct to avoid name collisions."""
    return docs.selectExpr(DOC_KEY, "struct(*) AS row")


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels to one (``doc_id``, ``quality``) row per id, dropping ids with conflicting labels.

    Null ids and labels other than 0 or 1 are ignored.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    bounds = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("lowest"), F.max("quality").alias("highest")
    )
    return bounds.filter("lowest = highest").selectExpr(
        "doc_id", "INT(lowest) AS quality"
    )


def sample_by_hash(df: DataFrame, limit: int, hash_col: Column) -> DataFrame:
    """Sample at most ``limit`` rows by ``hash_col``, independently of row order and partitioning.

    Each task first filters its rows to a fraction that yields about ``2 * limit`` rows overall, so the
    input to the final sort stays roughly the same size however large the table is.
    """
    bucket = F.pmod(hash_col, F.lit(_SAMPLING_BUCKETS))
    fraction = min(1.0, 2 * limit / max(df.count(), 1))
    return (
        df.filter(bucket < int(fraction * _SAMPLING_BUCKETS))
        .orderBy(bucket)
        .limit(limit)
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that later filters don't re-evaluate expensive expressions. Rows are unchanged."""
    return df.selectExpr("inline(array(struct(*)))")


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
