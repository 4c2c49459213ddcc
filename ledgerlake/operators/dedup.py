"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.lookup import fits_broadcast

# Maximum number of 64-bit words in the duplicate-key bitmap, regardless of input size.
BITMAP_WORDS = 1 << 20


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by`` descending with nulls last.

    Spark plans the rank filter as a window group limit on both sides of the shuffle, so each map task
    emits one row per key no matter how many duplicates it holds.
    """
    # Spark sorts on an 8-byte prefix before comparing full rows. Ids often share a prefix, so lead with a hash.
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
        *map(F.desc, order_by)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def deduplicate_with_bitmap(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    bitmap_words: int = BITMAP_WORDS,
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_by_key`, but avoid shuffling rows whose key is unique.

    Key hashes are counted, and each duplicated hash sets a bit in a broadcast bitmap. Rows whose bit
    is unset are unique and skip the shuffle. All others are ranked, so bitmap collisions affect
    performance but not correctness. A large input is scanned three times and must be deterministic,
    such as a read from stored files.
    """
    if fits_broadcast(df):
        return deduplicate_by_key(df, keys, order_by)
    word_sql = f"pmod(shiftright(_hash, 6), {bitmap_words})"
    bit_sql = "shiftleft(1L, INT(_hash & 63))"
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bitmap = duplicate_hashes.groupBy(F.expr(f"{word_sql} AS _word")).agg(
        F.expr(f"bit_or({bit_sql}) AS _bits")
    )
    joined = hashed.join(F.broadcast(bitmap), F.expr(f"{word_sql} = _word"), "left")
    is_unique = F.expr(f"coalesce(_bits, 0) & {bit_sql} = 0")
    temp_columns = ("_hash", *bitmap.columns)
    unique_df = joined.filter(is_unique).drop(*temp_columns)
    candidates_df = joined.filter(~is_unique).drop(*temp_columns)
    return unique_df.unionByName(deduplicate_by_key(candidates_df, keys, order_by))


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch: a stateless, shuffle-free combiner for streams."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)
