"""Apply Python functions to whole documents inside Spark tasks, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text a task processes at a time. A chunk may exceed this by at most one document.
CHUNK_BYTES = 2 << 20

UTF8_EXPR = "BINARY(coalesce(text, '')) AS utf8"


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` in the ``utf8`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["utf8"]).to_numpy().astype(np.int64)
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def map_chunks(
    docs: DataFrame,
    func: Callable[[list[bytes]], Iterable],
    schema: str,
    key: str = "doc_id",
) -> DataFrame:
    """Apply ``func`` to each chunk of UTF-8 texts, returning the SQL expression ``key`` and the output columns."""
    source = docs.selectExpr(key, UTF8_EXPR)
    value_schema = StructType.fromDDL(schema)
    output_schema = StructType([source.schema[0], *value_schema])
    names = output_schema.names
    types = to_arrow_schema(value_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            columns = func(chunk["utf8"].to_pylist())
            yield pa.record_batch(
                [chunk.column(0), *map(pa.array, columns, types)], names=names
            )

    return source.mapInArrow(process_batches, output_schema)


def map_texts(
    docs: DataFrame, func: Callable[[bytes], tuple], schema: str, key: str = "doc_id"
) -> DataFrame:
    """Like :func:`map_chunks`, but ``func`` maps a single text to one row of values."""
    return map_chunks(
        docs, lambda texts: zip(*map(func, texts), strict=True), schema, key
    )


def to_list_array(
    lengths: Iterable[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from consecutive slices of ``values`` with the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )
