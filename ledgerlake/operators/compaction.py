"""Compact a table's small files into fewer, clustered files."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from ledgerlake.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class CompactionResult:
    files_before: int
    files_after: int
    row_count: int


def compact(
    table: Table, cluster_by: Sequence[str], target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite a table into similarly sized files, range-partitioned by ``cluster_by``.

    Parquet statistics then enable data skipping for filters on those columns. End ``cluster_by``
    with a unique column so that a skewed value can span several files.
    Readers see the old files until the rewrite is committed.
    """
    files_before = table.file_count()
    sort_columns = [*table.partition_by, *cluster_by]
    num_partitions = max(1, math.ceil(table.size() / target_file_bytes))
    write_result = table.replace(
        table.read()
        .repartitionByRange(num_partitions, *sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    result = CompactionResult(files_before, table.file_count(), write_result.row_count)
    log.info("%s: %s", table.name, result)
    return result
