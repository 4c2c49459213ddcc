"""Merge-on-read tables whose upserts write only the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.tables import Table, StagedWrite

# After this many upserts, the next one also compacts the table to drop superseded rows.
UPDATES_PER_COMPACTION = 32

_METADATA_COLUMNS = ("_rank", "_revision", "_removed")
_IS_CURRENT = "_rank = 1 AND NOT _removed"


class KeyedTable(Table):
    """A merge-on-read table: upserts append rows with a higher revision, and reads return the latest per key.

    Partition columns are part of the key, so a row that changes partition must be deleted from the old one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        on_publish: Callable | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by, on_publish=on_publish)
        self._keys = [*partition_by, *keys]
        window_spec = (
            f"PARTITION BY {', '.join(self._keys)} ORDER BY _revision DESC, _removed"
        )
        self._rank = f"row_number() OVER ({window_spec}) AS _rank"

    def upsert(
        self,
        rows: DataFrame,
        delivery: int | None = None,
        removing: DataFrame | None = None,
    ) -> StagedWrite:
        """Upsert ``rows``, which must be unique by key, and delete any other keys listed in ``removing``."""
        changes_df = rows.withColumn("_removed", F.lit(False))
        if removing is not None:
            changes_df = changes_df.unionByName(
                removing.selectExpr(*self._keys, "true AS _removed"), True
            )
        staged_write = self.append(self.gathered(changes_df), delivery)
        self.consolidate(UPDATES_PER_COMPACTION)
        return staged_write

    def draft(self, rows: DataFrame, label: str | None = None) -> StagedWrite:
        flagged_df = (
            rows
            if "_removed" in rows.columns
            else rows.withColumn("_removed", F.lit(False))
        )
        return super().draft(
            flagged_df.withColumn("_revision", F.lit(self.version().number)), label
        )

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        return (
            super()
            .read(partitions)
            .selectExpr("*", self._rank)
            .filter(_IS_CURRENT)
            .drop(*_METADATA_COLUMNS)
        )

    def view_text(self) -> str:
        ranked_sql = f"SELECT *, {self._rank} FROM ({super().view_text()})"
        return f"SELECT * EXCEPT ({', '.join(_METADATA_COLUMNS)}) FROM ({ranked_sql}) WHERE {_IS_CURRENT}"
