"""Copy landed CSV files to bronze as fully quoted text, redirecting malformed lines to an error table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.lake import Lake
from ledgerlake.schemas import quoted
from ledgerlake.session import map_concurrently
from ledgerlake.sources.landing import QUOTED_CSV
from ledgerlake.sources.tables import FileFormat, Table

_LINEAGE_COLUMNS = ("file_date", "source_file")
_TEXT_LINES_FORMAT = FileFormat("text", {"lineSep": "\n"})


class CsvCopy:
    """Write CSV data to ``records`` and ``errors`` tables in a lake folder, partitioned by date and source file."""

    def __init__(self, lake: Lake, folder: str):
        self.records = Table(
            lake.spark,
            lake.path(f"{folder}/records"),
            ["file_date"],
            ["source_file"],
            QUOTED_CSV,
        )
        self.errors = Table(
            lake.spark,
            lake.path(f"{folder}/errors"),
            ["file_date"],
            ["source_file"],
            _TEXT_LINES_FORMAT,
        )

    def run(self, records: DataFrame) -> int:
        """Write the output of :func:`~ledgerlake.sources.landing.read_csv_records`, overwriting its date partitions.

        Returns the number of records copied.
        """
        outputs = {
            self.records: records.filter("corrupt_record IS NULL").drop(
                "corrupt_record"
            ),
            self.errors: records.filter("corrupt_record IS NOT NULL").select(
                "corrupt_record", *_LINEAGE_COLUMNS
            ),
        }
        valid, corrupt = map_concurrently(
            records.sparkSession, lambda table: table.draft(outputs[table]), outputs
        )
        self.errors.publish(corrupt, valid.partitions | corrupt.partitions)
        return self.records.publish(
            valid, valid.partitions | corrupt.partitions
        ).row_count

    def report(self, landed_files: DataFrame) -> DataFrame:
        """Return copy metrics per ``source_file``, with zeros for ``landed_files`` that had no records."""
        records = self.records.read()
        fields = [
            quoted(name) for name in records.columns if name not in _LINEAGE_COLUMNS
        ]
        copied = records.selectExpr(
            "source_file",
            "1 AS rows_copied",
            " + ".join(f"INT({name} IS NOT NULL)" for name in fields)
            + " AS filled_fields",
            f"length(concat_ws('', {', '.join(fields)})) AS field_chars",
        )
        redirected = self.errors.read().selectExpr(
            "source_file", "1 AS rows_redirected"
        )
        combined = copied.unionByName(redirected, True).unionByName(
            landed_files.select("source_file"), True
        )
        metrics = ("rows_copied", "rows_redirected", "filled_fields", "field_chars")
        by_file = combined.groupBy(F.col("source_file").alias("file_name"))
        return by_file.agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics)
        )
