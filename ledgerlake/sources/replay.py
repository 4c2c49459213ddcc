"""Restore archived inputs to a landing folder, unchanged, for reprocessing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import map_concurrently
from ledgerlake.sources.inputs import read_input, stream_input
from ledgerlake.sources.landing import QUOTED_CSV
from ledgerlake.sources.scratch import temporary_folder

LINES_PER_PART = 200_000

# Maps each entity to the raw input that holds its archive.
ARCHIVES = {
    "transactions": "txn_csv_lines",
    "events": "event_lines",
    "ledger": "transactions_raw",
    "customers": "customers_raw",
    "products": "products_raw",
    "fx_rates": "fx_rates_raw",
}


def restore_files(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Rebuild files from their archived lines. Large files are split into parts and written in parallel."""
    partition_columns = [
        "part",
        *(["file_date"] if "file_date" in lines.columns else []),
        "file_name",
    ]
    parts_df = lines.withColumn("part", F.expr(f"(line_no - 1) DIV {lines_per_part}"))
    sorted_df = parts_df.repartition(*partition_columns).sortWithinPartitions(
        *partition_columns, "line_no"
    )
    sorted_df.select(*partition_columns, "line").write.partitionBy(
        *partition_columns
    ).text(folder)


def restore_export(rows: DataFrame, folder: str) -> None:
    """Write archived rows as CSV exports, with one partition per ``snapshot_date`` if that column exists."""
    partition_columns = ["file_date"] if "snapshot_date" in rows.columns else []
    writer = rows.withColumnRenamed("snapshot_date", "file_date").write.partitionBy(
        *partition_columns
    )
    writer.options(**QUOTED_CSV.options, maxRecordsPerFile=LINES_PER_PART).csv(folder)


@contextmanager
def restored_landing(
    spark: SparkSession, data_dir: str, *entities: str
) -> Iterator[str]:
    """Yield a temporary landing folder with each entity's archive restored to its own subfolder."""

    def restore_entity(entity: str) -> None:
        archive_df = read_input(spark, data_dir, ARCHIVES[entity])
        restore_fn = restore_files if "line" in archive_df.columns else restore_export
        restore_fn(archive_df, f"{landing_folder}/{entity}")

    with temporary_folder(spark) as landing_folder:
        map_concurrently(spark, restore_entity, entities)
        yield landing_folder


@contextmanager
def replay_in_deliveries(
    spark: SparkSession, data_dir: str, name: str, deliveries: int
) -> Iterator[DataFrame]:
    """Replay an input as a stream of up to ``deliveries`` micro-batches, splitting it first if it has too few files."""
    df = read_input(spark, data_dir, name)
    with temporary_folder(spark) as folder:
        if len(df.inputFiles()) < deliveries:
            rows_per_file = math.ceil(df.count() / deliveries)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{folder}/{name}.parquet"
            )
            data_dir, df = folder, read_input(spark, folder, name)
        yield stream_input(
            spark, data_dir, name, math.ceil(len(df.inputFiles()) / deliveries)
        )
