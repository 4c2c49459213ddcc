"""Read raw inputs from a data folder, where each is a Parquet file or folder named ``<input>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.schemas import INPUT_SCHEMAS
from ledgerlake.sources.filesystem import escape_glob


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a raw input as a stream. By default, all available files go into one micro-batch."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make the path a glob pattern, which, unlike a plain path, may match a single file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
