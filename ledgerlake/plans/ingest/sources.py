"""Metadata-driven ingestion. Adding a source only requires a new row in the configuration table."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import asdict, astuple, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.lake import Lake
from ledgerlake.plans.ingest.extracts import Extract, run_extract
from ledgerlake.plans.ingest.files import CsvCopy
from ledgerlake.plans.ingest.watermarks import Watermarks
from ledgerlake.schemas import CONFIG_COLUMNS
from ledgerlake.session import map_concurrently
from ledgerlake.sources.database import Database
from ledgerlake.sources.landing import CSV_OPTIONS, read_csv_header, read_csv_records
from ledgerlake.sources.scratch import create_local_dataframe

log = logging.getLogger(__name__)

# Supported source_type values in the configuration table.
DATABASE_SOURCE_TYPE = "AzureSQL"
CSV_SOURCE_TYPE = "ADLS_CSV"

INGEST_RESULT_SCHEMA = (
    "source_table_or_file string, source_type string, target_folder string, status string, rows_copied bigint,"
    " previous_watermark timestamp_ntz, new_watermark timestamp_ntz, error string"
)


@dataclass(frozen=True)
class SourceConfig:
    """A row of the configuration table."""

    source_table_or_file: str | None
    source_type: str | None
    target_container: str | None
    target_folder: str | None
    load_type: str | None
    watermark_column: str | None
    is_active: str | None

    def extract(self) -> Extract:
        """Build the extract definition. Raises ``ValueError`` if a field required for the load is missing."""
        incremental = (
            self.source_type == DATABASE_SOURCE_TYPE and self.load_type == "incremental"
        )
        required = [
            "source_table_or_file",
            "target_container",
            "target_folder",
            *(["watermark_column"] * incremental),
        ]
        if missing := [name for name in required if not getattr(self, name)]:
            raise ValueError(f"the configuration lacks {', '.join(missing)}")
        folder = f"{self.target_container}/{self.target_folder.strip('/')}"
        return Extract(
            self.source_table_or_file,
            folder,
            self.watermark_column if incremental else None,
        )


@dataclass(frozen=True)
class IngestResult:
    status: str
    rows_copied: int | None = None
    previous_watermark: datetime | None = None
    new_watermark: datetime | None = None
    error: str | None = None


def read_config(spark: SparkSession, path: str) -> DataFrame:
    """Read the configuration table from a CSV file with a header. Columns may be in any order."""
    return spark.read.options(**CSV_OPTIONS).csv(path)


def build_source_readers(
    spark: SparkSession, database: Database | None, landing_dir: str, batch_date: date
) -> dict[str, Callable[[str], DataFrame]]:
    """Return readers, keyed by source type, for database tables and CSV files in ``<landing_dir>/<source>``."""

    def read_table(name: str) -> DataFrame:
        if database is None:
            raise LookupError("no database is configured")
        return database.read(spark, name)

    def read_files(name: str) -> DataFrame:
        return read_csv_records(
            spark,
            f"{landing_dir}/{name}",
            read_csv_header(spark, f"{landing_dir}/{name}"),
            batch_date,
        )

    return {DATABASE_SOURCE_TYPE: read_table, CSV_SOURCE_TYPE: read_files}


def ingest_sources(
    lake: Lake,
    config: DataFrame,
    readers: Mapping[str, Callable[[str], DataFrame]],
    run_time: datetime,
    max_workers: int = 4,
) -> DataFrame:
    """Ingest the active sources concurrently and return one result per configuration row.

    ``readers`` maps each source type to a function that reads a source by name. A failed source
    doesn't stop the others. Duplicate configuration rows are ingested once, and rows with the same
    source run sequentially. Results are also appended to the lake's ``ingest_log``.
    """
    sources = [SourceConfig(*row) for row in config.select(*CONFIG_COLUMNS).collect()]
    watermarks = Watermarks(lake).latest(
        {source.source_table_or_file for source in sources} - {None}
    )
    ingest_log = lake.journal(
        "ingest_log", f"{INGEST_RESULT_SCHEMA}, run_time timestamp_ntz"
    )
    results: dict[SourceConfig, IngestResult] = {}

    def ingest_queue(queue: list[SourceConfig]) -> None:
        for source in queue:
            results[source] = result = _ingest_source(
                lake, source, readers, watermarks, run_time
            )
            log.info("%s: %s", source.source_table_or_file, result)
            ingest_log.record(**asdict(source), **asdict(result), run_time=run_time)

    queues = defaultdict(list)
    for source in dict.fromkeys(sources):
        queues[source.source_table_or_file].append(source)
    map_concurrently(lake.spark, ingest_queue, queues.values(), max_workers)
    rows = [
        (
            source.source_table_or_file,
            source.source_type,
            source.target_folder,
            *astuple(results[source]),
        )
        for source in sources
    ]
    return create_local_dataframe(lake.spark, rows, INGEST_RESULT_SCHEMA)


def _ingest_source(
    lake: Lake,
    source: SourceConfig,
    readers: Mapping[str, Callable[[str], DataFrame]],
    watermarks: Mapping[str, datetime],
    run_time: datetime,
) -> IngestResult:
    if source.is_active != "1":
        return IngestResult("SKIPPED")
    if source.source_type not in (DATABASE_SOURCE_TYPE, CSV_SOURCE_TYPE):
        return IngestResult("UNSUPPORTED")
    try:
        extract = source.extract()
        df = readers[source.source_type](extract.source)
        if source.source_type == CSV_SOURCE_TYPE:
            return IngestResult(
                "SUCCEEDED", _copy_file_source(lake, extract, df, run_time)
            )
        watermark = watermarks[extract.source]
        return IngestResult(
            "SUCCEEDED",
            run_extract(lake, extract, df, run_time, watermark).row_count,
            watermark,
            run_time,
        )
    except Exception as error:
        log.error("%s failed: %s", source.source_table_or_file, error)
        return IngestResult("FAILED", error=f"{type(error).__name__}: {error}")


def _copy_file_source(
    lake: Lake, extract: Extract, df: DataFrame, run_time: datetime
) -> int:
    """Copy a file source. Malformed landed lines go to the error table; pre-parsed rows are copied unchanged."""
    if "corrupt_record" in df.columns:
        return CsvCopy(lake, f"{extract.folder}/{extract.source}").run(df)
    table = extract.table(lake)
    slice_name = f"full_{run_time.date()}"
    staged = table.draft(
        df.withColumn("slice", F.lit(slice_name)), label=extract.label(run_time.date())
    )
    return table.publish(staged, [(slice_name,)]).row_count
