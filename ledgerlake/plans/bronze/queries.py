"""Entry points that run the bronze jobs on the files archived in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.defaults import BATCH_DATE
from ledgerlake.lake import JobScopedLake
from ledgerlake.plans.bronze.entities import (
    ENTITY_COLUMNS,
    profile_entities,
    load_entities,
)
from ledgerlake.plans.bronze.staging import stage_files
from ledgerlake.sources.replay import restored_landing

EXPECTED_ENTITIES = ("transactions", "events", "customers")


def bronze_reference_entities(
    spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Load the customer, product and rate exports and profile every stored column."""
    lake = JobScopedLake.scratch(spark)
    with restored_landing(spark, data_dir, *ENTITY_COLUMNS) as landing:
        load_entities(lake, landing, batch_date)
    return profile_entities(lake)


def landing_file_staging(
    spark: SparkSession, data_dir: str, batch_date: date = BATCH_DATE
) -> DataFrame:
    """Copy the landing files into bronze unchanged, and report staged files and missing entities."""
    with restored_landing(spark, data_dir, "transactions", "events") as landing:
        return stage_files(
            JobScopedLake.scratch(spark), landing, EXPECTED_ENTITIES, batch_date
        )
