"""Stage a byte-for-byte copy of every landing file in bronze."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.lake import Lake
from ledgerlake.session import map_concurrently
from ledgerlake.sources.file_copy import copy_files
from ledgerlake.sources.filesystem import Folder
from ledgerlake.sources.landing import list_files, read_lines
from ledgerlake.sources.scratch import create_local_dataframe

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "entity string, file_name string, status string, line_count bigint, size_bytes bigint"


def stage_files(
    lake: Lake, landing: str, entities: Sequence[str], batch_date: date
) -> DataFrame:
    """Copy ``<landing>/<entity>`` to ``bronze_files/<entity>`` and return a staging report.

    The report has a ``STAGED`` row per file and a ``MISSING`` row per entity with no files.
    """
    spark = lake.spark
    run_id = f"{batch_date}_{uuid4().hex[:12]}"

    def stage_entity(entity: str) -> DataFrame:
        staging_dir = lake.path(f"bronze_files/{entity}/{run_id}")
        if Folder(spark, landing).count(entity) and copy_files(
            spark, f"{landing}/{entity}", staging_dir
        ):
            return _compute_file_stats(lake, entity, staging_dir)
        log.warning("no %s files in %s", entity, landing)
        return create_local_dataframe(
            spark, [(entity, None, "MISSING", None, None)], _REPORT_SCHEMA
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, stage_entity, entities),
        create_local_dataframe(spark, [], _REPORT_SCHEMA),
    )


def _compute_file_stats(lake: Lake, entity: str, staging_dir: str) -> DataFrame:
    lines = read_lines(lake.spark, staging_dir).selectExpr(
        "source_file", "1L AS line_count", "0L AS size_bytes"
    )
    sizes = list_files(lake.spark, staging_dir).selectExpr(
        "source_file", "0L AS line_count", "size_bytes"
    )
    by_file = lines.unionByName(sizes).groupBy(
        F.lit(entity).alias("entity"), F.col("source_file").alias("file_name")
    )
    return by_file.agg(
        F.lit("STAGED").alias("status"),
        F.expr("sum(line_count) AS line_count"),
        F.expr("sum(size_bytes) AS size_bytes"),
    )
