"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.sources.filesystem import Folder, escape_glob

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession) -> str:
    """A new path below ``spark.checkpoint.dir``, for something that is read after its job has returned."""
    return f"{_get_scratch_root(spark)}/{uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """A new folder below ``spark.checkpoint.dir`` that lasts as long as a ``with`` block."""
    return Folder(spark, _get_scratch_root(spark)).temporary_subfolder()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage and get accurate size statistics.

    Pass a path from :func:`temporary_folder` if the result isn't needed after that context exits.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid4().hex}" if folder else new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_with_metrics(
    df: DataFrame, agg_exprs: Sequence[str], folder: str | None = None
) -> tuple:
    """Return the result of :func:`materialize`, followed by the SQL aggregate values observed during the write."""
    observation = Observation()
    metric_names = [f"measure_{i}" for i in range(len(agg_exprs))]
    metrics = [
        F.expr(agg_expr).alias(name)
        for name, agg_expr in zip(metric_names, agg_exprs, strict=True)
    ]
    return materialize(df.observe(observation, *metrics), folder), *map(
        observation.get.get, metric_names
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of control or report rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the library's subfolder of the checkpoint directory, which must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/ledgerlake"
