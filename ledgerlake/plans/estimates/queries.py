"""Entry points that run the approximate queries on a data directory or a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.lake import JobScopedLake
from ledgerlake.plans.layers import open_layers
