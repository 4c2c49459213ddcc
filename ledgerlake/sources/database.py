"""Read source tables from a relational database over JDBC."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)


@dataclass(frozen=True)
class Database:
    """A JDBC source. ``options`` holds the connection properties, such as user and password.

    ``split_columns`` maps each table to a numeric, date or timestamp partition column whose range is split
    across ``connections`` parallel readers. A table without one is read over a single connection.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table with predicate pushdown and column pruning."""
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        predicates = None
        if column := self.split_columns.get(_validate_identifier(table)):
            query = f"(SELECT MIN({_validate_identifier(column)}) AS low, MAX({column}) AS high FROM {table}) bounds"
            low, high = spark.read.jdbc(self.url, query, properties=properties).first()
            predicates = (
                None
                if low == high
                else _build_partition_predicates(column, low, high, self.connections)
            )
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


def _build_partition_predicates(
    column: str, low: float | date, high: float | date, num_partitions: int
) -> list[str]:
    """Build range predicates covering all rows. Spark's built-in JDBC partitioning rejects TIMESTAMP_NTZ columns."""
    boundaries = sorted(
        {low + (high - low) * i // num_partitions for i in range(1, num_partitions)}
    )
    if not boundaries:
        return ["1 = 1"]
    literals = [
        f"'{boundary}'" if isinstance(boundary, date) else str(boundary)
        for boundary in boundaries
    ]
    inner_predicates = (
        f"{column} >= {start} AND {column} < {end}" for start, end in pairwise(literals)
    )
    return [
        f"{column} IS NULL OR {column} < {literals[0]}",
        *inner_predicates,
        f"{column} >= {literals[-1]}",
    ]


def _validate_identifier(name: str) -> str:
    """Allow only plain identifiers, since names come from hand-maintained config and are interpolated into SQL."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"not a table or column name: {name!r}")
    return name
