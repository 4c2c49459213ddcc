"""Versioned tables with atomic commits.

Plain Parquet has no transactions, so a job that fails while overwriting a folder corrupts the table.
Instead, every write goes to a new folder and is committed by creating a small version file that
lists the table's data folders::

    gold_daily_kpi/
        _versions/0000000002.json
        write=5f0c.../txn_year=2023/txn_month=12/part-....parquet
        write=91be.../txn_year=2024/txn_month=1/part-....parquet

Files are never deleted, so existing DataFrames stay valid. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.schemas import quoted
from ledgerlake.session import splits_of_at_most
from ledgerlake.sources.filesystem import Folder, escape_glob
from ledgerlake.sources.scratch import create_local_dataframe

Partition = tuple[str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_FILE = "_versions/{:010d}.json"

# Sorting needs over 10x the rows' Parquet size in memory, so the default split size would spill.
SORTED_SPLIT_BYTES = 16 << 20


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and its read/write options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet", {"compression": "zstd"})


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a committed table snapshot.

    ``delivery`` is the ID of the last committed input, such as a micro-batch. ``widened`` is true
    when schema evolution has left some files without some of the table's columns.
    """

    number: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    delivery: int | None = None
    widened: bool = False

    @classmethod
    def current(cls, table_folder: Folder) -> TableVersion:
        """Return the latest committed version, or version 0 if there is none."""
        number = table_folder.last_number(_VERSION_FILE)
        return (
            cls(**json.loads(table_folder.read_text(_VERSION_FILE.format(number))))
            if number
            else cls()
        )

    def publish(self, table_folder: Folder) -> None:
        """Commit this version. Fails if another writer has committed the same version number."""
        table_folder.create_text(
            _VERSION_FILE.format(self.number), json.dumps(asdict(self))
        )


@dataclass(frozen=True)
class StagedWrite:
    """The output files of one Spark job, staged against the ``base`` version."""

    base: TableVersion
    schema: StructType
    folders: Sequence[str]
    row_count: int
    widened: bool = False

    @property
    def partitions(self) -> set[Partition]:
        return {_parse_partition_path(folder) for folder in self.folders}

    def plus(self, other: StagedWrite) -> StagedWrite:
        """Combine two staged writes so they can be committed together."""
        schema = merge_schemas(self.schema.jsonValue(), other.schema)
        base = min(self.base, other.base, key=lambda version: version.number)
        widened = self.widened or other.widened or self.schema != other.schema
        return StagedWrite(
            base,
            schema,
            [*self.folders, *other.folders],
            self.row_count + other.row_count,
            widened,
        )

    def without(
        self, partition: Partition, row_count: int, columns: Sequence[str]
    ) -> StagedWrite:
        """Return a copy excluding ``partition``, its ``row_count`` rows and the ``columns`` only it uses."""
        schema = StructType(
            [column for column in self.schema if column.name not in columns]
        )
        folders = [
            folder
            for folder in self.folders
            if _parse_partition_path(folder) != partition
        ]
        return StagedWrite(self.base, schema, folders, self.row_count - row_count)


class Table:
    """A versioned table stored at ``path``.

    ``partition_by`` lists the partition columns. Partitions can be read and overwritten independently.
    ``split_by`` lists additional columns used only to split rows into subfolders.
    ``on_publish`` is called with the table after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        split_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        on_publish: Callable[[Table], object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.partition_by = tuple(partition_by)
        self._split_by = tuple(split_by)
        self._format = file_format
        self._on_publish = on_publish
        self._folder = Folder(spark, path)

    def version(self) -> TableVersion:
        return TableVersion.current(self._folder)

    def exists(self) -> bool:
        return self.version().number > 0

    def partitions(self, label: str = "") -> set[Partition]:
        """Return the current partition values as strings, optionally only those staged under ``label``."""
        return {
            _parse_partition_path(folder)
            for folder in self.version().folders
            if folder.startswith(f"write={label}")
        }

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``rows``."""
        if not self.partition_by:
            return {()}
        return normalize_partitions(
            rows.select(*self.partition_by).distinct().collect()
        )

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Read the current version, pruning to ``partitions`` (full values or prefixes) before listing files."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self._scan(
            StructType.fromJson(version.schema), version.folders, partitions
        )

    def read_back(
        self, staged: StagedWrite, partitions: Iterable[Sequence] | None = None
    ) -> DataFrame:
        """Read the rows of a single write, whether or not it has been committed."""
        return self._scan(staged.schema, staged.folders, partitions)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition for daily or hourly tables, so that each task doesn't write to every partition.

        Rebalancing also splits skewed partitions that are too large for one task.
        """
        is_fine_grained = any(
            column.endswith(("_day", "_hour")) for column in self.partition_by
        )
        return rows.hint("rebalance", *self.partition_by) if is_fine_grained else rows

    def draft(self, rows: DataFrame, label: str | None = None) -> StagedWrite:
        """Stage rows in a new folder that is invisible to readers until :meth:`publish`."""
        base = self.version()
        write_folder = f"write={label or base.number + 1}_{uuid4().hex[:12]}"
        observation = Observation()
        writer = rows.observe(observation, F.expr("count(*) AS row_count")).write
        writer = writer.format(self._format.name).options(**self._format.options)
        with self._bounded_sorts():
            writer.partitionBy(*self.partition_by, *self._split_by).save(
                f"{self.path}/{write_folder}"
            )
        folders = self._folder.find(
            "/".join([write_folder, *(f"{column}=*" for column in self.partition_by)])
        )
        return StagedWrite(
            base, rows.schema.toNullable(), folders, observation.get["row_count"]
        )

    def publish(
        self,
        staged: StagedWrite,
        replacing: Iterable[Sequence] | None = None,
        delivery: int | None = None,
    ) -> StagedWrite:
        """Commit a staged write, overwriting the given partitions or, by default, the whole table and its schema."""
        base, snapshot = staged.base, staged
        if replacing is not None:
            replaced = normalize_partitions(replacing)
            if retained_folders := [
                folder
                for folder in base.folders
                if _parse_partition_path(folder) not in replaced
            ]:
                snapshot = StagedWrite(
                    base,
                    StructType.fromJson(base.schema),
                    retained_folders,
                    0,
                    base.widened,
                )
                snapshot = snapshot.plus(staged) if staged.folders else snapshot
        delivery = base.delivery if delivery is None else delivery
        TableVersion(
            base.number + 1,
            snapshot.schema.jsonValue(),
            snapshot.folders,
            delivery,
            snapshot.widened,
        ).publish(self._folder)
        if self._on_publish:
            self._on_publish(self)
        return staged

    def replace(self, rows: DataFrame) -> StagedWrite:
        """Overwrite the table's data and schema."""
        return self.publish(self.draft(rows))

    def append(self, rows: DataFrame, delivery: int | None = None) -> StagedWrite:
        """Append rows without rewriting existing data."""
        return self.publish(self.draft(rows), (), delivery)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Sequence] | None = None,
        delivery: int | None = None,
    ) -> StagedWrite:
        """Drop ``partitions`` and add ``rows`` in one commit. Defaults to the partitions present in ``rows``."""
        staged = self.draft(rows)
        return self.publish(
            staged, staged.partitions if partitions is None else partitions, delivery
        )

    def consolidate(self, max_appends: int) -> None:
        """Compact fragmented partitions into one folder each once they span more than ``max_appends`` appends."""
        folders = self.version().folders
        fragmented = {
            partition
            for partition, count in Counter(map(_parse_partition_path, folders)).items()
            if count > 1
        }
        write_folders = {
            folder.partition("/")[0]
            for folder in folders
            if _parse_partition_path(folder) in fragmented
        }
        if len(write_folders) - 1 > max_appends:
            self.replace_partitions(self.gathered(self.read(fragmented)), fragmented)

    def file_count(self) -> int:
        file_glob = "/".join([*("*" for _ in self._split_by), "part-*"])
        return sum(
            self._folder.count(f"{folder}/{file_glob}")
            for folder in self.version().folders
        )

    def size(self) -> int:
        """Return the size of the current version in bytes."""
        return sum(
            Folder(self.spark, f"{self.path}/{folder}").size()
            for folder in self.version().folders
        )

    def superseded_folders(self) -> list[str]:
        """List the folders not referenced by the current version, for use by a storage retention policy."""
        all_folders = self._folder.find(
            "/".join(["write=*", *(f"{column}=*" for column in self.partition_by)])
        )
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(all_folders) - set(self.version().folders))
        ]

    def view_text(self) -> str:
        """Build a SQL query that reads the current version of a Parquet table."""
        version = self.version()
        path_glob = quoted(
            f"{escape_glob(self.path)}/{{{','.join(map(escape_glob, version.folders))}}}"
        )
        base_path = self.path.replace("\\", "\\\\").replace("'", "\\'")
        source = f"parquet.{path_glob} WITH ('basePath' = '{base_path}', 'mergeSchema' = '{version.widened}')"
        return build_select_sql(
            StructType.fromJson(version.schema), source if version.folders else None
        )

    def _bounded_sorts(self) -> AbstractContextManager:
        """Cap the split size for monthly tables: :meth:`gathered` skips them, so scan tasks may also sort by month."""
        is_monthly = self.partition_by and self.partition_by[-1].endswith("_month")
        return (
            splits_of_at_most(self.spark, SORTED_SPLIT_BYTES)
            if is_monthly
            else nullcontext()
        )

    def _scan(
        self,
        schema: StructType,
        folders: Sequence[str],
        partitions: Iterable[Sequence] | None,
    ) -> DataFrame:
        if partitions is not None:
            requested_partitions = normalize_partitions(partitions)
            depth = max(map(len, requested_partitions), default=0)
            folders = [
                folder
                for folder in folders
                if _parse_partition_path(folder)[:depth] in requested_partitions
            ]
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.format(self._format.name).options(
            basePath=self.path, **self._format.options
        )
        reader = reader.schema(
            StructType([*schema, StructField("write", StringType())])
        )
        df = reader.load([f"{escape_glob(self.path)}/{folder}" for folder in folders])
        return df.selectExpr(*map(quoted, schema.names))


def merge_schemas(
    stored_schema: dict | None, incoming_schema: StructType
) -> StructType:
    """Return the stored schema extended with any new columns. Raise ``TypeError`` if a column's type changes."""
    fields = (
        {column.name: column for column in StructType.fromJson(stored_schema)}
        if stored_schema
        else {}
    )
    for column in incoming_schema:
        existing = fields.setdefault(column.name, column)
        if existing.dataType != column.dataType:
            raise TypeError(
                f"{column.name} is stored as {existing.dataType} and can't become {column.dataType}"
            )
    return StructType(list(fields.values()))


def build_select_sql(schema: StructType, source: str | None) -> str:
    """Build a SELECT of the schema's columns from ``source``. Without a source, the query returns no rows."""
    columns = ", ".join(
        f"CAST({quoted(column.name) if source else 'NULL'} AS {column.dataType.simpleString()})"
        f" AS {quoted(column.name)}"
        for column in schema
    )
    return (
        f"SELECT {columns} FROM {source}" if source else f"SELECT {columns} WHERE false"
    )


def normalize_partitions(partitions: Iterable[Sequence]) -> set[Partition]:
    """Convert partition values to the strings used in folder names, preserving nulls."""
    return {
        tuple(None if value is None else str(value) for value in partition)
        for partition in partitions
    }


def _parse_partition_path(folder: str) -> Partition:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple(None if value == _NULL_PARTITION else value for value in values)
