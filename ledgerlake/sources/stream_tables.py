"""Exactly-once sinks for Structured Streaming."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgerlake.schemas import quoted
from ledgerlake.sources.filesystem import Folder
from ledgerlake.sources.scratch import create_local_dataframe
from ledgerlake.sources.tables import (
    Table,
    TableVersion,
    build_select_sql,
    merge_schemas,
)

# State grows with key cardinality, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamTable:
    """An append-only table written by Spark's file sink, whose commit log hides uncommitted batches.

    The schema is persisted and supports evolution. Restarting a stream with new columns adds them
    to the table, and existing rows return null for those columns without being rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self._rows = f"{path}/rows"
        self._folder = Folder(spark, path)
        # Store schema versions separately so that batch jobs can't mistake this for an empty batch table.
        self._schemas = Folder(spark, f"{path}/_schemas")

    def exists(self) -> bool:
        return TableVersion.current(self._schemas).number > 0

    def start_appending(
        self, df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start appending a stream, triggering at an interval like ``10 seconds`` or, by default, ``availableNow``."""
        version = TableVersion.current(self._schemas)
        schema = merge_schemas(version.schema, df.schema.toNullable()).jsonValue()
        if schema != version.schema:
            TableVersion(
                version.number + 1, schema, widened=version.number > 0
            ).publish(self._schemas)
        return _start_query(
            df.writeStream.format("parquet").option("path", self._rows),
            self.path,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Read the rows committed so far."""
        if not self._has_commits():
            return create_local_dataframe(self.spark, [], self._schema())
        return self.spark.read.schema(self._schema()).parquet(self._rows)

    def view_text(self) -> str:
        """Return the SQL for a view of the rows committed at query time."""
        schema_evolved = TableVersion.current(self._schemas).widened
        source = (
            f"parquet.{quoted(self._rows)} WITH ('mergeSchema' = '{schema_evolved}')"
        )
        return build_select_sql(self._schema(), source if self._has_commits() else None)

    def _has_commits(self) -> bool:
        return self._folder.count("rows/_spark_metadata/[0-9]*") > 0

    def _schema(self) -> StructType:
        version = TableVersion.current(self._schemas)
        if not version.number:
            raise FileNotFoundError(f"no stream has written to {self.path}")
        return StructType.fromJson(version.schema)


def start_foreach_batch(
    df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id)`` for each micro-batch not yet committed to ``table``.

    ``process_batch`` must pass the batch ID as ``delivery`` when it publishes to the table. The rows and
    batch ID are committed atomically, so a batch that Spark replays after a restart is detected and skipped.
    """

    def process_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.version().delivery != batch_id:
            process_batch(batch_df, batch_id)
        else:
            # A stateful stream commits its state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    return _start_query(
        df.writeStream.outputMode(output_mode).foreachBatch(process_once),
        table.path,
        trigger_interval,
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails or can't start, stop the others."""
    with ExitStack() as cleanup:
        active_queries = []
        for query in queries:
            cleanup.callback(query.stop)
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless the session configures another."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    writer: DataStreamWriter, table_path: str, trigger_interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{table_path}/_checkpoint").start()
