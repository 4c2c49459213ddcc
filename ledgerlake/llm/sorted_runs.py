"""LSM-style store of the line hashes seen so far in a corpus, organized as levels of sorted runs.

A run is a Parquet table bucketed and sorted by hash. All runs share the same bucketing, so a
sort-merge join shuffles only the new batch. Each batch adds one run to level 0, and a full level is
compacted into a single run in the next level, which keeps the number of runs logarithmic in the
number of batches. Runs are immutable, and a batch is committed only once the state file listing the
runs is written, so an interrupted job is safe to rerun. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import get_shuffle_partitions
from ledgerlake.sources.filesystem import Folder, escape_glob

RUNS_PER_LEVEL = 3

_RUN_SCHEMA = "line_hash binary, owner bigint"
_RUN_PREFIX = "line_run_"
_STATE_FILE = "_runs/{:010d}.json"


class SortedRuns:
    """Sorted runs in ``folder`` that store each ``line_hash`` once, with the id of its ``owner``.

    Use as a context manager: Spark reads bucketing metadata only from catalog tables, which are dropped on exit.
    """

    def __init__(
        self, spark: SparkSession, folder: str, runs_per_level: int = RUNS_PER_LEVEL
    ):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self._spark = spark
        self._folder = Folder(spark, Folder(spark, folder).uri())
        self._runs_per_level = runs_per_level
        self._registered: set[str] = set()
        latest_batch = self._folder.last_number(_STATE_FILE)
        state = (
            json.loads(self._folder.read_text(_STATE_FILE.format(latest_batch)))
            if latest_batch
            else {}
        )
        self._buckets: int = state.get("buckets", get_shuffle_partitions(spark))
        self.batches: int = state.get("batches", 0)
        self.levels: list[list[str]] = state.get("levels", [])

    def __enter__(self) -> SortedRuns:
        return self

    def __exit__(self, *_) -> None:
        while self._registered:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._registered.pop()}")

    def add(self, batch: DataFrame) -> DataFrame:
        """Insert and return the rows of a deduplicated (``line_hash``, ``owner``) batch whose hash is new."""
        new_rows = batch.select("line_hash", "owner").repartition(
            self._buckets, "line_hash"
        )
        for run in self._runs():
            new_rows = new_rows.join(
                self._spark.table(self._register(run)).hint("merge"),
                "line_hash",
                "left_anti",
            )
        new_run = self._write(new_rows)
        state = {
            "buckets": self._buckets,
            "batches": self.batches + 1,
            "levels": self._compacted(self.levels, new_run),
        }
        self._folder.create_text(
            _STATE_FILE.format(state["batches"]), json.dumps(state)
        )
        self.batches, self.levels = state["batches"], state["levels"]
        return self._read([new_run])

    def read(self) -> DataFrame:
        """Return every stored hash with its owner."""
        return self._read(self._runs())

    def superseded_folders(self) -> list[str]:
        """Return the paths of compacted or uncommitted runs, which a retention policy may delete between batches."""
        unreferenced = set(self._folder.find(f"{_RUN_PREFIX}*")) - set(self._runs())
        return [f"{self._folder.path}/{run}" for run in sorted(unreferenced)]

    def _runs(self) -> list[str]:
        return [run for level in reversed(self.levels) for run in level]

    def _compacted(self, levels: list[list[str]], new_run: str) -> list[list[str]]:
        """Return the levels after adding ``new_run`` to the first one and compacting any that fill up."""
        runs = [*levels[0], new_run] if levels else [new_run]
        if len(runs) < self._runs_per_level:
            return [runs, *levels[1:]]
        merged_run = self._write(
            self._read(runs).repartition(self._buckets, "line_hash")
        )
        return [[], *self._compacted(levels[1:], merged_run)]

    def _read(self, runs: list[str]) -> DataFrame:
        return self._spark.read.schema(_RUN_SCHEMA).parquet(
            *(escape_glob(f"{self._folder.path}/{run}") for run in runs)
        )

    def _write(self, df: DataFrame) -> str:
        run = _RUN_PREFIX + uuid4().hex
        self._registered.add(run)
        writer = df.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(run, format="parquet", path=f"{self._folder.path}/{run}")
        return run

    def _register(self, run: str) -> str:
        if run not in self._registered:
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {run} ({_RUN_SCHEMA}) USING parquet"
                f" CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION :path",
                {"path": f"{self._folder.path}/{run}"},
            )
            self._registered.add(run)
        return run
