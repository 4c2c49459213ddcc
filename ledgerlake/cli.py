"""Command-line interface with one subcommand per schedulable job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import ledgerlake
from ledgerlake import plans, streaming
from ledgerlake.lake import Lake
from ledgerlake.operators import compaction
from ledgerlake.operators.expectations import QualityError
from ledgerlake.plans.bronze.entities import read_raw_rates
from ledgerlake.plans.flows import gated
from ledgerlake.plans.flows.medallion import (
    Batch,
    CustomerDatabase,
    merge_batch,
    run_batch,
)
from ledgerlake.plans.ingest.extracts import CRM_CHANGES
from ledgerlake.plans.ingest.sources import (
    ingest_sources,
    read_config,
    build_source_readers,
)
from ledgerlake.plans.silver.jobs import CLUSTER_BY
from ledgerlake.schemas import INPUT_SCHEMAS
from ledgerlake.session import build_session
from ledgerlake.sources.database import Database
from ledgerlake.sources.filesystem import Folder, escape_glob
from ledgerlake.streaming.layer import run_streaming_layer
from ledgerlake.streaming.monitors import MONITORS, run_monitors
from ledgerlake.streaming.recovery import recover_lost_events

PREVIEW_ROWS = 20


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest every active source in a configuration file into bronze."""
    run_time = _resolve_run_time(options)
    readers = build_source_readers(
        spark, _load_database_config(options), options.landing, run_time.date()
    )
    results_df = ingest_sources(
        _lake(spark, options), read_config(spark, options.config), readers, run_time
    )
    results_df.show(results_df.count(), truncate=False)
    if failed_count := results_df.filter("status = 'FAILED'").count():
        raise SystemExit(f"{failed_count} sources failed")


def batch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Process landed files through bronze, silver and gold, or resume a failed run."""
    run_batch(
        replace(_build_batch(spark, options), strict=options.strict),
        resume=not options.start_over,
    )


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a day's files, FX rate responses and CRM changes through to gold, recomputing only the affected days."""
    daily_batch = replace(
        _build_batch(spark, options),
        file_dates=(options.since or options.batch_date, options.batch_date),
    )
    if database := _load_database_config(options):
        daily_batch = replace(
            daily_batch,
            crm=CustomerDatabase(
                database.read(spark, CRM_CHANGES.source), _resolve_run_time(options)
            ),
        )
    merge_batch(daily_batch)


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild silver transactions and gold from bronze, with quality gates that can block publishing a table."""
    lake = _lake(spark, options)
    results_df = gated.refresh(
        lake,
        gated.define_silver_to_gold_tables(options.batch_date),
        {"bronze_fx_rates": read_raw_rates(lake)},
    )
    results_df.drop("built_from", "rules").show(truncate=False)
    if failed_tables := [
        row.table_name for row in results_df.filter("status = 'FAILED'").collect()
    ]:
        raise QualityError(f"held back: {', '.join(failed_tables)}")


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the newly landed events, raise alerts and refresh the hourly KPIs."""
    run_streaming_layer(
        _lake(spark, options), f"{options.landing}/events", options.batch_date
    )


def recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill late events into the closed hourly windows of the recoverable-hours monitor."""
    print(f"{recover_lost_events(_lake(spark, options))} hourly groups corrected")


def monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update the selected streaming tables, such as bursts, sessions and totals, from the landed events."""
    run_monitors(
        _lake(spark, options),
        f"{options.landing}/events",
        options.monitors,
        options.every,
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a table into fewer, clustered files; defaults to silver transactions, by customer and date."""
    compaction.compact(_lake(spark, options).table(options.table), options.cluster_by)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the lake's tables, which are named ledgerlake.<table>."""
    lake = _lake(spark, options)
    lake.register_all()
    _write_or_show(spark.sql(options.statement), options.output)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a data folder, or a report on a lake."""
    query_fn = get_builtin_queries()[options.name]
    _write_or_show(
        query_fn(spark, options.data, **_parse_query_params(query_fn, options.set)),
        options.output,
    )


# Maps each command to the arguments it accepts.
COMMANDS = {
    ingest: ("--lake", "--landing", "--config", "--database", "--run-time"),
    batch: (
        "--lake",
        "--landing",
        "--batch-date",
        "--strict",
        "--start-over",
        "--single-line-exports",
    ),
    merge: (
        "--lake",
        "--landing",
        "--batch-date",
        "--since",
        "--database",
        "--run-time",
        "--single-line-exports",
    ),
    refresh: ("--lake", "--batch-date"),
    stream: ("--lake", "--landing", "--batch-date"),
    recover: ("--lake",),
    monitor: ("monitors", "--lake", "--landing", "--every"),
    compact: ("--lake", "--table", "--cluster-by"),
    sql: ("statement", "--lake", "--output"),
    query: ("name", "--data", "--set", "--output"),
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the batch and streaming ``queries`` modules, keyed by name."""
    return {
        name: query_fn
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        if module.name.endswith(".queries")
        for name, query_fn in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if query_fn.__module__ == module.name and not name.startswith("_")
    }


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command-line arguments, storing the selected command's handler in ``run``."""
    arg_specs = {
        "--lake": {"required": True, "help": "root folder of the lake"},
        "--landing": {
            "required": True,
            "help": "folder with one sub-folder of files per entity or source",
        },
        "--batch-date": {
            "required": True,
            "type": date.fromisoformat,
            "help": "yyyy-mm-dd",
        },
        "--strict": {"action": "store_true", "help": "stop if silver fails a check"},
        "--start-over": {
            "action": "store_true",
            "help": "redo a failed run's finished steps, as for corrected files",
        },
        "--single-line-exports": {
            "action": "store_true",
            "help": "no value holds a line break: split large exports",
        },
        "--since": {
            "type": date.fromisoformat,
            "help": "also take the late or corrected files from this date on",
        },
        "--config": {"required": True, "help": "CSV file with one row per source"},
        "--database": {
            "type": Path,
            "help": "JSON file with the JDBC url, options and split_columns",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "help": "upper bound of the extracts in UTC; default: now",
        },
        "--every": {
            "help": "keep running at this interval, such as '10 seconds'; default: stop when caught up"
        },
        "--table": {"default": "silver_transactions"},
        "--cluster-by": {"nargs": "+", "default": CLUSTER_BY, "metavar": "COLUMN"},
        "--data": {
            "required": True,
            "help": "a lake, or a folder with one <input>.parquet per raw input",
        },
        "--set": {
            "action": "append",
            "default": [],
            "metavar": "PARAMETER=VALUE",
            "help": "such as day=2023-06-30",
        },
        "--output": {
            "help": "new folder for the result as Parquet; without it the first rows are shown"
        },
        "monitors": {
            "nargs": "+",
            "choices": list(MONITORS),
            "metavar": "monitor",
            "help": "%(choices)s",
        },
        "statement": {},
        "name": {
            "choices": sorted(get_builtin_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
    }
    parser = argparse.ArgumentParser(prog="ledgerlake", description=ledgerlake.__doc__)
    parser.add_argument(
        "--spark-log-level", default="ERROR", help="default: %(default)s"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings={"spark.log.level": options.spark_log_level}
    )
    try:
        options.run(spark, options)
    except QualityError as error:
        raise SystemExit(str(error)) from error


def _lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    """Open the lake by its absolute path, which catalog entries require."""
    return Lake(spark, Folder(spark, options.lake).uri())


def _build_batch(spark: SparkSession, options: argparse.Namespace) -> Batch:
    """Build the batch for the landing area, including any FX rate responses landed as JSON Lines."""
    fx_responses_df = None
    if Folder(spark, options.landing).count("fx_responses"):
        fx_responses_df = spark.read.json(
            f"{escape_glob(options.landing)}/fx_responses",
            INPUT_SCHEMAS["fx_responses"],
        )
    lake = _lake(spark, options)
    multi_line = not options.single_line_exports
    return Batch(
        lake,
        options.landing,
        options.batch_date,
        rate_answers=fx_responses_df,
        multi_line_exports=multi_line,
    )


def _load_database_config(options: argparse.Namespace) -> Database | None:
    return (
        Database(**json.loads(options.database.read_text("utf-8")))
        if options.database
        else None
    )


def _resolve_run_time(options: argparse.Namespace) -> datetime:
    return options.run_time or datetime.now(UTC).replace(tzinfo=None)


def _parse_query_params(
    query_fn: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments. Values are ISO dates and times, or JSON."""
    parameters = inspect.signature(query_fn).parameters.values()
    param_types = {
        param.name: type(param.default)
        for param in parameters
        if param.default is not param.empty
    }
    raw_values = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := sorted(raw_values.keys() - param_types.keys()):
        raise SystemExit(
            f"{query_fn.__name__} has the parameters {sorted(param_types)}, not {unknown}"
        )
    return {
        name: getattr(param_types[name], "fromisoformat", json.loads)(value)
        for name, value in raw_values.items()
    }


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS)
