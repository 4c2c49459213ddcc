"""Load silver transactions by full rebuild, daily partition overwrite or incremental upsert."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from ledgerlake.functions.parsing import parse_timestamp_ntz
from ledgerlake.lake import Lake
from ledgerlake.operators.compaction import TARGET_FILE_BYTES, CompactionResult, compact
from ledgerlake.operators.merge import draft_merge
from ledgerlake.plans.bronze.transactions import read_day
from ledgerlake.plans.quality.assertions import draft_checked
from ledgerlake.plans.silver.transactions import (
    HAS_REQUIRED_FIELDS,
    build_silver_transactions,
)
from ledgerlake.session import run_concurrently
from ledgerlake.sources.journal import Journal
from ledgerlake.sources.tables import Table, StagedWrite

log = logging.getLogger(__name__)

CLUSTER_BY = ("customer_id", "transaction_date", "transaction_id")
AUDIT_COLUMNS = ("silver_processed_ts", "merge_action")


@dataclass(frozen=True)
class SilverLoadResult:
    """Row counts for a silver load. ``violations`` maps each failed check to its violation count."""

    rows_read: int
    rows_rejected: int
    duplicates_removed: int
    rows_written: int
    violations: dict[str, int]


def stamped(silver_df: DataFrame) -> DataFrame:
    """Add the :data:`AUDIT_COLUMNS`. ``merge_action`` is set by a merge and stays null in a rebuild."""
    return silver_df.selectExpr(
        "*",
        "current_timestamp() AS silver_processed_ts",
        "STRING(NULL) AS merge_action",
    )


def rebuild(
    lake: Lake,
    raw_df: DataFrame,
    raw_rates: DataFrame,
    batch_date: date,
    strict: bool = False,
) -> SilverLoadResult:
    """Overwrite ``silver_transactions``. With ``strict``, a failed check raises and nothing is published."""
    table = lake.table("silver_transactions")
    staged_write, result = _stage_write(table, raw_df, raw_rates, batch_date, strict)
    table.publish(staged_write)
    return result


def load_daily_partition(
    lake: Lake, raw_rates: DataFrame, batch_date: date, strict: bool = False
) -> SilverLoadResult:
    """Load one day's bronze partition into ``silver_transaction_batches``, overwriting any earlier load of that day."""
    table = lake.table("silver_transaction_batches")
    staged_write, result = _stage_write(
        table, read_day(lake, batch_date), raw_rates, batch_date, strict
    )
    table.publish(staged_write, replacing=[(batch_date,)])
    return result


def upsert_batch(
    lake: Lake, raw_df: DataFrame, raw_rates: DataFrame, batch_date: date
) -> int:
    """Upsert raw rows into ``silver_transactions`` and return the number of rows inserted or updated.

    An existing transaction is updated only by a strictly later ``ingestion_ts``, so stale records and
    replayed batches have no effect. Changed dates are logged before the merge is published, so
    that :func:`get_dates_changed_since` finds them even if the run is interrupted.
    """
    table = lake.table("silver_transactions")
    updates_df = stamped(build_silver_transactions(raw_df, raw_rates, batch_date))
    ingestion_ts = parse_timestamp_ntz("ingestion_ts")
    merge = draft_merge(
        table,
        updates_df,
        "transaction_id",
        ingestion_ts,
        watch="transaction_date",
        source=raw_df,
    )
    _get_merge_log(lake).record(
        silver_version=merge.write.base.number + 1, dates=list(merge.touched)
    )
    merge.publish()
    log.info(
        "%s: merged a delivery that changes %d days", table.name, len(merge.touched)
    )
    return merge.rows_merged


def log_changed_dates(lake: Lake, dates: set[date | None]) -> None:
    """Record additional changed dates in the merge log under the current silver version."""
    _get_merge_log(lake).record(
        silver_version=lake.table("silver_transactions").version().number,
        dates=list(dates),
    )


def get_dates_changed_since(lake: Lake, silver_version: int) -> set[date | None]:
    """Return the transaction dates affected by merges after ``silver_version``.

    Only distinct dates are collected to the driver, so the result stays small.
    """
    merges_df = _get_merge_log(lake).read().filter(f"silver_version > {silver_version}")
    return {
        day for (day,) in merges_df.selectExpr("explode(dates)").distinct().collect()
    }


def compact_transactions(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact a transactions table, clustering by customer and date to co-locate each customer's rows."""
    return compact(table, CLUSTER_BY, target_file_bytes)


def _get_merge_log(lake: Lake) -> Journal:
    return lake.journal("silver_merge_log", "silver_version int, dates array<date>")


def _stage_write(
    table: Table,
    raw_df: DataFrame,
    raw_rates: DataFrame,
    batch_date: date,
    strict: bool,
) -> tuple[StagedWrite, SilverLoadResult]:
    (staged_write, violations), (raw_count, valid_count) = run_concurrently(
        table.spark,
        lambda: draft_checked(
            table,
            table.gathered(
                stamped(build_silver_transactions(raw_df, raw_rates, batch_date))
            ),
            strict,
        ),
        raw_df.selectExpr("count(*)", f"count_if({HAS_REQUIRED_FIELDS})").first,
    )
    result = SilverLoadResult(
        raw_count,
        raw_count - valid_count,
        valid_count - staged_write.row_count,
        staged_write.row_count,
        violations,
    )
    log.info("%s: %s", table.name, result)
    return staged_write, result
