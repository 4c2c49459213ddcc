"""Type 2 slowly changing dimensions (SCD2): one row per version, valid from its start date until its end date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_END_DATE = "DATE'9999-12-31'"
SCD_COLUMNS = ("scd_start_date", "scd_end_date", "is_current", "scd_version")


def valid_on_sql(date_sql: str) -> str:
    """Return a SQL predicate for the version in effect on a date. On a change date, the new version applies."""
    return f"scd_start_date <= {date_sql} AND {date_sql} < scd_end_date"


def build_scd2_versions(
    snapshots: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    current_versions: DataFrame | None = None,
) -> DataFrame:
    """Build SCD2 versions from any number of snapshots with a single shuffle.

    ``snapshots`` has one row per key and ``snapshot_date``, so the rows per key are bounded by the
    number of snapshots. A row starts a new version if its key is new or any of ``tracked_columns``
    changed. If the stored ``current_versions`` are given, the result continues from them and includes
    them, either still current or closed. Snapshots dated on or before a stored version's start are
    ignored, which makes reprocessing idempotent.
    """
    columns = [name for name in snapshots.columns if name != "snapshot_date"]
    df = snapshots.selectExpr(
        *columns, "snapshot_date AS scd_start_date", "INT(NULL) AS scd_version"
    )
    window = (
        f"OVER (PARTITION BY {key} ORDER BY scd_version NULLS LAST, scd_start_date)"
    )
    if current_versions is not None:
        df = df.unionByName(current_versions.select(*df.columns))
        is_current_or_new = (
            f"scd_version IS NOT NULL OR first(scd_version) {window} IS NULL"
        )
        is_current_or_new += f" OR scd_start_date > first(scd_start_date) {window}"
        df = df.withColumn("_is_news", F.expr(is_current_or_new)).filter("_is_news")
    tracked_struct = f"struct({', '.join(tracked_columns)})"
    changes = df.withColumn(
        "_opens", F.expr(f"NOT {tracked_struct} <=> lag({tracked_struct}) {window}")
    ).filter("_opens")
    next_start = f"lead(scd_start_date) {window}"
    return changes.selectExpr(
        *columns,
        "scd_start_date",
        f"coalesce({next_start}, {OPEN_END_DATE}) AS scd_end_date",
        f"INT({next_start} IS NULL) AS is_current",
        f"coalesce(first(scd_version) {window} - 1, 0) + row_number() {window} AS scd_version",
    )


def validate_scd2_history(history: DataFrame, key: str) -> DataFrame:
    """Return the history with a lazy assertion that each key's versions are contiguous and only the last is current."""
    window = f"OVER (PARTITION BY {key} ORDER BY scd_version)"
    next_start = f"lead(scd_start_date) {window}"
    is_valid = (
        f"scd_start_date < scd_end_date AND scd_end_date = coalesce({next_start}, {OPEN_END_DATE})"
        f" AND is_current = INT({next_start} IS NULL) AND scd_version = row_number() {window}"
    )
    checked = history.withColumn("_unbroken", F.expr(is_valid))
    return checked.filter(
        f"assert_true(_unbroken, concat('broken version history: ', {key})) IS NULL"
    ).drop("_unbroken")
