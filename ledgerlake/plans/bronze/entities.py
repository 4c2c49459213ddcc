"""Load the customer, product and exchange-rate exports into bronze."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.lake import Lake
from ledgerlake.operators.dedup import deduplicate_by_key
from ledgerlake.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, RATE_COLUMNS
from ledgerlake.session import map_concurrently
from ledgerlake.sources.filesystem import Folder
from ledgerlake.sources.landing import (
    ALL_DATES,
    DateRange,
    build_date_range_predicate,
    read_csv_export,
)
from ledgerlake.sources.scratch import create_local_dataframe

log = logging.getLogger(__name__)

ENTITY_COLUMNS = {
    "customers": CUSTOMER_COLUMNS,
    "products": PRODUCT_COLUMNS,
    "fx_rates": RATE_COLUMNS,
}


def write_entity(
    lake: Lake,
    entity: str,
    df: DataFrame,
    batch_date: date,
    overwrite_partitions: bool = False,
) -> int:
    """Append exports to ``bronze_<entity>``, partitioned by their ``file_date``.

    Reloading a file, identified by its date and ``source_file``, replaces its existing rows. With
    ``overwrite_partitions``, every date partition present in ``df`` is overwritten in full.
    """
    table = lake.table(f"bronze_{entity}")
    file_key = F.struct("bronze_batch_date", "source_file")
    audit_columns = {
        "source_file": (
            F.col("source_file")
            if "source_file" in df.columns
            else F.lit(None).cast("string")
        ),
        "bronze_batch_date": (
            F.col("file_date") if "file_date" in df.columns else F.lit(batch_date)
        ),
        "bronze_ingestion_ts": F.current_timestamp(),
    }
    merged = incoming = table.draft(df.withColumns(audit_columns).drop("file_date"))
    if not overwrite_partitions and incoming.partitions & table.partitions():
        incoming_files = (
            table.read_back(incoming).select(file_key.alias("reloaded")).distinct()
        )
        retained = table.read(incoming.partitions).join(
            incoming_files, file_key == F.col("reloaded"), "left_anti"
        )
        merged = table.draft(retained).plus(incoming)
    table.publish(merged, incoming.partitions)
    log.info("bronze_%s: %d rows loaded", entity, incoming.row_count)
    return incoming.row_count


def load_entity(
    lake: Lake,
    landing: str,
    entity: str,
    batch_date: date,
    file_dates: DateRange = ALL_DATES,
    multi_line: bool = True,
) -> int:
    """Load any CSV files in ``<landing>/<entity>`` and return the number of rows loaded.

    Disabling ``multi_line`` lets Spark split large files across tasks, but values must not contain line breaks.
    """
    if not Folder(lake.spark, landing).count(entity):
        log.warning("no %s export in %s", entity, landing)
        return 0
    df = read_csv_export(
        lake.spark,
        f"{landing}/{entity}",
        ENTITY_COLUMNS[entity],
        batch_date,
        multi_line,
    )
    return write_entity(
        lake,
        entity,
        df.filter(build_date_range_predicate("file_date", file_dates)),
        batch_date,
    )


def load_entities(
    lake: Lake,
    landing: str,
    batch_date: date,
    file_dates: DateRange = ALL_DATES,
    multi_line: bool = True,
) -> dict[str, int]:
    """Run :func:`load_entity` for all entities and return the number of rows loaded per entity."""
    load = partial(
        load_entity,
        lake,
        landing,
        batch_date=batch_date,
        file_dates=file_dates,
        multi_line=multi_line,
    )
    return dict(
        zip(
            ENTITY_COLUMNS,
            map_concurrently(lake.spark, load, ENTITY_COLUMNS),
            strict=True,
        )
    )


def get_latest_products(exports: DataFrame) -> DataFrame:
    """Return one row per product, from the latest bronze export that contains it."""
    return deduplicate_by_key(
        exports, ["product_id"], ["bronze_batch_date", *PRODUCT_COLUMNS[1:]]
    )


def read_current_products(lake: Lake) -> DataFrame:
    return get_latest_products(lake.table("bronze_products").read())


def read_raw_rates(lake: Lake) -> DataFrame:
    """Read raw exchange rates from the exports and the rate feed. Raises if neither table exists."""
    exports = lake.table("bronze_fx_rates")
    feed = lake.table("bronze_fx_feed")
    if not feed.exists():
        return exports.read()
    quotes = feed.read().selectExpr(
        "STRING(rate_date) AS rate_date",
        "quote_currency",
        "STRING(exchange_rate) AS exchange_rate",
        "left(STRING(fetched_at), 19) AS ingestion_ts",
    )
    return (
        quotes.unionByName(exports.read(), allowMissingColumns=True)
        if exports.exists()
        else quotes
    )


def read_customer_exports(lake: Lake) -> DataFrame:
    """Read all customer exports, with the export date as ``snapshot_date``."""
    return (
        lake.table("bronze_customers")
        .read()
        .selectExpr(*CUSTOMER_COLUMNS, "bronze_batch_date AS snapshot_date")
    )


def profile_entities(lake: Lake) -> DataFrame:
    """Compute row, null, distinct and character counts per column, for reconciliation with the source."""

    def unpivot_entity(entity: str) -> DataFrame:
        bronze = lake.table(f"bronze_{entity}").read()
        unpivoted = bronze.unpivot(
            [], list(ENTITY_COLUMNS[entity]), "column_name", "value"
        )
        return unpivoted.selectExpr(
            f"'{entity}' AS entity", "column_name", "value", "1L AS copies"
        )

    # Add a zero-count placeholder for each column so that empty tables still appear in the profile.
    placeholder_rows = [
        (entity, name, None, 0)
        for entity, columns in ENTITY_COLUMNS.items()
        for name in columns
    ]
    placeholders = create_local_dataframe(
        lake.spark,
        placeholder_rows,
        "entity string, column_name string, value string, copies bigint",
    )
    all_values = reduce(
        DataFrame.unionByName, map(unpivot_entity, ENTITY_COLUMNS), placeholders
    )
    value_counts = all_values.groupBy("entity", "column_name", "value").agg(
        F.expr("sum(copies) AS copies")
    )
    return value_counts.groupBy("entity", "column_name").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(IF(value IS NULL, copies, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("coalesce(sum(length(value) * copies), 0) AS total_chars"),
    )
