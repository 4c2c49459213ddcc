"""Helpers for locating the sample data and building corrupted and empty copies of it."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from ledgerlake.schemas import INPUT_SCHEMAS

# Source guarantees: columns that are never null, and inputs with no duplicate rows or keys.
NON_NULLABLE_COLUMNS = {
    "txn_csv_lines": {"file_name", "line_no", "file_date", "line"},
    "event_lines": {"file_name", "line_no", "line"},
    "customers_raw": {"snapshot_date"},
    "crm_customers": {"customer_id"},
    "products_raw": {"product_id"},
    "fx_responses": {"request_date", "fetched_at", "http_status"},
    "ingest_watermarks": {"source_table"},
}
INPUTS_WITHOUT_DUPLICATES = {
    "txn_csv_lines",
    "event_lines",
    "crm_customers",
    "products_raw",
}


def get_sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def copy_sample_data(
    target_dir: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    for name in INPUT_SCHEMAS:
        rows = pq.read_table(f"{get_sample_folder('sf0.001')}/{name}.parquet")
        pq.write_table(transform(name, rows), target_dir / f"{name}.parquet")
    return str(target_dir)


def damage(name: str, rows: pa.Table) -> pa.Table:
    """Shuffle the rows and inject nulls, duplicate keys and duplicate rows where the source allows them."""
    rng = np.random.default_rng(7)
    row_count = rows.num_rows
    columns = dict(zip(rows.column_names, rows.columns, strict=True))
    for column in sorted(set(columns) - NON_NULLABLE_COLUMNS.get(name, set())):
        columns[column] = pc.if_else(
            rng.random(row_count) < 0.04, None, columns[column]
        )
    indices = rng.permutation(row_count)
    if name not in INPUTS_WITHOUT_DUPLICATES:
        key = rows.column_names[0]
        columns[key] = columns[key].take(
            np.where(rng.random(row_count) < 0.1, indices, np.arange(row_count))
        )
        indices = np.concatenate([indices, indices[: row_count // 10 + 1]])
    return pa.table(columns).take(indices)
