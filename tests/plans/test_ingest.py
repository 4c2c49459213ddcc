from datetime import datetime

import pytest
from ledgerlake.plans.ingest.sources import (
    CSV_SOURCE_TYPE,
    DATABASE_SOURCE_TYPE,
    ingest_sources,
)
from tests.builders import make_raw_input
from tests.comparison import collect_rows

MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 1, day, 1) for day in (15, 16, 17))


@pytest.fixture
def crm(spark):
    update_times = {
        "on the bound": MONDAY,
        "just after": MONDAY.replace(microsecond=1),
        "later": WEDNESDAY,
        "never": None,
    }
    return make_raw_input(
        spark,
        "crm_customers",
        *(
            {"customer_id": customer_id, "updated_at": ts}
            for customer_id, ts in update_times.items()
        )
    )


def test_reports_status_per_config_row_and_isolates_failures(spark, lake, crm):
    base_config = {
        "source_table_or_file": "crm",
        "source_type": DATABASE_SOURCE_TYPE,
        "target_container": "bronze",
        "load_type": "incremental",
        "watermark_column": "updated_at",
        "is_active": "1",
    }
    cases = {
        "changes": ({}, "SUCCEEDED", 2),
        "full": ({"load_type": "full"}, "SUCCEEDED", 4),
        "files": ({"source_type": CSV_SOURCE_TYPE}, "SUCCEEDED", 4),
        "inactive": ({"is_active": None, "source_type": "SFTP"}, "SKIPPED", None),
        "unknown type": ({"source_type": "SFTP"}, "UNSUPPORTED", None),
        "unknown source": ({"source_table_or_file": "gone"}, "FAILED", None),
        "unknown column": ({"watermark_column": "gone"}, "FAILED", None),
        "no column": ({"watermark_column": None}, "FAILED", None),
        "../outside": ({}, "FAILED", None),
    }
    config_rows = [
        base_config | overrides | {"target_folder": folder}
        for folder, (overrides, _, _) in cases.items()
    ]
    readers = dict.fromkeys(
        [DATABASE_SOURCE_TYPE, CSV_SOURCE_TYPE], lambda name: {"crm": crm}[name]
    )

    results_df = ingest_sources(
        lake,
        make_raw_input(spark, "ingest_config", *config_rows, config_rows[0]),
        readers,
        TUESDAY,
    )

    expected = [
        (folder, status, rows_copied)
        for folder, (_, status, rows_copied) in cases.items()
    ]
    assert sorted(
        collect_rows(results_df, "target_folder", "status", "rows_copied")
    ) == sorted([*expected, expected[0]])
