import random
from datetime import date
from itertools import groupby

import pytest
from pyspark.errors import PySparkException

from ledgerlake.operators.history import build_scd2_versions, validate_scd2_history
from ledgerlake.sources.scratch import create_local_dataframe
from tests.comparison import sort_rows, collect_rows

SCHEMA = "key int, rating string, snapshot_date date"


@pytest.fixture
def snapshots():
    """Return daily snapshots with keys that first appear later, skip days, change value and revert."""
    rng = random.Random(2)
    key_days = [
        (key, day) for key in range(40) for day in range(1, 9) if rng.random() < 0.7
    ]
    return [
        (key, rng.choice(["Low", "low", None]), date(2024, 1, day))
        for key, day in key_days
    ]


def compute_expected_versions(snapshots):
    for _, rows in groupby(snapshots, lambda row: row[0]):
        change_rows = [next(run) for _, run in groupby(rows, lambda row: row[1])]
        end_dates = [start_date for _, _, start_date in change_rows[1:]] + [date.max]
        for version, (row, end_date) in enumerate(
            zip(change_rows, end_dates, strict=True), 1
        ):
            yield (*row, end_date, int(end_date == date.max), version)


def test_tracked_column_change_creates_new_version(spark, snapshots):
    history_df = build_scd2_versions(
        create_local_dataframe(spark, snapshots, SCHEMA), "key", ["rating"]
    )
    assert collect_rows(validate_scd2_history(history_df, "key")) == sort_rows(
        compute_expected_versions(snapshots)
    )


def test_incremental_build_matches_full_rebuild(spark, snapshots):
    snapshots_df = create_local_dataframe(spark, snapshots, SCHEMA)
    existing_df = build_scd2_versions(
        snapshots_df.filter("day(snapshot_date) <= 4"), "key", ["rating"]
    )
    incremental_df = build_scd2_versions(
        snapshots_df.filter("day(snapshot_date) >= 3"),
        "key",
        ["rating"],
        existing_df.filter("is_current = 1"),
    )
    assert collect_rows(
        incremental_df.union(existing_df.filter("is_current = 0"))
    ) == sort_rows(compute_expected_versions(snapshots))


@pytest.mark.parametrize("remaining", ["scd_version <> 2", "is_current = 0"])
def test_history_with_missing_version_fails_validation(spark, snapshots, remaining):
    history_df = build_scd2_versions(
        create_local_dataframe(spark, snapshots, SCHEMA), "key", ["rating"]
    )
    with pytest.raises(PySparkException, match="broken version history"):
        validate_scd2_history(history_df.filter(remaining), "key").count()
