import json

import pytest

from ledgerlake.cli import main, get_builtin_queries
from ledgerlake.plans.ingest.files import CsvCopy
from ledgerlake.plans.ingest.sources import CSV_SOURCE_TYPE
from ledgerlake.schemas import CONFIG_COLUMNS
from ledgerlake.streaming.monitors import MONITORS
from tests.builders import (
    event,
    write_landing_csv,
    write_landing_exports,
    write_landing_lines,
    transaction,
)
from tests.comparison import collect_rows, collect_values


def test_two_day_pipeline_from_landing_files_to_sql(spark, lake, tmp_path):
    def run(command: str, batch_date: str) -> None:
        main(
            [
                command,
                "--lake",
                lake.root,
                "--landing",
                str(tmp_path),
                "--batch-date",
                batch_date,
            ]
        )

    write_landing_exports(tmp_path)
    write_landing_csv(
        tmp_path / "transactions" / "ledger_2024-01-15.csv", transaction("T1")
    )
    run("batch", "2024-01-15")
    write_landing_csv(
        tmp_path / "transactions" / "ledger_2024-01-16.csv",
        transaction("T2", amount_usd="0.50"),
    )
    run("merge", "2024-01-16")
    write_landing_lines(
        tmp_path / "events" / "1.json",
        json.dumps(event("E1", risk_flag=1)),
        json.dumps(event("E2")),
    )
    run("stream", "2024-01-16")
    run("stream", "2024-01-16")
    main(["refresh", "--lake", lake.root, "--batch-date", "2024-01-16"])
    main(["compact", "--lake", lake.root])

    statement = """
        SELECT (SELECT sum(total_volume_usd) FROM ledgerlake.gold_daily_kpi) AS ledger_usd,
               (SELECT sum(amount_usd) FROM ledgerlake.silver_transactions_unified) AS all_usd,
               (SELECT count(*) FROM ledgerlake.gold_realtime_alerts) AS alerts
    """
    assert collect_rows(spark.sql(statement)) == [(100.5, 110.5, 1)]
    main(["sql", "--lake", lake.root, "--output", str(tmp_path / "answer"), statement])
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (100.5, 110.5, 1)
    ]


def test_reports_and_monitors_run_on_a_lake(spark, lake, tmp_path):
    write_landing_exports(tmp_path)
    write_landing_csv(
        tmp_path / "transactions" / "ledger_2024-01-15.csv",
        transaction("T1", currency="EUR"),
    )
    flagged_event = event("E1", risk_flag=1, currency="EUR", amount_usd=None)
    write_landing_lines(
        tmp_path / "events" / "1.json",
        json.dumps(flagged_event),
        json.dumps(flagged_event),
    )
    path_args = ["--lake", lake.root, "--landing", str(tmp_path)]
    for command in ("batch", "stream"):
        main([command, *path_args, "--batch-date", "2024-01-15"])

    main(["monitor", *MONITORS, *path_args])
    main(["recover", "--lake", lake.root])

    assert (
        collect_values(lake.table("gold_enriched_alerts").read(), "masked_email")
        == ["r***@e***.com"] * 2
    )
    assert (
        collect_values(
            lake.stream_table("silver_converted_events").read(), "amount_usd"
        )
        == [6.25] * 2
    )
    assert collect_values(
        lake.stream_table("silver_unique_events").read(), "event_id"
    ) == ["E1"]
    reports = {
        ("top_customers_by_segment", "volume_usd"): [100.0],
        ("fx_asof_enrichment", "amount_usd_asof"): [125.0],
        ("scd2_change_classes", "new_count"): [1],
        ("risk_flag_rules", "rule_international"): [1],
        ("unified_customer_totals", "stream_count"): [2],
    }
    for (name, column), expected in reports.items():
        assert (
            collect_values(get_builtin_queries()[name](spark, lake.root), column)
            == expected
        )


def test_ingest_continues_after_source_failure_and_exits_with_error(lake, tmp_path):
    # The line with a missing field is synthetic test data.
    write_landing_lines(
        tmp_path / "branches" / "branches.csv", "id,city", "1,Springfield", "2"
    )
    sources = [
        f"{name},{CSV_SOURCE_TYPE},bronze,bank,full,,1"
        for name in ("missing", "branches")
    ]
    write_landing_lines(tmp_path / "sources.csv", ",".join(CONFIG_COLUMNS), *sources)

    with pytest.raises(SystemExit, match="1 sources failed"):
        main(
            [
                "ingest",
                "--lake",
                lake.root,
                "--landing",
                str(tmp_path),
                "--config",
                str(tmp_path / "sources.csv"),
            ]
        )

    csv_copy = CsvCopy(lake, "bronze/bank/branches")
    assert collect_rows(csv_copy.records.read(), "id", "city", "source_file") == [
        ("1", "Springfield", "branches.csv")
    ]
    assert collect_values(csv_copy.errors.read(), "corrupt_record") == ["2"]
