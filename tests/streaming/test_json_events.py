"""The malformed lines in these tests are synthetic."""

from pathlib import Path

from ledgerlake.schemas import EVENT_FIELDS, EXTENDED_EVENT_FIELDS
from ledgerlake.sources.landing import stream_lines
from ledgerlake.sources.scratch import create_local_dataframe
from ledgerlake.streaming.json_events import (
    parse_valid_events,
    get_rejected_lines,
    start_event_ingest,
)
from tests.builders import write_landing_lines
from tests.comparison import sort_rows, collect_rows

ID_FIELDS_JSON = '"event_id": "E", "customer_id": "C"'


def lines(spark, texts):
    return create_local_dataframe(
        spark, [(text, "f.json") for text in texts], "line string, source_file string"
    )


def test_rejected_lines_report_first_validation_failure(spark):
    valid = f"{{{ID_FIELDS_JSON}}}"
    malformed = [
        valid[:-1],
        f"{valid} x",
        valid * 2,
        f"{valid},{valid}",
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    malformed += [
        f"{valid},{{}}] trailing",
        f'{valid},{{"_end": "guess"}}]',
        f'{{{ID_FIELDS_JSON}, "channel": 01}}',
    ]
    reasons = dict.fromkeys(
        [*malformed, f'{{{ID_FIELDS_JSON}, "amount": NaN}}', "42", "null"],
        "malformed_json",
    )
    reasons |= {
        "{}": "missing_event_id",
        f'{{"inner": {{{ID_FIELDS_JSON}}}, "Event_Id": "E"}}': "missing_event_id",
        '{"event_id": "", "customer_id": null}': "missing_customer_id",
    }
    raw_lines = lines(spark, [*reasons, "", "  "])
    assert collect_rows(
        get_rejected_lines(raw_lines), "raw_line", "reason"
    ) == sort_rows(reasons.items())
    assert parse_valid_events(raw_lines).count() == 0


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        '"amount": 1e2, "risk_flag": 1, "channel": "caf\\u00e9 "': (100.0, 1, "café "),
        '"amount": "12.5", "risk_flag": "1", "channel": 7': (None, None, "7"),
        '"amount": {"value": 1}, "risk_flag": 1.0, "channel": true': (
            None,
            None,
            "true",
        ),
        '"amount": true, "risk_flag": 2147483648, "extra": [{"channel": "x"}]': (
            None,
            None,
            None,
        ),
        '"amount": -3, "risk_flag": -2147483648, "channel": null': (
            -3.0,
            -(2**31),
            None,
        ),
        '"amount": "NaN", "risk_flag": [1], "channel": ""': (None, None, ""),
        '"amount": "", "risk_flag": "", "channel": "last"': (None, None, "last"),
    }
    events = parse_valid_events(
        lines(spark, [f"{{{fields}, {ID_FIELDS_JSON}}}" for fields in expected])
    )
    assert collect_rows(events, "amount", "risk_flag", "channel") == sort_rows(
        expected.values()
    )


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    numbers = ["1e3", "12345678901234567890.10", "-0", "1.50E-2"]
    texts = [
        f'{{"{key}" : {number} , {ID_FIELDS_JSON}}}'
        for number in numbers
        for key in ("channel", "cha\\u006Enel")
    ]
    escaped_quotes_line = f'{{{ID_FIELDS_JSON}, "channel": "\\"channel\\": 1,"}}'
    events = parse_valid_events(lines(spark, [*texts, escaped_quotes_line]))
    assert collect_rows(events, "channel") == sort_rows(
        [text] for text in [*numbers, *numbers, '"channel": 1,']
    )


def test_schema_evolution_adds_columns_without_rewriting_existing_files(
    spark, lake, tmp_path
):
    table = lake.stream_table("bronze_events")
    write_landing_lines(tmp_path / "1.json", f'{{{ID_FIELDS_JSON}, "risk_flag": 1}}')
    start_event_ingest(lake, stream_lines(spark, str(tmp_path))).awaitTermination()
    original_files = {
        file: file.read_bytes() for file in Path(table.path).glob("rows/*.parquet")
    }

    write_landing_lines(tmp_path / "2.json", f'{{{ID_FIELDS_JSON}, "risk_score": 0.7}}')
    start_event_ingest(
        lake, stream_lines(spark, str(tmp_path)), EVENT_FIELDS | EXTENDED_EVENT_FIELDS
    ).awaitTermination()

    lake.register_all()
    for df in (table.read(), lake.view("bronze_events")):
        assert collect_rows(df, "source_file", "risk_flag", "risk_score") == [
            ("1.json", 1, None),
            ("2.json", None, 0.7),
        ]
    assert original_files and all(
        file.read_bytes() == content for file, content in original_files.items()
    )


def test_running_stream_picks_up_files_as_they_arrive(spark, lake, tmp_path):
    (tmp_path / "landing").mkdir()
    query = start_event_ingest(
        lake, stream_lines(spark, str(tmp_path / "landing")), every="100 milliseconds"
    )
    try:
        for count in (1, 2):
            write_landing_lines(
                tmp_path / "upload", f"{{{ID_FIELDS_JSON}}}", "not json"
            )
            (tmp_path / "upload").rename(tmp_path / "landing" / f"{count}.json")
            # Wait twice: the first call can return after a listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert lake.stream_table("bronze_events").read().count() == count
    finally:
        query.stop()
