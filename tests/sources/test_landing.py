"""The malformed lines in these tests are synthetic."""

from datetime import date

from ledgerlake.sources.file_copy import copy_files
from ledgerlake.sources.landing import read_csv_header, read_csv_records
from ledgerlake.sources.replay import restore_files
from tests.builders import DAY, write_landing_lines, make_raw_input
from tests.comparison import sort_rows, collect_rows, collect_values


def test_lines_with_wrong_field_count_are_marked_corrupt(spark, tmp_path):
    corrupt = [
        "1,short",
        "1,2,3,long",
        '1,"unclosed,3',
        "  padded\t ",
        "# remark",
        "é" * 70_000,
    ]
    write_landing_lines(
        tmp_path / "f.csv",
        "a,b,c",
        '1,"x, \\"y\\"", z ',
        '"",,3',
        "",
        "   ",
        "a,b,c",
        *corrupt,
    )
    records = read_csv_records(spark, str(tmp_path), ["a", "b", "c"], DAY)

    valid_rows = [("1", 'x, "y"', " z "), (None, None, "3"), ("a", "b", "c")]
    assert collect_rows(
        records.filter("corrupt_record IS NULL"), "a", "b", "c"
    ) == sort_rows(valid_rows)
    assert sorted(
        collect_values(records.filter("corrupt_record IS NOT NULL"), "corrupt_record")
    ) == sorted(corrupt)


def test_reads_very_wide_lines_and_splits_only_on_line_feeds(spark, tmp_path):
    corrupt = [",".join("x" * 30_000), ",".join(['"x"'] * 30_000), "\t", "\r"]
    write_landing_lines(tmp_path / "f.csv", "a,b,c", '1,"x\ry",3', *corrupt)
    records = read_csv_records(spark, str(tmp_path), ["a", "b", "c"], DAY)
    assert collect_rows(records.filter("corrupt_record IS NULL"), "a", "b", "c") == [
        ("1", "x\ry", "3")
    ]
    assert sorted(
        collect_values(records.filter("corrupt_record IS NOT NULL"), "corrupt_record")
    ) == sorted(corrupt)


def test_reads_crlf_files_split_across_tasks(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    for name in ("f.csv", "g.csv"):
        write_landing_lines(
            tmp_path / name, "n\r", *(f"{number}\r" for number in range(300))
        )
    numbers = collect_values(read_csv_records(spark, str(tmp_path), ["n"], DAY), "n")
    assert sorted(numbers) == sorted(str(number) for number in [*range(300)] * 2)


def test_file_date_is_parsed_from_name_or_defaults_to_batch_date(spark, tmp_path):
    write_landing_lines(tmp_path / "ledger 100%+é_2023-12-31.csv", "a", "1")
    write_landing_lines(tmp_path / "undated.csv", "a", "2")
    file_dates = collect_rows(
        read_csv_records(spark, str(tmp_path), ["a"], DAY), "source_file", "file_date"
    )
    assert file_dates == [
        ("ledger 100%+é_2023-12-31.csv", date(2023, 12, 31)),
        ("undated.csv", DAY),
    ]


def test_reading_file_restored_in_parts_skips_only_the_header(spark, tmp_path):
    texts = ["n", *"1234567"]
    lines = [
        {"file_name": "f.csv", "file_date": DAY, "line_no": i, "line": text}
        for i, text in enumerate(texts, 1)
    ]
    folder = str(tmp_path / "landing")
    restore_files(
        make_raw_input(spark, "txn_csv_lines", *reversed(lines)),
        folder,
        lines_per_part=3,
    )
    assert read_csv_header(spark, folder) == ["n"]
    assert collect_rows(read_csv_records(spark, folder, ["n"], date.min)) == [
        (n, None, "f.csv", DAY) for n in texts[1:]
    ]


def test_files_are_copied_byte_for_byte(spark, tmp_path):
    files = {"a b%20.csv": b"x\r\ny", "é.json.gz": bytes(range(256))}
    (tmp_path / "source").mkdir()
    for name, content in files.items():
        (tmp_path / "source" / name).write_bytes(content)
    assert copy_files(spark, str(tmp_path / "source"), str(tmp_path / "target")) == 2
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "target").iterdir()
    } == files
