"""Read the files that upstream systems write to a landing folder.

A landing folder contains files either directly or in Hive-style partitions::

    transactions/transactions_2024-01-15_0000.csv
    transactions/part=0/file_date=2024-01-15/file_name=ledger.csv/...

Each partition column is optional. ``file_date`` sets the batch date, which is otherwise parsed from
the file name. ``file_name`` and ``part`` allow a very large file to be split into consecutive parts,
of which only part 0 contains the header.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import to_string_fields, to_ddl, quoted
from ledgerlake.sources.filesystem import Folder, escape_glob
from ledgerlake.sources.tables import FileFormat

# The bank's CSV dialect: a header, commas, double quotes and backslash escapes. Whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The same dialect with every field quoted. Preserves line breaks and microsecond precision on a round trip.
QUOTED_CSV = FileFormat(
    "csv",
    CSV_OPTIONS
    | {
        "quoteAll": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
)

# Inclusive start and end batch dates of the files to read.
DateRange = tuple[date, date]
ALL_DATES = (date.min, date.max)

_QUOTED_TEXT_PATTERN = r'(?:\\"|[^"])*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN})?[^,]*'


def build_date_range_predicate(column: str, date_range: DateRange) -> str:
    """Build a SQL predicate for an inclusive date range."""
    return f"{column} BETWEEN DATE'{date_range[0]}' AND DATE'{date_range[1]}'"


def read_csv_records(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    batch_date: date,
    file_dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Parse each line of the CSV files within ``file_dates`` into string columns.

    Headers and empty or space-only lines are skipped. Any line with the wrong field count has its raw
    text in ``corrupt_record``. An unclosed quote extends to the end of the line. ``source_file`` and
    ``file_date`` record lineage; undated files default to ``batch_date``. Line endings are LF, and
    CRLF is also accepted if the header uses it.

    Spark's CSV reader isn't used because it raises on very wide lines and skips tab-only lines.
    """
    raw_df = _add_file_metadata(
        spark.read.text(escape_glob(folder), lineSep="\n"), batch_date
    )
    lines_df = raw_df.filter(build_date_range_predicate("file_date", file_dates))
    df = _drop_headers(lines_df)
    header = (
        lines_df.filter(_build_first_block_predicate(lines_df)).select("value").first()
    )
    if header and header.value.endswith("\r"):
        df = df.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    split = f"""IF(contains(line, '"'), regexp_extract_all(',' || line, r',({_FIELD_PATTERN})'), split(line, ','))"""
    # Wrap the split in a generator (explode) so it isn't re-evaluated in every filter that references a field.
    parsed_df = df.filter("trim(line) <> ''").withColumn(
        "fields", F.expr(f"explode(array({split}))")
    )
    field_exprs = (
        f"{_unquote_field(f'get(fields, {i})')} AS {quoted(name)}"
        for i, name in enumerate(columns)
    )
    corrupt_record_expr = (
        f"IF(size(fields) = {len(columns)}, NULL, line) AS corrupt_record"
    )
    return parsed_df.selectExpr(
        *field_exprs, corrupt_record_expr, "source_file", "file_date"
    )


def read_csv_header(spark: SparkSession, folder: str) -> list[str]:
    """Return the column names of a folder's CSV files, which must all have the same header."""
    header_folder = (
        f"{folder}/part=0" if Folder(spark, folder).count("part=0") else folder
    )
    return (
        spark.read.options(**CSV_OPTIONS, recursiveFileLookup=True)
        .csv(escape_glob(header_folder))
        .columns
    )


def read_csv_export(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    batch_date: date,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV export as unvalidated string columns, adding ``source_file`` and ``file_date``.

    ``multi_line`` allows line breaks in quoted fields but makes the files non-splittable.
    """
    reader = spark.read.schema(to_ddl(to_string_fields(columns))).options(
        **CSV_OPTIONS, multiLine=multi_line
    )
    df = _add_file_metadata(reader.csv(escape_glob(folder)), batch_date)
    return df.selectExpr(*map(quoted, columns), "source_file", "file_date")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read landing files as text, returning each ``line`` with its ``source_file``."""
    lines_df = spark.read.text(escape_glob(folder), lineSep="\n")
    return lines_df.select(
        F.col("value").alias("line"), _get_source_file(lines_df).alias("source_file")
    )


def stream_lines(
    spark: SparkSession, folder: str, max_bytes_per_trigger: int = 256 * 1024**3
) -> DataFrame:
    """Stream lines as files arrive, like :func:`read_lines`. A backlog is processed in size-limited micro-batches."""
    lines_df = spark.readStream.option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    ).text(folder, lineSep="\n")
    return lines_df.select(
        F.col("value").alias("line"), _get_source_file(lines_df).alias("source_file")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path``, ``size_bytes`` and ``source_file`` of each non-empty file or part without opening it."""
    files_df = spark.read.format("binaryFile").load(escape_glob(folder))
    return files_df.select(
        "path",
        F.col("length").alias("size_bytes"),
        _get_source_file(files_df).alias("source_file"),
    )


def _build_first_block_predicate(lines_df: DataFrame) -> str:
    """Build a SQL predicate that matches lines in the first block of each file."""
    return "_metadata.file_block_start = 0" + (
        " AND part = 0" if "part" in lines_df.columns else ""
    )


def _drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop each file's first line. Text sources have no row numbers, so this relies on tasks reading lines in order."""

    def drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_hash = 0
        for batch in batches:
            path_hashes = batch["opened_file"].to_numpy()
            is_header = (path_hashes != 0) & (
                path_hashes != np.append(previous_hash, path_hashes[:-1])
            )
            previous_hash = path_hashes[-1]
            yield batch.drop_columns("opened_file").filter(~is_header)

    hash_expr = f"IF({_build_first_block_predicate(lines_df)}, xxhash64(_metadata.file_path) | 1, 0) AS opened_file"
    tagged_df = lines_df.selectExpr(
        "value AS line", "source_file", "file_date", hash_expr
    )
    return tagged_df.mapInArrow(drop_first_lines, tagged_df.drop("opened_file").schema)


def _unquote_field(field: str) -> str:
    """Build a SQL expression that unquotes and unescapes a field, returning null if the result is empty."""
    unquoted_expr = rf"""replace(regexp_replace({field}, r'^"({_QUOTED_TEXT_PATTERN})"?\z', '$1'), r'\"', '"')"""
    return f"""IF({field} IN ('', '"', '""'), NULL, IF(startswith({field}, '"'), {unquoted_expr}, {field}))"""


def _get_source_file(df: DataFrame) -> Column:
    if "file_name" in df.columns:
        return F.expr("STRING(file_name)")
    return F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")


def _add_file_metadata(df: DataFrame, batch_date: date) -> DataFrame:
    date_expr = (
        "file_date"
        if "file_date" in df.columns
        else r"regexp_substr(source_file, r'\d{4}-\d\d-\d\d')"
    )
    with_source_df = df.withColumn("source_file", _get_source_file(df))
    return with_source_df.withColumn(
        "file_date",
        F.expr(f"coalesce(try_cast({date_expr} AS DATE), DATE'{batch_date}')"),
    )
