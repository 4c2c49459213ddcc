"""Append-only control tables, such as the audit log and the high-water marks."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.filesystem import Folder, escape_glob
from ledgerlake.sources.scratch import create_local_dataframe

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class Journal:
    """A folder of JSON records, with one file per record to support concurrent appends."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, path)

    def record(self, **values: object) -> None:
        """Append one record."""
        file_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:12]}.json"
        self._folder.create_text(
            file_name, json.dumps(values, default=_to_iso_string) + "\n"
        )

    def extend(self, df: DataFrame) -> None:
        """Bulk-append records previously stored elsewhere."""
        df.write.mode("append").options(**_TIMESTAMP_FORMAT_OPTIONS).json(
            self._folder.path
        )

    def read(self) -> DataFrame:
        if not self._folder.count("*.json"):
            return create_local_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).options(
            mode="FAILFAST", **_TIMESTAMP_FORMAT_OPTIONS
        )
        return reader.json(escape_glob(self._folder.path))


def _to_iso_string(value: date) -> str:
    return (
        value.isoformat(timespec="microseconds")
        if isinstance(value, datetime)
        else value.isoformat()
    )
