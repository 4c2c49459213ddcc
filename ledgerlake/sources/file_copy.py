"""Copy files byte for byte on the executors."""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.filesystem import Folder
from ledgerlake.sources.landing import list_files


def copy_files(spark: SparkSession, source: str, target: str) -> int:
    """Copy a folder's files to a new folder, preserving relative paths, and return the file count.

    Spark packs the files into tasks by size. Each is streamed to a hidden temporary file and then
    renamed, so a retried or speculative task can't leave a partially written target file.
    """
    source_root = Folder(spark, source).uri()
    target_root = Folder(spark, target).uri()

    def resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
        scheme, _, location = uri.partition(":")
        return pyarrow.fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
        )

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (source_fs, source_path), (target_fs, target_path) = resolve_uri(
                source_root
            ), resolve_uri(target_root)
            for relative_path in batch.column("name").to_pylist():
                folder = f"{target_path}/{relative_path}".rpartition("/")[0]
                temp_path = f"{folder}/.{uuid4().hex}.draft"
                target_fs.create_dir(folder)
                with (
                    source_fs.open_input_stream(
                        f"{source_path}/{relative_path}", compression=None
                    ) as reader,
                    target_fs.open_output_stream(temp_path, compression=None) as writer,
                ):
                    shutil.copyfileobj(reader, writer, 8 * 1024 * 1024)
                target_fs.move(temp_path, f"{target_path}/{relative_path}")
            yield batch

    paths_df = list_files(spark, source).select(
        F.substr("path", F.lit(len(source_root) + 2)).alias("name")
    )
    return paths_df.mapInArrow(copy_partition, paths_df.schema).count()
