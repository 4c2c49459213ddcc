"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the input schema, including
extra columns, and all return an empty result for an empty input. Stage outputs are materialized to
shared storage, so losing an executor only recomputes part of a single stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.decontamination import decontaminate
from ledgerlake.llm.documents import read_table
from ledgerlake.llm.line_dedup import drop_common_lines
from ledgerlake.llm.quality_rules import filter_by_quality
from ledgerlake.llm.queries import encoded_with_digests
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.session import build_session
from ledgerlake.sources.scratch import materialize, temporary_folder
from ledgerlake.sources.tables import Table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter each row independently by the base rules and certified cutoffs. Null and empty texts are dropped."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines from all but one document. All rows are kept, even if emptied; null text stays null."""
    return drop_common_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null and empty texts share one group."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop benchmark-contaminated documents and their duplicates. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and add digests of its token ids and decoded text. Null or empty text yields no tokens."""
    return encoded_with_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a folder with ``documents``, ``labels`` and ``benchmark``; return the materialized result."""
    *cleaning_stages, (_, encoding_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark) as temp_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(encoding_stage(spark, docs, sf_dir))


def run_and_save_stages(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, int]:
    """Like :func:`run`, but save each stage as a :class:`Table` at ``output/<name>`` and return row counts by stage.

    Each stage is committed atomically and committed stages are skipped, so an interrupted job
    resumes where it stopped. Use a different ``output`` for different input.
    """
    docs = read_table(spark, sf_dir, "documents")
    row_counts = {}
    for name, stage in STAGES:
        table = Table(spark, f"{output}/{name}")
        if not table.exists():
            table.append(stage(spark, docs, sf_dir))
        docs = table.read()
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens. Run it again to resume."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets one table per stage"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, row_count in run_and_save_stages(
        spark, options.data, options.output
    ).items():
        print(f"{name}: {row_count} documents")


if __name__ == "__main__":
    main()
