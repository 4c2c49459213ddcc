"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.scratch import create_local_dataframe
from tests.data_folders import get_sample_folder

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "doc_key",
        "utf8",
        "words",
        "lines",
        "kept",
        "stratum",
        "quality",
        "fingerprint",
        "count",
        "copy",
    ),
    *(
        "dropped",
        "n_words",
        "score",
        "features",
        "seed",
        "grams",
        "findings",
        "spans",
        "token_ids",
        "dotted.name",
    ),
)


def prose(seed: int, words: int = 60, per_line: int = 15) -> str:
    """Generate deterministic text from synthetic words, with one sentence per line."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "pé",
        "ad",
        "ox",
        "win",
        "el",
        "bü",
    )
    random_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(random_words[i : i + per_line]).capitalize() + "."
        for i in range(0, words, per_line)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c\n"),
    (None, prose(901)),
    (None, prose(902)),
    (None, None),
    (4, prose(903)),
    (4, prose(903)),
    (5, prose(904)),
    (5, prose(905)),
    (-6, "Ünï ÇODE \x00 \x1c\x85 İstanbul 漢字 😀😀 it's 12,5 end"),
    (7, prose(906, 40_000)),
    (8, "ab" * 6000),
    (9, "same word " * 3000),
    (2**63 - 1, "x\n" * 5000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (``doc_id``, ``text``[, ``lang``]) rows, adding ``n_chars`` and ``CLASHING_COLUMNS``."""
    records = [
        (doc_id, text, *(lang or [None]), None if text is None else len(text))
        for doc_id, text, *lang in rows
    ]
    df = create_local_dataframe(
        spark, records, "doc_id bigint, text string, lang string, n_chars bigint"
    )
    return df.repartition(partitions).select(
        "*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int").selectExpr(
        "*", "'extra' AS text", "1 AS stratum"
    )


def read_sample_rows(table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_folder('sf0.01')}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
