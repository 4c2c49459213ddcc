"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and notices.

The corpus is added to :class:`SortedRuns` in batches, in descending id order. When a batch's
anti-join finds a new line, its owner is the largest id containing it in that batch, and therefore in
the corpus. Copies in other documents are duplicates. A line may reach the frequency threshold only in
the last batch, so duplicates are counted and removed at the end. Until then only hashes are shuffled.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.documents import DOC_KEY, pack_rows_with_key
from ledgerlake.llm.sorted_runs import SortedRuns
from ledgerlake.llm.text_tasks import map_texts
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.sources.scratch import materialize, temporary_folder

MIN_CHARS = 20
MIN_DOCUMENTS = 3

# Controls how much data is shuffled at once. Does not affect the result.
NUM_BATCHES = 4


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = NUM_BATCHES,
    runs_folder: str | None = None,
) -> DataFrame:
    """Return each input row as a ``row`` struct, with ``n_lines``, the ``dropped`` line indices and ``kept_text``.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace and lowercasing
    A-Z. A line of at least ``min_chars`` code points that appears in at least ``min_documents``
    documents is kept only in the one with the largest id, which retains all its occurrences. Null or
    empty text counts as one empty line. Rows that share an id count as one document, and a null id
    sorts lowest. Ids must be integers. Extra columns are preserved in ``row``, and empty input
    returns no rows.

    Runs in ``runs_folder`` persist between calls, for incremental deduplication across crawls. A line
    then keeps its owner from the earlier crawl, and that owner is the only document from that crawl
    counted towards ``min_documents``.
    """
    spark = docs.sparkSession
    with temporary_folder(spark) as temp_dir, SortedRuns(
        spark, runs_folder or f"{temp_dir}/runs"
    ) as runs:
        lines = materialize(line_hashes(docs, min_chars), temp_dir)
        for batch in _split_by_descending_id(lines, batches):
            runs.add(batch.groupBy("line_hash").agg(F.max("holder").alias("owner")))
        owners = runs.read().toDF("owned_hash", "owner")
        duplicates = lines.join(
            owners, F.expr("line_hash = owned_hash AND holder <=> owner"), "left_anti"
        )
        lines_to_drop = materialize(
            _find_lines_to_drop(materialize(duplicates, temp_dir), min_documents)
        )
    joined = pack_rows_with_key(docs).join(lines_to_drop, "doc_key", "left")
    split_docs = joined.selectExpr(
        "row", "dropped", r"split(coalesce(row.text, ''), '\n') AS lines"
    )
    kept_text_sql = r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at]), '\n')"
    return split_docs.selectExpr(
        "row",
        "BIGINT(size(lines)) AS n_lines",
        "coalesce(dropped, array()) AS dropped",
        f"IF(dropped IS NULL, coalesce(row.text, ''), {kept_text_sql}) AS kept_text",
    )


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    runs_folder: str | None = None,
) -> DataFrame:
    """Return all rows with ``text`` deduplicated by :func:`dedup_lines`. The resulting text may be empty.

    Rows with dropped lines have ``n_chars`` recomputed, if that column exists. Other rows are unchanged.
    """
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.size("dropped") > 0, updated_row).otherwise(F.col("row"))
    return dedup_lines(docs, min_chars, min_documents, runs_folder=runs_folder).select(
        F.inline(F.array(row))
    )


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return (``doc_key``, ``holder``, ``line_no``, ``line_hash``) for each line long enough to deduplicate."""

    def hash_lines(text: bytes) -> tuple:
        normalized = enumerate(map(bytes.strip, text.lower().split(b"\n")))
        candidates = (
            (line_no, line)
            for line_no, line in normalized
            if len(line.decode(errors="replace")) >= min_chars
        )
        return (
            [
                (line_no, blake2b(line, digest_size=16).digest())
                for line_no, line in candidates
            ],
        )

    hashed = map_texts(
        docs, hash_lines, "lines array<struct<line_no int, line_hash binary>>", DOC_KEY
    )
    return hashed.selectExpr(
        "doc_key", "BIGINT(doc_key.doc_id) AS holder", "inline(lines)"
    )


def _split_by_descending_id(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Split the lines into roughly equal batches by id range, in descending order with nulls last."""
    quantiles = lines.approxQuantile(
        "holder", [step / batches for step in range(batches)], 0.01
    )[1:]
    ranges = pairwise([None, *sorted(set(quantiles), reverse=True), None])
    doc_id, always_true = F.col("holder"), F.lit(True)
    return [
        lines.filter(
            always_true if high is None else (doc_id < high) | doc_id.isNull()
        ).filter(always_true if low is None else doc_id >= low)
        for high, low in ranges
    ]


def _find_lines_to_drop(duplicates: DataFrame, min_documents: int) -> DataFrame:
    """Return (``doc_key``, ``dropped``) for duplicate lines in at least ``min_documents`` documents, counting the owner."""
    doc_counts = (
        duplicates.select("line_hash", "holder").distinct().groupBy("line_hash").count()
    )
    common_lines = doc_counts.filter(F.col("count") + 1 >= min_documents)
    dropped = lookup_join(
        duplicates, common_lines, ["line_hash"], spread_by="doc_key, line_no"
    ).filter("count IS NOT NULL")
    return dropped.groupBy("doc_key").agg(
        F.expr("sort_array(collect_set(line_no)) AS dropped")
    )
