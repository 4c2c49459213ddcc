"""Detect benchmark passages in training documents using winnowing.

Documents and benchmark items are fingerprinted with the minimum hash in each sliding window of k-grams.
Two texts that share a passage spanning a full window select the same k-gram, so no passage of that
length is missed (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). The two sides are joined on
fingerprint, and each match is extended word by word in both directions, which also filters out hash
collisions. Each fingerprint includes its context words, so the texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlake.llm.documents import DOC_KEY, with_pushdown_barrier, pack_rows_with_key
from ledgerlake.llm.text_tasks import map_texts
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.sources.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5

# Tasks prefilter fingerprints with a bitmap of the benchmark's fingerprints, capped at this many 64-bit
# words (32 MB). A larger benchmark sends more false positives to the join but causes no false negatives.
MAX_BITMAP_WORDS = 1 << 22

# Words consist of ASCII alphanumerics and non-ASCII bytes. This table lowercases ASCII and maps separators to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FINGERPRINTS_SCHEMA = "array<struct<fingerprint bigint, position int, before array<binary>, onward array<binary>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    Returns ``doc_key``, ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``hits`` and ``contaminated``.
    A word matches if it is part of a run of ``window_size`` consecutive words from a benchmark item
    (``item_id``, ``text``), or of an entire shorter item. ``hits`` lists the matching spans as word
    positions; spans may overlap. A document with matches is contaminated if they cover at least
    ``threshold_percent`` percent of its words.

    Null or empty text has no words and never matches on either side. Duplicate items count once, and
    an item with a null id can match but is omitted from ``item_ids``. Duplicate documents and those with
    null ids each produce an output row. Extra columns are ignored, and empty ``docs`` returns no rows.
    """
    item_fingerprints, guarantee_thresholds, bitmap = _build_benchmark_index(
        benchmark, window_size
    )

    def fingerprint_document(text: bytes) -> tuple:
        words = text.translate(_NORMALIZATION_TABLE).split()
        return len(words), _extract_fingerprints(
            words, guarantee_thresholds, window_size, bitmap
        )

    doc_fingerprints = materialize(
        map_texts(
            docs,
            fingerprint_document,
            f"n_words bigint, prints {_FINGERPRINTS_SCHEMA}",
            DOC_KEY,
        )
    )
    matches = _extend_matches(
        lookup_join(
            doc_fingerprints.selectExpr("doc_key", "inline(prints)"),
            item_fingerprints,
            ["fingerprint"],
        )
    )
    matches_by_doc = matches.groupBy("doc_key").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        F.expr("sort_array(collect_set(struct(start, end))) AS hits"),
    )
    matched_words_expr = (
        "aggregate(hits, named_struct('words', 0, 'end', 0), (seen, hit) -> named_struct("
        "'words', seen.words + greatest(hit.end - greatest(hit.start, seen.end), 0), "
        "'end', greatest(hit.end, seen.end))).words"
    )
    overlap_stats = doc_fingerprints.join(matches_by_doc, "doc_key", "left").selectExpr(
        "doc_key",
        "doc_key.doc_id",
        "n_words",
        f"BIGINT(coalesce({matched_words_expr}, 0)) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(hits, array()) AS hits",
    )
    return overlap_stats.withColumn(
        "contaminated",
        F.expr(f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination` and return the remaining rows unchanged."""
    contaminated_keys = (
        find_contamination(docs, benchmark, window_size, threshold_percent)
        .filter("contaminated")
        .select("doc_key")
        .distinct()
    )
    return (
        pack_rows_with_key(docs)
        .join(materialize(contaminated_keys), "doc_key", "left_anti")
        .select("row.*")
    )


def winnow(
    word_hashes: np.ndarray, guarantee_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select at least one k-gram in every run of ``guarantee_threshold`` words and return their positions and hashes."""
    k = _kgram_size(guarantee_threshold)
    num_kgrams = len(word_hashes) - k + 1
    kgram_hashes = np.full(num_kgrams, guarantee_threshold, np.uint64)
    for offset in range(k):
        kgram_hashes = (
            kgram_hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + num_kgrams]
        )
    min_offsets = sliding_window_view(kgram_hashes, guarantee_threshold - k + 1).argmin(
        axis=1
    )
    is_selected = np.zeros(num_kgrams, bool)
    is_selected[min_offsets + np.arange(len(min_offsets))] = True
    return np.flatnonzero(is_selected), kgram_hashes[is_selected].view(np.int64)


def _kgram_size(guarantee_threshold: int) -> int:
    return math.ceil(0.6 * guarantee_threshold)


def _build_benchmark_index(
    benchmark: DataFrame, window_size: int
) -> tuple[DataFrame, list[int], np.ndarray]:
    """Return the materialized benchmark fingerprints, the guarantee thresholds used, and the prefilter bitmap."""

    def fingerprint_item(text: bytes) -> tuple:
        words = text.translate(_NORMALIZATION_TABLE).split()
        # Round short items' lengths down to a power of two to limit the fingerprinting passes per document.
        guarantee_threshold = (
            window_size
            if len(words) >= window_size
            else 1 << max(len(words).bit_length() - 1, 0)
        )
        return (
            min(len(words), window_size),
            guarantee_threshold,
            _extract_fingerprints(words, [guarantee_threshold], window_size),
        )

    items = map_texts(
        benchmark,
        fingerprint_item,
        f"needed int, guarantee int, prints {_FINGERPRINTS_SCHEMA}",
        "item_id",
    )
    exploded = items.selectExpr(
        "item_id", "needed", "guarantee", "inline(prints)"
    ).drop("position")
    deduplicated = exploded.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    ).distinct()
    fingerprints, count, guarantee_thresholds = materialize_with_metrics(
        deduplicated, ["count(*)", "collect_set(guarantee)"]
    )
    bitmap = np.zeros(min(4 << count.bit_length(), MAX_BITMAP_WORDS), np.int64)
    by_bitmap_word = fingerprints.groupBy(
        F.expr(f"shiftright(fingerprint, 6) & {len(bitmap) - 1} AS word")
    )
    bitmap_words = by_bitmap_word.agg(
        F.expr("bit_or(shiftleft(1L, INT(fingerprint & 63))) AS bits")
    ).toArrow()
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return fingerprints.drop("guarantee"), sorted(guarantee_thresholds), bitmap


def _extract_fingerprints(
    words: list[bytes],
    guarantee_thresholds: Iterable[int],
    window_size: int,
    bitmap: np.ndarray | None = None,
) -> list:
    """Return a text's fingerprints, each with enough context words to verify a match at its guarantee threshold."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    fingerprints = []
    for guarantee_threshold in guarantee_thresholds:
        if len(words) < guarantee_threshold:
            continue
        positions, hashes = winnow(word_hashes, guarantee_threshold)
        if bitmap is not None:
            is_candidate = (
                bitmap[hashes >> 6 & len(bitmap) - 1] >> (hashes & 63) & 1 == 1
            )
            positions = positions[is_candidate]
            hashes = hashes[is_candidate]
        max_length = min(window_size, 2 * guarantee_threshold - 1)
        lookback = max_length - _kgram_size(guarantee_threshold)
        for fingerprint, pos in zip(hashes.tolist(), positions.tolist(), strict=True):
            fingerprints.append(
                (
                    fingerprint,
                    pos,
                    words[max(pos - lookback, 0) : pos][::-1],
                    words[pos : pos + max_length],
                )
            )
    return fingerprints


def _extend_matches(candidate_pairs: DataFrame) -> DataFrame:
    """Extend fingerprint matches in both directions, keeping spans that cover a full window or an entire shorter item."""

    def match_length_expr(context_col: str) -> str:
        equality_expr = f"zip_with({context_col}, item_{context_col}, (ours, theirs) -> coalesce(ours = theirs, false))"
        return f"INT(array_position(array_append({equality_expr}, false), false) - 1)"

    start = f"position - {match_length_expr('before')} AS start"
    end = f"position + {match_length_expr('onward')} AS end"
    spans = candidate_pairs.filter("needed IS NOT NULL").selectExpr(
        "doc_key", "item_id", "needed", start, end
    )
    return with_pushdown_barrier(spans).filter("end - start >= needed")
