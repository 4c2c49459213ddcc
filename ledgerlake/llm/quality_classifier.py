"""Score document quality line by line with a conditional random field (CRF).

Each line is classified as good or bad from its own features and those of its neighbours. A document's
score is the length-weighted mean of its lines' forward-backward probabilities of being good.

Labels exist only for whole documents, so each training line inherits its document's label. Several
documents are concatenated into one training chain; otherwise the CRF would never see a state change
and couldn't detect a bad span inside a good document. A score depends only on the text.
"""

from __future__ import annotations

import math
import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import chain_crf
from ledgerlake.llm.documents import clean_quality_labels, sample_by_hash
from ledgerlake.llm.text_tasks import to_list_array, map_chunks
from ledgerlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_folder,
)

MAX_TRAINING_DOCUMENTS = 20_000
DOCUMENTS_PER_CHAIN = 2
FEATURE_COUNT = 22

# Character classes used for line features. All other ASCII characters count as symbols.
_BYTE_CLASSES = {
    b"a": string.ascii_lowercase.encode(),
    b"A": string.ascii_uppercase.encode(),
    b"9": string.digits.encode(),
    b" ": string.whitespace.encode(),
    b".": b".,;:'\"()-",
    b"!": b"!?",
    b"u": bytes(range(0xC0, 0x100)),
    b"#": bytes(range(0xC0)),
}
_BYTE_TO_CLASS = b"".join(
    next(name for name, members in _BYTE_CLASSES.items() if byte in members)
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def train(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> np.ndarray:
    """Fit the CRF on at most ``max_documents`` documents with a ``quality`` label and return its weights.

    Null and conflicting labels are ignored, and rows are deduplicated by id. Without any labels,
    every score is 0.5.
    """

    def extract_flat_features(texts: list[bytes]) -> list:
        features, line_counts, _ = extract_line_features(texts)
        return [to_list_array(line_counts * FEATURE_COUNT, features.ravel())]

    with temporary_folder(docs.sparkSession) as temp_dir:
        matched_labels = materialize(
            clean_quality_labels(labels).join(
                docs.select("doc_id"), "doc_id", "left_semi"
            ),
            temp_dir,
        )
        sampled_labels = sample_by_hash(
            matched_labels, max_documents, F.xxhash64("doc_id")
        )
        sample, sample_size = materialize_with_metrics(
            sampled_labels, ["count(*)"], temp_dir
        )
        # Safe to broadcast: the sample has at most max_documents rows and two numeric columns.
        labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        featurized = map_chunks(
            labelled,
            extract_flat_features,
            "features array<float>",
            "struct(doc_id, quality) AS label",
        )
        chains = materialize(
            _build_training_chains(
                featurized, math.ceil(sample_size / DOCUMENTS_PER_CHAIN) or 1
            ),
            temp_dir,
        )
        return chain_crf.fit(chains, FEATURE_COUNT)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the per-line ``line_scores`` for each input row.

    Null or empty text counts as one blank line. Duplicate rows and null ids each produce a result,
    extra columns are ignored, and empty input returns no rows.
    """

    def score_texts(texts: list[bytes]) -> tuple:
        features, line_counts, line_lengths = extract_line_features(texts)
        marginals = chain_crf.positive_marginals(weights, features, line_counts).clip(
            0, 1
        )
        offsets = np.cumsum(line_counts) - line_counts
        scores = np.add.reduceat(marginals * line_lengths, offsets) / np.add.reduceat(
            line_lengths, offsets
        )
        return scores, to_list_array(line_counts, marginals)

    return map_chunks(docs, score_texts, "score double, line_scores array<double>")


def extract_line_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-line feature matrix, each text's line count, and each line's length including the newline."""
    lines_by_text = [text.split(b"\n") for text in texts]
    line_counts = np.array([len(lines) for lines in lines_by_text])
    counts = np.fromiter(
        (_count(line) for lines in lines_by_text for line in lines),
        (np.float32, len(_BYTE_CLASSES) + 5),
    )
    class_counts, (
        n_words,
        distinct_words,
        distinct_bigrams,
        starts_upper,
        ends_sentence,
    ) = (counts[:, :-5], counts[:, -5:].T)
    n_chars = class_counts.sum(axis=1)
    class_ratios = class_counts / np.maximum(n_chars, 1)[:, None]
    safe_n_words = np.maximum(n_words, 1)
    dup_bigram_ratio = (safe_n_words - 1 - distinct_bigrams) / safe_n_words
    n_doc_words = np.repeat(
        np.add.reduceat(n_words, np.cumsum(line_counts) - line_counts), line_counts
    )
    columns = [
        np.ones_like(n_chars),
        *np.sqrt(class_ratios).T,
        n_words == 0,
        starts_upper,
        ends_sentence,
        np.log1p(n_chars) / 5,
        1 / np.sqrt(safe_n_words),
        np.log1p(n_chars / safe_n_words) / 2,
        (n_words - distinct_words) / safe_n_words,
        dup_bigram_ratio,
        np.sqrt(dup_bigram_ratio),
        [
            is_duplicate
            for lines in lines_by_text
            for is_duplicate in _flag_duplicate_lines(lines)
        ],
        np.log1p(n_doc_words) / 5,
        1 / np.sqrt(1 + n_doc_words),
        np.exp(-n_doc_words / 30),
    ]
    return (
        np.stack(columns, axis=1, dtype=np.float32),
        line_counts,
        n_chars.astype(np.float64) + 1,
    )


def _count(line: bytes) -> tuple:
    """Count characters by class, words, and distinct words and bigrams; flag a leading capital and a sentence end."""
    classes = line.translate(_BYTE_TO_CLASS, _CONTINUATION_BYTES)
    words = line.split()
    bigrams = set(zip(words, words[1:], strict=False))
    ends_sentence = line.rstrip().endswith((b".", b"?", b"!", b'"'))
    return (
        *map(classes.count, _BYTE_CLASSES),
        len(words),
        len(set(words)),
        len(bigrams),
        classes[:1] == b"A",
        ends_sentence,
    )


def _flag_duplicate_lines(lines: list[bytes]) -> list[bool]:
    first_indices: dict[bytes, int] = {}
    return [
        first_indices.setdefault(line, index) != index
        for index, line in enumerate(lines)
    ]


def _build_training_chains(featurized: DataFrame, chain_count: int) -> DataFrame:
    """Bucket documents by id hash and concatenate each bucket into a chain of ``features`` and ``states``."""
    documents = featurized.groupBy("label").agg(F.min("features").alias("features"))
    buckets = documents.groupBy(F.pmod(F.hash("label.doc_id"), F.lit(chain_count)))
    states_sql = (
        f"array_repeat(part.label.quality, INT(size(part.features) / {FEATURE_COUNT}))"
    )
    return buckets.agg(
        F.expr("sort_array(collect_list(struct(label, features))) AS parts")
    ).selectExpr(
        "flatten(parts.features) AS features",
        f"flatten(transform(parts, part -> {states_sql})) AS states",
    )
