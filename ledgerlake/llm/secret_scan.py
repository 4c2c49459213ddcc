"""Detect credentials in text using a trigram inverted index.

The index is partitioned by document: each row is a segment holding about a megabyte of text and its
posting lists. Common trigrams therefore cause no skew, and since text is co-located with its
postings, no shuffle is needed. Spark evaluates each rule's trigram query against the postings, and
the rule's regex runs only on the resulting candidates. A rule with no required trigrams runs on
every document. Persist the index to try new rules later without rebuilding it.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerlake.llm.text_tasks import UTF8_EXPR, iter_chunks, to_list_array
from ledgerlake.llm.trigram_query import Clause, build_trigram_query, trigrams_in

SEGMENT_BYTES = 1 << 20

_SPANS_SCHEMA = "spans array<struct<kind string, start int, end int, secret_start int, secret_end int>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex that captures a secret in group ``secret_group``. Secrets shorter than ``min_length`` are ignored.

    Character classes and case folding follow ``re.ASCII``.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of widely used keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key", r"-----BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY(?: BLOCK)?-----"
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("stripe_key", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +([\w.~+/-]+=*)", 1, 16),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 1, 4),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return (``doc_id``, ``spans``) for every row, indexing only the trigrams that the rules require.

    The full text is scanned as described in :func:`search`. Duplicate rows and rows with null ids each
    produce a result. Extra columns are ignored, and empty input yields empty output.
    """
    required_trigrams = set().union(
        *(trigrams_in(build_trigram_query(rule.pattern)) for rule in rules)
    )
    return search(build_index(docs, required_trigrams), rules)


def build_index(
    docs: DataFrame,
    trigrams: Collection[int] | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Build an index with one row per segment: ``doc_ids``, ``texts`` and ``postings`` (trigram to array positions).

    If ``trigrams`` is given, only those are indexed, and the index is valid only for rules that need no others.
    """
    source = docs.selectExpr("doc_id", UTF8_EXPR)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.full(1 << 24, trigrams is None)
        trigram_mask[list(trigrams or ())] = True
        for segment in iter_chunks(batches, segment_bytes):
            doc_arrays = [
                to_list_array([segment.num_rows], column) for column in segment.columns
            ]
            postings = _build_postings(segment["utf8"].to_pylist(), trigram_mask)
            yield pa.record_batch(
                [*doc_arrays, postings], names=["doc_ids", "texts", "postings"]
            )

    schema = (
        f"doc_ids array<{id_type}>, texts array<binary>, postings map<int, array<int>>"
    )
    return source.mapInArrow(index_segments, schema)


def search(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return (``doc_id``, ``spans``) for every indexed document. Null or empty text has no spans.

    A span gives the full match as code point offsets [``start``, ``end``), along with the offsets of
    the secret within it. Each rule yields its leftmost non-overlapping matches. Spans are sorted by
    start offset, then by rule order.
    """
    candidates = find_candidates(index, rules)
    schema = StructType(
        [candidates.schema["doc_id"], *StructType.fromDDL(_SPANS_SCHEMA)]
    )
    spans_type = to_arrow_type(schema["spans"].dataType)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            rows = zip(
                chunk["utf8"].to_pylist(),
                chunk["rule_numbers"].to_pylist(),
                strict=True,
            )
            spans = [
                _find_secret_spans(text, [rules[i] for i in rule_indices])
                for text, rule_indices in rows
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "spans": pa.array(spans, spans_type)}
            )

    return candidates.mapInArrow(verify_candidates, schema)


def find_candidates(index: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return (``doc_id``, ``utf8``, ``rule_numbers``): each document with the indices of the rules that may match it."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    rule_columns = {
        f"rule_{i}": _matching_positions(query)
        for i, query in enumerate(queries)
        if query is not None
    }
    documents = index.withColumns(rule_columns).select(
        *rule_columns, F.posexplode(F.arrays_zip("doc_ids", "texts"))
    )
    rule_numbers_sql = ", ".join(
        str(i) if query is None else f"IF(array_contains(rule_{i}, pos), {i}, NULL)"
        for i, query in enumerate(queries)
    )
    return documents.selectExpr(
        "col.doc_ids AS doc_id",
        "col.texts AS utf8",
        f"array_compact(array({rule_numbers_sql})) AS rule_numbers",
    )


def _matching_positions(query: Clause | int) -> Column:
    """Return an expression for the positions of a segment's documents that satisfy the query."""

    def to_sql(node: Clause | int) -> str:
        if not isinstance(node, Clause):
            return f"coalesce(try_element_at(postings, {node}), array())"
        set_op = "array_intersect" if node.needs_all else "array_union"
        return reduce(
            lambda left, right: f"{set_op}({left}, {right})", map(to_sql, node.parts)
        )

    return F.expr(to_sql(query))


def _build_postings(texts: list[bytes], trigram_mask: np.ndarray) -> pa.MapArray:
    """Build a single map from each trigram in ``trigram_mask`` to the sorted positions of the texts containing it."""
    data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    doc_ends = np.cumsum([len(text) for text in texts])
    offsets = np.flatnonzero(trigram_mask[trigrams])
    doc_indices = np.searchsorted(doc_ends, offsets, side="right")
    entries = np.unique(
        (trigrams[offsets].astype(np.int64) << 32 | doc_indices)[
            offsets + 3 <= doc_ends[doc_indices]
        ]
    )
    keys, sizes = np.unique(entries >> 32, return_counts=True)
    return pa.MapArray.from_arrays(
        [0, len(keys)],
        keys.astype(np.int32),
        to_list_array(sizes, entries.astype(np.int32)),
    )


def _find_secret_spans(utf8: bytes, rules: Sequence[SecretRule]) -> list[tuple]:
    text = utf8.decode(errors="replace")
    spans = [
        (rule.kind, *match.span(), *match.span(rule.secret_group))
        for rule in rules
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[rule.secret_group] or "") >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])
