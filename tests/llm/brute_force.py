"""Brute-force reference implementations that compute the expected output of the operators."""

from __future__ import annotations

import base64
import hashlib
import re
import string
from collections import Counter, defaultdict

import tiktoken
import xxhash

from ledgerlake.llm.vocabulary import SPLIT_PATTERN, resolve_tokenizer_path

WHITESPACE = " \t\n\x0b\x0c\r"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def compute_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def find_base_secrets(text: str | None) -> list[tuple]:
    pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(pattern, text or "", re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_contamination(
    docs: list[tuple], items: list[tuple], window_size: int = 13
) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram[words[i : i + window_size]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, text in docs:
        words = tokenize(text)
        hits = set()
        item_ids = set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in item_ids_by_ngram:
                    hits.update(range(i, i + size))
                    item_ids |= item_ids_by_ngram[words[i : i + size]]
        rows.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(item_ids - {None}),
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return rows


def simhash(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def group_by_hamming_distance(fingerprints: set[int], radius: int) -> list[set[int]]:
    groups: list[set[int]] = []
    for fp in fingerprints:
        neighbours = [
            group
            for group in groups
            if any(((fp ^ other) % 2**64).bit_count() <= radius for other in group)
        ]
        groups = [group for group in groups if group not in neighbours] + [
            {fp}.union(*neighbours)
        ]
    return groups


def find_simhash_components(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    rows = []
    for group in group_by_hamming_distance({fp for _, fp in fingerprints}, 3):
        members = [(doc_id, fp) for doc_id, fp in fingerprints if fp in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        rows += [(doc_id, f"{fp:016x}", component_id) for doc_id, fp in members]
    return rows


def deduplicate_lines(docs: list[tuple], min_documents: int = 3) -> list[tuple]:
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in lower(text).split("\n"):
            doc_ids_by_line[line.strip(WHITESPACE)].add(doc_id)

    def should_keep_line(doc_id: int | None, key: str) -> bool:
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < min_documents
            or doc_id == max(doc_ids_by_line[key] - {None})
        )

    rows = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if should_keep_line(doc_id, lower(line).strip(WHITESPACE))
        ]
        rows.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return rows


def load_reference_encoding(
    rank_file: str = "byte_bpe_50k.tiktoken",
) -> tiktoken.Encoding:
    lines = map(
        bytes.split, resolve_tokenizer_path(rank_file).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
