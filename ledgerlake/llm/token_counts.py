"""Count BPE tokens without materializing them.

Each pretokenized piece starts as a linked list of bytes, with adjacent pairs in a min-heap ordered
by rank and position. The lowest-ranked pair is merged until none remain. The token count is the byte
count minus the merge count, matching the tokenizers library. Documents are never shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import regex
from pyspark.sql import DataFrame

from ledgerlake.llm.text_tasks import map_texts
from ledgerlake.llm.vocabulary import REMEMBERED_BYTES, SPLIT_PATTERN, pretokenize

_GAP = -1


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return (``doc_id``, ``n_bytes``, ``n_tokens``) for every row. Both counts are 0 for null or empty text.

    Text is never truncated. Duplicate rows and rows with null ids each produce a result. Extra columns
    are ignored, and empty input yields empty output.
    """
    return map_texts(
        docs,
        lambda text: (len(text), counter.count(text)),
        "n_bytes bigint, n_tokens bigint",
    )


class TokenCounter:
    """Byte-level BPE token counter. ``merges`` are in rank order; each ``added_tokens`` match counts as one token."""

    def __init__(
        self,
        merges: Sequence[Sequence[str]],
        added_tokens: Sequence[str] = (),
        pattern: str = SPLIT_PATTERN,
    ):
        self._piece_counts = _PieceCountCache(merges)
        self._splitter = regex.compile(pattern)
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )

    @classmethod
    def from_tokenizer_file(cls, path: Path | str) -> TokenCounter:
        """Load a plain byte-level BPE tokenizer from its JSON file. Raise ``ValueError`` for any other kind."""
        tokenizer = json.loads(Path(path).read_text("utf-8"))
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        added_tokens = tokenizer["added_tokens"]
        unsupported_options = [
            tokenizer["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (model.get("type"), pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ) or any(unsupported_options):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(merges, [token["content"] for token in added_tokens])

    def count(self, text: bytes) -> int:
        """Count the tokens in UTF-8 text. Invalid bytes are decoded as U+FFFD."""
        parts = self._added.split(text.decode(errors="replace"))
        pieces = chain.from_iterable(
            pretokenize(self._splitter, part) for part in parts
        )
        return sum(map(self._piece_counts.__getitem__, pieces)) + len(parts) - 1


class _PieceCountCache(dict):
    """Cache of token counts per piece, computed on first access."""

    def __init__(self, merges: Sequence[Sequence[str]]):
        super().__init__()
        symbol_ids = {char: byte for byte, char in enumerate(_byte_level_alphabet())}
        for symbol in (
            symbol for left, right in merges for symbol in (left, right, left + right)
        ):
            symbol_ids.setdefault(symbol, len(symbol_ids))
        self._merged = [symbol_ids[left + right] for left, right in merges]
        # Merge ranks indexed by [left][right] symbol id. The last entry is for the _GAP sentinel, which never merges.
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(symbol_ids) + 1)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[symbol_ids[left]][symbol_ids[right]] = rank
        self._remembered_bytes = 0

    def __missing__(self, piece: str) -> int:
        if self._remembered_bytes > REMEMBERED_BYTES:
            self.clear()
            self._remembered_bytes = 0
        utf8 = piece.encode()
        self._remembered_bytes += len(utf8)
        count = self[piece] = len(utf8) - self._count_merges(utf8)
        return count

    def _count_merges(self, utf8: bytes) -> int:
        """Count the BPE merges in a piece. Heap entries are ``rank << 32 | position``; stale ones are skipped."""
        ranks = self._ranks
        merged_ids = self._merged
        size = len(utf8)
        merge_count = 0
        symbols = [*utf8, _GAP]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = [
            rank << 32 | i
            for i in range(size - 1)
            if (rank := ranks[utf8[i]].get(utf8[i + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = next_pos[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            before = prev_pos[left]
            after = next_pos[right]
            symbol = merged_ids[rank]
            symbols[left], symbols[right] = symbol, _GAP
            next_pos[left], prev_pos[after] = after, left
            merge_count += 1
            if (rank := ranks[symbols[before]].get(symbol)) is not None:
                heappush(heap, rank << 32 | before)
            if (rank := ranks[symbol].get(symbols[after])) is not None:
                heappush(heap, rank << 32 | left)
        return merge_count


def _byte_level_alphabet() -> list[str]:
    """Return each byte's character in tokenizer files: visible Latin-1 as is, the rest in order from U+0100."""
    placeholders = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        )
        for byte in range(256)
    ]
