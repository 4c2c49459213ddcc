"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken for the same ranks.

Each pre-tokenized piece has a segment tree over its byte positions, whose root is the leftmost
lowest-ranked pair. A merge combines that pair and updates three leaves: its own and those of its active
neighbours. Encoding a piece of n bytes therefore takes O(n log n) time. The trees for a chunk's uncached
pieces are updated in vectorized NumPy batches; a piece of uncommon length, such as a very long word, is
processed individually. Documents are never shuffled.
"""

from __future__ import annotations

from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from ledgerlake.llm.text_tasks import to_list_array, map_chunks
from ledgerlake.llm.vocabulary import REMEMBERED_BYTES, SPLIT_PATTERN, pretokenize

# Below this many pieces of the same width, NumPy overhead makes batching slower than a Python loop.
# Both paths produce the same ids.
MIN_PIECES_TOGETHER = 16

_NO_MERGE_RANK = (1 << 31) - 1
_GAP = -1


def encode(docs: DataFrame, codec: ByteBpe) -> DataFrame:
    """Tokenize each document and return (``doc_id``, ``token_ids``).

    Null or empty text produces no ids, and there are no special tokens. Ties between pairs are merged
    leftmost first. Duplicate rows and rows with null ids each produce an output row. Extra columns are
    ignored, and empty input returns an empty result.
    """
    return map_chunks(docs, lambda texts: [codec.encode(texts)], "token_ids array<int>")


def decode(tokens: DataFrame, codec: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` to bytes and return (``doc_id``, ``decoded``). Null or unknown token ids yield null."""
    input_df = tokens.select("doc_id", "token_ids")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["token_ids"])}
            )

    return input_df.mapInArrow(
        decode_batches,
        StructType([input_df.schema["doc_id"]]).add("decoded", BinaryType()),
    )


def encode_and_decode(docs: DataFrame, codec: ByteBpe) -> DataFrame:
    """Return the output of :func:`encode` plus the round-tripped ``decoded`` bytes, in a single pass."""

    def round_trip(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
        ids = codec.encode(texts)
        return ids, codec.decode(ids)

    return map_chunks(docs, round_trip, "token_ids array<int>, decoded binary")


class ByteBpe:
    """A byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.size = max(ranks.values()) + 1
        self._ranks = dict(ranks)
        self._splitter = regex.compile(pattern)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(self.size + 1)], pa.binary()
        )
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pair_keys, self._pair_ranks = np.array(
            [*pairs, (_NO_MERGE_RANK << 32, _NO_MERGE_RANK)]
        ).T.copy()
        self._packed_ids: dict[str, bytes] = {}
        self._remembered_bytes = 0

    @classmethod
    def from_rank_file(cls, path: Path | str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read a ``.tiktoken`` file, which has one base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as token ids. Invalid UTF-8 is replaced with U+FFFD."""
        if self._remembered_bytes > REMEMBERED_BYTES:
            self._packed_ids, self._remembered_bytes = {}, 0
        pretokenized = [
            pretokenize(self._splitter, text.decode(errors="replace")) for text in texts
        ]
        self._learn(set().union(*pretokenized).difference(self._packed_ids))
        packed = [
            b"".join(map(self._packed_ids.__getitem__, pieces))
            for pieces in pretokenized
        ]
        return to_list_array(
            (len(ids) // 4 for ids in packed), np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(self.size).to_numpy()
        tokens = self._tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.size)
        )
        decoded = pc.binary_join(
            to_list_array(ids.value_lengths().fill_null(0).to_numpy(), tokens), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def spellings(self) -> list[bytes | None]:
        """Return each token's bytes in id order, with ``None`` for ids missing from the vocabulary."""
        return self._tokens[: self.size].to_pylist()

    def _learn(self, pieces: set[str]) -> None:
        """Encode and cache new pieces. A piece already in the vocabulary maps directly to its id."""
        pieces_by_width = defaultdict(dict)
        for piece in pieces:
            utf8 = piece.encode()
            self._remembered_bytes += len(utf8)
            if utf8 in self._ranks:
                self._packed_ids[piece] = np.int32(self._ranks[utf8]).tobytes()
            else:
                pieces_by_width[1 << (len(utf8) - 1).bit_length()][piece] = utf8
        for width, group in pieces_by_width.items():
            if len(group) >= MIN_PIECES_TOGETHER:
                packed = self._merge_together(list(group.values()), width)
            else:
                packed = [self._merge_alone(utf8, width) for utf8 in group.values()]
            self._packed_ids.update(zip(group, packed, strict=True))

    def _merge_alone(self, piece: bytes, width: int) -> bytes:
        """Apply BPE merges to a single piece of up to ``width`` bytes and return its packed ids."""
        grid = self._byte_grid([piece], width)
        get_rank = self._ranks.get
        tree = _MinSegmentTree(self._pair_rank(grid[:, :-1], grid[:, 1:]))
        symbols = memoryview(grid[0])
        prev_index, next_index = (
            memoryview(np.arange(grid.size) + offset) for offset in (-1, 1)
        )
        rank, left = tree.least()
        while rank != _NO_MERGE_RANK:
            before, right = prev_index[left], next_index[left]
            after = next_index[right]
            symbols[left], symbols[right] = rank, _GAP
            next_index[left], prev_index[after] = after, left
            tree.update(right, _NO_MERGE_RANK)
            tree.update(
                left,
                (
                    get_rank(piece[left : next_index[after]], _NO_MERGE_RANK)
                    if after < len(piece)
                    else _NO_MERGE_RANK
                ),
            )
            if left > 0:
                tree.update(before, get_rank(piece[before:after], _NO_MERGE_RANK))
            rank, left = tree.least()
        return grid[grid != _GAP].astype(np.int32).tobytes()

    def _merge_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Apply BPE merges to a batch of pieces of up to ``width`` bytes and return their packed ids.

        Each iteration performs one merge in every unfinished piece.
        """
        grid = self._byte_grid(pieces, width)
        trees = _BatchedMinSegmentTree(self._pair_rank(grid[:, :-1], grid[:, 1:]))
        symbols = grid.ravel()
        prev_index = np.arange(grid.size) - 1
        next_index = np.arange(grid.size) + 1
        rows, ranks, positions = trees.least(np.arange(len(pieces)))
        while len(rows):
            starts = rows * (width + 1)
            left = starts + positions
            before, right = prev_index[left], next_index[left]
            after, has_prev = next_index[right], positions > 0
            symbols[left], symbols[right] = ranks, _GAP
            next_index[left], prev_index[after] = after, left
            trees.update(rows, right - starts, _NO_MERGE_RANK)
            trees.update(rows, positions, self._pair_rank(ranks, symbols[after]))
            trees.update(
                rows[has_prev],
                (before - starts)[has_prev],
                self._pair_rank(symbols[before[has_prev]], ranks[has_prev]),
            )
            rows, ranks, positions = trees.least(rows)
        is_token = grid != _GAP
        packed = grid[is_token].astype(np.int32).tobytes()
        return [
            packed[start:end]
            for start, end in pairwise(
                [0, *(4 * np.cumsum(is_token.sum(axis=1))).tolist()]
            )
        ]

    def _byte_grid(self, pieces: list[bytes], width: int) -> np.ndarray:
        """Build a matrix with one row of byte ids per piece, right-padded with at least one ``_GAP``."""
        grid = np.full((len(pieces), width + 1), _GAP)
        is_byte = (
            np.arange(width + 1) < np.fromiter(map(len, pieces), np.int64)[:, None]
        )
        grid[is_byte] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        return grid

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each symbol pair. ``_GAP`` produces a negative key, which never matches."""
        keys = left << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], _NO_MERGE_RANK
        )


def _build_segment_trees(ranks: np.ndarray) -> np.ndarray:
    """Build one segment tree per row of ranks. Nodes store ``rank << 32 | position`` to break ties leftmost first."""
    num_trees, width = ranks.shape
    nodes = np.zeros((num_trees, 2 * width), np.int64)
    nodes[:, width:] = ranks << 32 | np.arange(width)
    for level in width >> np.arange(1, width.bit_length()):
        children = nodes[:, 2 * level : 4 * level]
        nodes[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
    return nodes.ravel()


class _MinSegmentTree:
    """A min segment tree over a single row of ranks, updated one node at a time."""

    def __init__(self, ranks: np.ndarray):
        self._width = ranks.size
        self._nodes = memoryview(_build_segment_trees(ranks))

    def least(self) -> tuple[int, int]:
        """Return the minimum rank and its leftmost position."""
        return divmod(self._nodes[1], 1 << 32)

    def update(self, position: int, rank: int) -> None:
        """Set one leaf and propagate the minimum upward, stopping at the first unchanged node."""
        nodes = self._nodes
        node = self._width + position
        min_value = rank << 32 | position
        while node and nodes[node] != min_value:
            nodes[node] = min_value
            if (sibling := nodes[node ^ 1]) < min_value:
                min_value = sibling
            node >>= 1


class _BatchedMinSegmentTree:
    """A batch of min segment trees, one per row of ranks, with vectorized updates."""

    def __init__(self, ranks: np.ndarray):
        self._width = ranks.shape[1]
        self._nodes = _build_segment_trees(ranks)
        self._heights = np.arange(self._width.bit_length())[:, None]

    def least(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows that still have a mergeable pair, with each row's minimum rank and its position."""
        roots = self._nodes[rows * (2 * self._width) + 1]
        can_merge = roots >> 32 != _NO_MERGE_RANK
        roots = roots[can_merge]
        return rows[can_merge], roots >> 32, roots & 0xFFFFFFFF

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per row and recompute its ancestors as the running minimum of the leaf and path siblings."""
        paths = ((self._width + positions) >> self._heights) + rows * (2 * self._width)
        candidates = np.concatenate(
            [[ranks << 32 | positions], self._nodes[paths[:-1] ^ 1]]
        )
        self._nodes[paths] = np.minimum.accumulate(candidates)
