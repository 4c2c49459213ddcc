"""Format conversations as prefix trees, so that a model computes their shared turns once.

Conversations with a common prefix of turns are merged into a tree, which is flattened depth-first
into one token sequence. A token's position id is its offset within its own conversation. It attends
to the earlier tokens of its turn and to the turn's ``ancestors``, which are intervals of the sequence.

Prefixes can be heavily skewed: a third of all conversations may share one system prompt. The job
therefore first computes the total size per prefix and distributes the branches of an oversized prefix
across several groups, keeping each branch intact. Sorting a group's conversations puts them in
depth-first order, so a task only holds the trees it is currently writing in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.llm.byte_bpe import ByteBpe
from ledgerlake.llm.chat_template import MARKERS, escape, parse_conversation, unescape
from ledgerlake.llm.text_tasks import CHUNK_BYTES
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.sources.scratch import materialize

# A token is at least one byte, so this also caps the tokens per sequence, unless a single conversation exceeds it.
MAX_TREE_BYTES = 1 << 18
GROUP_BYTES = 1 << 22
LOSS_ROLE = "assistant"

SEQUENCE_SCHEMA = (
    "token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,"
    " turns array<struct<start int, end int, ancestors array<struct<start int, end int>>, n_conversations int>>,"
    " conversations array<struct<conv_id bigint, last_turn int>>"
)
_DECODED_SCHEMA = "conv_id bigint, formatted string, turns array<struct<role string, text string>>, loss_text string"

Turn = tuple[str, str]


def format_conversations(
    turns: DataFrame,
    codec: ByteBpe,
    max_tree_bytes: int = MAX_TREE_BYTES,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Build one ``SEQUENCE_SCHEMA`` row per tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    The template's three markers use the ids immediately after the vocabulary. The loss mask covers
    only assistant text; ``n_conversations`` counts the conversations that share a turn. A tree that
    would exceed ``max_tree_bytes`` continues in a new sequence, which repeats the shared turns.
    Conversations are never split or truncated, so each must fit in a task's memory, like a document.

    A null role or text is treated as empty, and rows with null ids form one conversation. Rows are
    ordered by ``turn`` (nulls first), then by role and text. Duplicate rows become repeated turns.
    Extra columns are ignored, and empty input returns an empty result.
    """
    content_exprs = (
        f"make_valid_utf8(coalesce({name}, '')) AS {name}" for name in ("role", "text")
    )
    cleaned_turns = turns.selectExpr(
        "struct(BIGINT(conv_id) AS conv_id) AS conv_key", "turn", *content_exprs
    )
    conversations = cleaned_turns.groupBy("conv_key").agg(
        F.expr("sort_array(collect_list(struct(turn, role, text))) AS turns")
    )
    grouped = conversations.join(
        _assign_prefix_groups(cleaned_turns, group_bytes), "conv_key"
    ).selectExpr(
        "group",
        "conv_key.conv_id",
        "transform(turns, each -> array(each.role, each.text)) AS turns",
    )
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees in _chunk_by_size(_build_trees(batches, max_tree_bytes)):
            encoded = codec.encode(
                [
                    segment.encode()
                    for tree in trees
                    for turn in tree.turns
                    for segment in turn
                ]
            )
            segments = iter(
                np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1])
            )
            yield pa.RecordBatch.from_pylist(
                [tree.sequence(segments, codec.size) for tree in trees], schema
            )

    return (
        grouped.repartition("group")
        .sortWithinPartitions("group", "turns", "conv_id")
        .mapInArrow(build_sequences, SEQUENCE_SCHEMA)
    )


def read_back(sequences: DataFrame, codec: ByteBpe) -> DataFrame:
    """Decode sequences into one row per conversation, with ``formatted`` text, ``turns`` and ``loss_text``.

    Each conversation is reconstructed from the tokens that its last turn attends to.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_SCHEMA))
    tokens_by_id = np.array([*codec.spellings(), *map(str.encode, MARKERS)], object)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = (tree for batch in batches for tree in batch.to_struct_array())
        conversations = (
            row for tree in trees for row in _decode_conversations(tree, tokens_by_id)
        )
        for chunk in _chunk_by_size(
            (len(row["formatted"]), row) for row in conversations
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return sequences.select(*StructType.fromDDL(SEQUENCE_SCHEMA).names).mapInArrow(
        decode_batches, _DECODED_SCHEMA
    )


def _assign_prefix_groups(turns: DataFrame, group_bytes: int) -> DataFrame:
    """Assign each conversation to a group and return (``conv_key``, ``group``).

    The group is derived from the branch below the conversation's longest oversized prefix, or from its
    first turn if no prefix is oversized. Hashes are only used for partitioning. Turns are merged by
    comparing their text, so hash collisions do not affect correctness.
    """
    window_spec = "OVER (PARTITION BY conv_key ORDER BY depth)"
    turn_hashes = turns.selectExpr(
        "conv_key",
        "turn",
        "xxhash64(role, text) AS said",
        "octet_length(text) AS bytes",
    )
    numbered = turn_hashes.selectExpr(
        "*", "row_number() OVER (PARTITION BY conv_key ORDER BY turn, said) AS depth"
    )
    prefix_hashes = numbered.selectExpr(
        "conv_key",
        "depth",
        f"bit_xor(xxhash64(depth, said)) {window_spec} AS prefix",
        f"sum(bytes + {len(MARKERS)}) OVER (PARTITION BY conv_key) AS size",
    )
    prefixes = materialize(
        prefix_hashes.selectExpr(
            "*", f"coalesce(lead(prefix) {window_spec}, xxhash64(conv_key)) AS branch"
        )
    )
    split_counts = prefixes.groupBy("prefix").agg(
        F.expr(f"least(ceil(sum(size) / {group_bytes}), count(*)) AS parts")
    )
    with_splits = lookup_join(
        prefixes,
        materialize(split_counts.where("parts > 1")),
        ["prefix"],
        spread_by="conv_key",
    )
    group_expr = "max_by(IF(parts IS NULL, prefix, xxhash64(prefix, pmod(branch, parts))), depth) AS group"
    return (
        with_splits.where("depth = 1 OR parts IS NOT NULL")
        .groupBy("conv_key")
        .agg(F.expr(group_expr))
    )


@dataclass
class _ConversationTree:
    """A prefix tree of escaped turns, stored in depth-first order.

    ``path`` holds the turn indices of the most recently added conversation.
    """

    group: int | None = None
    size: int = 0
    turns: list[Turn] = field(default_factory=list)
    parents: list[int | None] = field(default_factory=list)
    uses: list[int] = field(default_factory=list)
    path: list[int] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)

    def add(self, conv_id: int | None, turns: list[Turn], max_bytes: int) -> bool:
        """Add the next conversation in sorted order and return whether it was accepted.

        A non-empty tree rejects a conversation that shares no prefix or would grow it beyond ``max_bytes``.
        """
        aligned_turns = zip(self.path, turns, strict=False)
        path = [
            index
            for index, _ in takewhile(
                lambda pair: self.turns[pair[0]] == pair[1], aligned_turns
            )
        ]
        new_turns = turns[len(path) :]
        # A duplicate conversation adds no turns but counts as one byte, which also bounds the conversation list.
        size = (
            self.size
            + 1
            + sum(
                len((role + text).encode()) + len(MARKERS) for role, text in new_turns
            )
        )
        if self.turns and (not path or size > max_bytes):
            return False
        for turn in new_turns:
            self.parents.append(path[-1] if path else None)
            path.append(len(self.turns))
            self.turns.append(turn)
            self.uses.append(0)
        for index in path:
            self.uses[index] += 1
        self.size, self.path = size, path
        self.conversations.append((conv_id, path[-1]))
        return True

    def sequence(self, segments: Iterator[np.ndarray], first_marker: int) -> dict:
        """Flatten the tree into a sequence row. ``segments`` yields the token ids of each turn's role, then its text."""
        ids = []
        positions = []
        loss_mask = []
        spans = []
        start = 0
        for (role, _), parent, num_conversations in zip(
            self.turns, self.parents, self.uses, strict=True
        ):
            role_ids = next(segments)
            text_ids = next(segments)
            ids.append(
                np.concatenate(
                    [
                        [first_marker],
                        role_ids,
                        [first_marker + 1],
                        text_ids,
                        [first_marker + 2],
                    ]
                )
            )
            ancestors = (
                [] if parent is None else _attention_intervals(*spans[parent][:3])
            )
            positions.append(
                np.arange(len(ids[-1])) + sum(high - low for low, high in ancestors)
            )
            loss_mask.append(
                np.repeat(
                    [False, role == LOSS_ROLE, False],
                    [len(role_ids) + 2, len(text_ids), 1],
                )
            )
            spans.append((start, start + len(ids[-1]), ancestors, num_conversations))
            start += len(ids[-1])
        return {
            "token_ids": np.concatenate(ids, dtype=np.int32),
            "position_ids": np.concatenate(positions, dtype=np.int32),
            "loss_mask": np.concatenate(loss_mask),
            "turns": spans,
            "conversations": self.conversations,
        }


def _build_trees(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, _ConversationTree]]:
    """Build prefix trees from sorted conversations and yield (size, tree) pairs."""
    tree = _ConversationTree()
    for row in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        turns = [(escape(role), escape(text)) for role, text in row["turns"]]
        if tree.group != row["group"] or not tree.add(row["conv_id"], turns, max_bytes):
            if tree.turns:
                yield tree.size, tree
            tree = _ConversationTree(row["group"])
            tree.add(row["conv_id"], turns, max_bytes)
    if tree.turns:
        yield tree.size, tree


def _attention_intervals(
    start: int, end: int, ancestors: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return the intervals of a turn and its ancestors, merging adjacent intervals."""
    if ancestors and ancestors[-1][1] == start:
        return [*ancestors[:-1], (ancestors[-1][0], end)]
    return [*ancestors, (start, end)]


def _decode_conversations(
    sequence: pa.StructScalar, tokens_by_id: np.ndarray
) -> Iterator[dict]:
    """Yield a sequence's conversations as ``_DECODED_SCHEMA`` rows. ``tokens_by_id`` maps token ids to bytes."""
    ids, positions, loss_mask = (
        np.asarray(sequence[name].values)
        for name in ("token_ids", "position_ids", "loss_mask")
    )
    for conversation in sequence["conversations"].as_py():
        last_turn = sequence["turns"][conversation["last_turn"]].as_py()
        indices = np.concatenate(
            [
                np.arange(span["start"], span["end"])
                for span in [*last_turn["ancestors"], last_turn]
            ]
        )
        indices = indices[np.argsort(positions[indices], kind="stable")]
        tokens = tokens_by_id[ids[indices]].tolist()
        formatted = b"".join(tokens).decode()
        loss_spans = np.flatnonzero(
            np.diff(loss_mask[indices], prepend=False, append=False)
        ).reshape(-1, 2)
        loss_text = "".join(
            unescape(b"".join(tokens[start:end]).decode())
            for start, end in loss_spans.tolist()
        )
        yield conversation | {
            "formatted": formatted,
            "turns": parse_conversation(formatted),
            "loss_text": loss_text,
        }


def _chunk_by_size(sized_items: Iterable[tuple[int, object]]) -> Iterator[list]:
    """Group (size, item) pairs into lists of items totalling about ``CHUNK_BYTES`` each."""
    chunk, chunk_size = [], 0
    for size, item in sized_items:
        chunk.append(item)
        chunk_size += size
        if chunk_size >= CHUNK_BYTES:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk
