"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``radius`` share a variant within half that radius, rounded
up, of both. Each distinct fingerprint therefore emits all such variants. The variants are shuffled,
and fingerprints that collide on one are verified and connected by an edge.

At radius 3 a fingerprint has 2,081 variants, so they are shuffled in packed form. A variant's shard
is the XOR of its fixed-width bit slices. That mapping is linear, so one (shard, fingerprint) row
represents all of the fingerprint's variants in that shard, and the receiving task expands them. The
shard count scales with the fingerprint count, and the XOR also spreads dense clusters across shards.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.documents import DOC_KEY, typed_literal, pack_rows_with_key
from ledgerlake.llm.text_tasks import map_texts
from ledgerlake.operators.components import label_components, local_component_labels
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.session import get_shuffle_partitions
from ledgerlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_folder,
)

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42

# Target average number of variants a task expands at a time. Affects the shard count, never the result.
SHARD_VARIANTS = 1 << 22
MIN_SHARD_BITS = 6


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. Text shorter than a shingle counts as one shingle; text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shard_variants: int = SHARD_VARIANTS,
) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` for every row.

    Documents within Hamming distance ``radius`` are connected. ``component_id`` is the smallest id in
    the connected component, and ``is_first`` flags that document. Null ids sort last, so it is null
    only if every id in the component is. Null and empty texts have fingerprint zero and are matched
    like any others. Duplicate rows each produce a result. Extra columns are ignored, and empty input
    yields empty output.
    """
    fingerprints = materialize(
        map_texts(
            docs,
            lambda text: (fingerprint(text, shingle_words),),
            "fingerprint long",
            DOC_KEY,
        )
    )
    with temporary_folder(docs.sparkSession) as folder:
        first_doc = F.expr(
            "min(struct(doc_key.doc_id IS NULL AS unnamed, doc_key)) AS first"
        )
        fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
            first_doc, F.expr("count(*) AS copies")
        )
        distinct_df, fingerprint_count = materialize_with_metrics(
            fingerprint_stats, ["count(*)"], folder
        )
        labels = label_components(
            build_hamming_edges(distinct_df, fingerprint_count, radius, shard_variants),
            folder,
        )
        labeled = distinct_df.join(
            labels.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        duplicates = labeled.filter("copies > 1 OR component IS NOT NULL")
        members = materialize(
            duplicates.withColumn("component", F.coalesce("component", "fingerprint")),
            folder,
        )
        leaders = members.groupBy("component").agg(
            F.expr("min(first).doc_key AS leader")
        )
        leader_lookup = materialize(
            lookup_join(members, leaders, ["component"], "fingerprint").select(
                "fingerprint", "leader"
            )
        )
    clustered = lookup_join(
        fingerprints, leader_lookup, ["fingerprint"], "doc_key"
    ).withColumn("leader", F.coalesce("leader", "doc_key"))
    return clustered.selectExpr(
        "doc_key",
        "doc_key.doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "doc_key = leader AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the smallest id, with ties broken by row hash."""
    duplicate_keys = (
        find_near_duplicates(docs, shingle_words, radius)
        .filter("NOT is_first")
        .select("doc_key")
        .distinct()
    )
    row_number = F.expr(
        "row_number() OVER (PARTITION BY doc_key ORDER BY xxhash64(STRING(row)))"
    )
    deduplicated = (
        pack_rows_with_key(docs).withColumn("copy", row_number).filter("copy = 1")
    )
    return deduplicated.join(duplicate_keys, "doc_key", "left_anti").select("row.*")


def build_hamming_edges(
    fingerprints: DataFrame,
    count: int,
    radius: int,
    shard_variants: int = SHARD_VARIANTS,
) -> DataFrame:
    """Build (``anchor``, ``member``) edges over ``count`` distinct ``fingerprint`` values.

    The edges yield the same connected components as connecting every pair within ``radius``.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range((radius + 1) // 2 + 1)
        for bits in combinations(range(64), distance)
    ]
    shard_bits = max(
        MIN_SHARD_BITS, (count * len(flip_masks) // shard_variants).bit_length()
    )
    shifts = range(0, 64, shard_bits)
    shard_mask = (1 << shard_bits) - 1
    grouped_masks = defaultdict(list)
    for mask in flip_masks:
        grouped_masks[
            int(np.bitwise_xor.reduce([mask >> shift & shard_mask for shift in shifts]))
        ].append(mask)
    masks_by_shard_delta = {
        delta: np.array(masks, np.uint64) for delta, masks in grouped_masks.items()
    }

    base_shard_sql = " ^ ".join(
        f"shiftrightunsigned(fingerprint, {shift})" for shift in shifts
    )
    exploded = fingerprints.select(
        "fingerprint",
        F.explode(typed_literal(list(grouped_masks), "array<bigint>")).alias("move"),
    )
    packed = exploded.withColumn(
        "shard", F.expr(f"(({base_shard_sql}) & {shard_mask}) ^ move")
    )
    # Pin the partition count: Spark would size tasks by the packed rows rather than by the work they expand to.
    shards = packed.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "shard"
    ).groupBy("shard")
    edges = shards.applyInArrow(
        lambda shard: _build_shard_edges(shard, masks_by_shard_delta, radius),
        "anchor long, member long",
    )
    return edges.distinct()


def _build_shard_edges(
    shard: pa.Table, masks_by_shard_delta: dict[int, np.ndarray], radius: int
) -> pa.Table:
    """Connect the fingerprints that share a variant to the one nearest that variant, and return a spanning forest.

    Any two fingerprints within the radius share a variant at most ``radius // 2`` bits from one of them.
    The fingerprint nearest that variant is within the radius of all others sharing it, which avoids
    an all-pairs comparison.
    """
    variants, flip_masks = _expand_variants(shard, masks_by_shard_delta)
    distances = np.bitwise_count(flip_masks)
    candidate_indices = np.concatenate(
        [np.flatnonzero(distances == distance) for distance in range(radius // 2 + 1)]
    )
    nearest = (
        pc.index_in(variants, pa.array(variants[candidate_indices]))
        .fill_null(-1)
        .to_numpy()
    )
    member_indices = np.flatnonzero(nearest >= 0)
    neighbor_indices = candidate_indices[nearest[member_indices]]
    pairs = np.stack(
        [
            variants[indices] ^ flip_masks[indices]
            for indices in (member_indices, neighbor_indices)
        ]
    )
    pair_distances = np.bitwise_count(pairs[0] ^ pairs[1])
    # Skip pairs whose masks overlap: they also collide on the variant without the shared bit flips.
    verified = pairs[
        :,
        (pair_distances > 0)
        & (pair_distances <= radius)
        & (flip_masks[member_indices] & flip_masks[neighbor_indices] == 0),
    ]
    fingerprints, vertex_ids = np.unique(
        verified.ravel().view(np.int64), return_inverse=True
    )
    anchors = fingerprints[
        local_component_labels(*vertex_ids.reshape(2, -1), len(fingerprints))
    ]
    return pa.table({"anchor": anchors, "member": fingerprints}).filter(
        anchors != fingerprints
    )


def _expand_variants(
    shard: pa.Table, masks_by_shard_delta: dict[int, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's variants and the XOR mask that derives each from its fingerprint."""
    fingerprints = shard["fingerprint"].to_numpy().view(np.uint64)
    shard_deltas = shard["move"].to_numpy()
    groups = [
        (fingerprints[shard_deltas == delta], masks)
        for delta, masks in masks_by_shard_delta.items()
    ]
    variants = np.concatenate(
        [(hashes[:, None] ^ masks).ravel() for hashes, masks in groups]
    )
    return variants, np.concatenate(
        [np.tile(masks, len(hashes)) for hashes, masks in groups]
    )
