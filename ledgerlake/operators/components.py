"""Connected components over members that share a group.

The input is a table of (``member``, ``group``) rows. Pairs within a group are never enumerated, so
cost is linear in group size, even with millions of members. Each iteration is materialized to shared
storage, which truncates the lineage and lets the job survive executor loss.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.lookup import lookup_join
from ledgerlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_folder,
)

# Number of edges a task holds in memory at a time. Affects the number of iterations, never the result.
EDGES_PER_TASK = 200_000


def connected_components(
    memberships: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (``member``, ``component``) for every non-isolated member, labeled by an arbitrary component member."""
    with temporary_folder(memberships.sparkSession) as folder:
        return materialize(
            label_components(
                build_membership_edges(memberships, folder), folder, edges_per_task
            )
        )


def build_membership_edges(memberships: DataFrame, folder: str) -> DataFrame:
    """Return the distinct memberships of multi-member groups, with each group's smallest member as ``anchor``."""
    distinct_df = materialize(
        memberships.select("member", "group").dropna().distinct(), folder
    )
    groups = distinct_df.groupBy("group").agg(
        F.min("member").alias("anchor"), F.count("*").alias("size")
    )
    anchors = groups.filter("size > 1").drop("size")
    return lookup_join(distinct_df, anchors, ["group"], spread_by="member").filter(
        "anchor IS NOT NULL"
    )


def label_components(
    input_edges: DataFrame, folder: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label the components of (``anchor``, ``member``) edges. The result is readable only while ``folder`` exists.

    Each iteration contracts every vertex into its smallest locally reachable vertex under a new
    pseudo-random order. This removes a constant fraction of the vertices on average, so even a long
    chain takes a logarithmic number of shrinking iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", ICDE 2020). Labels are then propagated back through the iterations.
    """
    non_loop_edges = input_edges.selectExpr("anchor AS low", "member AS high").filter(
        "low <> high"
    )
    edges, edge_count = materialize_with_metrics(non_loop_edges, ["count(*)"], folder)
    parent_maps = []
    while edge_count:
        coalesced = edges.coalesce(math.ceil(edge_count / edges_per_task))
        parent_maps.append(
            materialize(
                _find_local_parents(coalesced, len(parent_maps), edges_per_task), folder
            )
        )
        edges, edge_count = materialize_with_metrics(
            _contract_edges(edges, parent_maps[-1]), ["count(*)"], folder
        )
    labels = parent_maps.pop() if parent_maps else edges
    for parents in reversed(parent_maps):
        with_roots = lookup_join(
            parents, labels.toDF("parent", "root"), ["parent"], spread_by="vertex"
        )
        labels = materialize(
            with_roots.selectExpr("vertex", "coalesce(root, parent) AS parent"), folder
        )
    return labels.toDF("member", "component")


def local_component_labels(
    src: np.ndarray, dst: np.ndarray, vertex_count: int
) -> np.ndarray:
    """Label each vertex in ``0 .. vertex_count - 1`` with the smallest vertex reachable through one task's edges."""
    root = np.arange(vertex_count)
    while (root[src] != root[dst]).any():
        # Union-find: attach each edge's larger root to its smaller one, then apply path compression.
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_local_parents(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    """Return (``vertex``, ``parent``), where the parent is the lowest-hash vertex reachable within any one edge chunk."""
    hashed = edges.selectExpr(
        "*",
        f"xxhash64({seed}, low) AS low_draw",
        f"xxhash64({seed}, high) AS high_draw",
    )
    schema = hashed.selectExpr("low AS id", "low_draw AS draw", "high AS vertex").schema
    candidates = hashed.mapInArrow(
        lambda batches: _label_edge_batches(batches, edges_per_task), schema
    )
    return candidates.groupBy("vertex").agg(F.min_by("id", "draw").alias("parent"))


def _label_edge_batches(
    batches: Iterator[pa.RecordBatch], edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edges_per_task):
            buffer.append(batch.slice(start, edges_per_task))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= edges_per_task:
                yield from _label_edge_table(pa.Table.from_batches(buffer)).to_batches()
                buffer, buffered_rows = [], 0
    if buffer:
        yield from _label_edge_table(pa.Table.from_batches(buffer)).to_batches()


def _label_edge_table(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_tables(
        pa.table({"id": edges[side], "draw": edges[f"{side}_draw"]})
        for side in ("low", "high")
    )
    vertices = (
        endpoints.group_by(["id", "draw"], use_threads=False)
        .aggregate([])
        .sort_by("draw")
    )
    src, dst = pc.index_in(endpoints["id"], vertices["id"]).to_numpy().reshape(2, -1)
    return vertices.take(
        local_component_labels(src, dst, vertices.num_rows)
    ).append_column("vertex", vertices["id"])


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, dropping self-loops and duplicate edges."""
    relabeled = edges
    for side, other_side in (("low", "high"), ("high", "low")):
        relabeled = lookup_join(
            relabeled,
            parents.toDF(side, f"new_{side}"),
            [side],
            spread_by=other_side,
            traffic=edges,
        )
    normalized = relabeled.selectExpr(
        "least(new_low, new_high) AS low", "greatest(new_low, new_high) AS high"
    )
    return normalized.filter("low <> high").distinct()
