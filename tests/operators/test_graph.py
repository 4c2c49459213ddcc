"""Test the graph operators against a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from ledgerlake.operators.components import EDGES_PER_TASK, connected_components
from ledgerlake.operators.proximity import find_nearest_origins
from ledgerlake.sources.scratch import create_local_dataframe
from tests.comparison import sort_rows, collect_rows

SCHEMA = "member string, group string"


@pytest.fixture
def memberships():
    """Return memberships covering a chain, a large group, random edges, an isolated member, duplicates and nulls."""
    rng = random.Random(3)
    chain_edges = [
        (f"chain{i + offset:02}", f"link{i}") for i in range(12) for offset in (0, 1)
    ]
    hub_edges = [(f"crowd{i}", "default") for i in range(40)]
    random_edges = [
        (f"é{rng.randrange(40)}", f"g{rng.randrange(40)}") for _ in range(55)
    ]
    return [
        *chain_edges,
        *hub_edges,
        *random_edges,
        *random_edges[:9],
        ("loner", "own"),
        (None, "default"),
        ("x", None),
        ("y", None),
    ]


def search(memberships, origins) -> dict[str, tuple[int, str]]:
    edges = [edge for edge in memberships if None not in edge]
    visited = {origin: (0, origin) for origin in origins}
    while True:
        candidates = [
            (visited[src], dst)
            for src, src_group in edges
            if src in visited
            for dst, dst_group in edges
            if src_group == dst_group and dst not in visited
        ]
        if not candidates:
            return visited
        visited |= {
            member: (hops + 1, origin)
            for (hops, origin), member in sorted(candidates, reverse=True)
        }


@pytest.mark.parametrize("task_links", [EDGES_PER_TASK, 16])
def test_connected_components_match_bfs(spark, memberships, task_links):
    members_by_component = defaultdict(set)
    for member, component in collect_rows(
        connected_components(
            create_local_dataframe(spark, memberships, SCHEMA), task_links
        )
    ):
        members_by_component[component].add(member)
    expected = {
        frozenset(search(memberships, [member])) for member, _ in set(memberships)
    }
    assert set(map(frozenset, members_by_component.values())) == {
        members for members in expected if len(members) > 1
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_finds_nearest_origin_and_breaks_ties_by_smallest_id(
    spark, configure, memberships, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    for cycle in ("lonely", "visited"):
        memberships += [
            (f"{cycle}{(i + offset) % 5}", f"{cycle} {i}")
            for i in range(5)
            for offset in (0, 1)
        ]
    origins = [
        "chain00",
        "chain12",
        "crowd7",
        "crowd30",
        "é1",
        "é2",
        "é3",
        "x",
        "unlisted",
        "visited0",
    ]
    origins_df = create_local_dataframe(
        spark, [(origin,) for origin in [*origins, "é1", None]], "member string"
    )
    nearest_df = find_nearest_origins(
        create_local_dataframe(spark, memberships, SCHEMA), origins_df
    )
    assert collect_rows(nearest_df) == sort_rows(
        (member, *hops_and_origin)
        for member, hops_and_origin in search(memberships, origins).items()
    )


def test_long_chain_is_fully_traversed(spark):
    chain_df = spark.range(10_000).selectExpr(
        "STRING((id + 1) DIV 2) AS member", "STRING(id DIV 2) AS group"
    )
    nearest_df = find_nearest_origins(
        chain_df, create_local_dataframe(spark, [("0",)], "member string")
    )
    assert collect_rows(nearest_df) == sort_rows((str(i), i, "0") for i in range(5001))
