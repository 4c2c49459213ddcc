"""Multi-source shortest paths between members connected through shared groups.

Members and groups form a bipartite graph, which avoids enumerating the member pairs of a large group.
A junction is an origin or a vertex with degree greater than two. Pointer doubling first contracts
each chain of non-junction vertices in a logarithmic number of iterations. The search then runs over
the weighted edges between junctions, which are materialized once, and each iteration joins only the
junctions whose path just improved. Finally, each member takes the shortest path via its chain endpoints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.components import build_membership_edges
from ledgerlake.operators.lookup import lookup_join
from ledgerlake.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_folder,
)
from ledgerlake.sources.tables import Table

_MEMBER_VERTEX = "named_struct('is_group', false, 'id', member)"
_GROUP_VERTEX = "named_struct('is_group', true, 'id', group)"


def find_nearest_origins(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return (``member``, ``hops``, ``origin``) for the members in ``origins`` and all members reachable from them.

    ``memberships`` has ``member`` and ``group`` columns of the same type. ``origin`` is the nearest
    origin, with ties broken by the smallest ID.
    """
    with temporary_folder(memberships.sparkSession) as temp_dir:
        origin_members = origins.select("member").dropna().distinct()
        initial_path = "named_struct('distance', 0, 'origin', member) AS way"
        seeds = materialize(
            origin_members.selectExpr(f"{_MEMBER_VERTEX} AS vertex", initial_path),
            temp_dir,
        )
        routes = materialize(
            _routes_to_junctions(
                build_membership_edges(memberships, temp_dir), seeds, temp_dir
            ),
            temp_dir,
        )
        edges = routes.filter("from_junction AND vertex <> junction").groupBy(
            "vertex", "junction"
        )
        junction_paths = _find_shortest_paths(
            materialize(edges.agg(F.min("length").alias("length")), temp_dir),
            seeds,
            temp_dir,
        )
        chain_paths = _propagate_paths(
            routes.filter("NOT from_junction AND NOT vertex.is_group"), junction_paths
        )
        reachable = chain_paths.unionByName(
            junction_paths.filter("NOT vertex.is_group")
        )
        return materialize(
            reachable.selectExpr(
                "vertex.id AS member", "INT(way.distance / 2) AS hops", "way.origin"
            )
        )


def _routes_to_junctions(
    edges: DataFrame, seeds: DataFrame, temp_dir: str
) -> DataFrame:
    """Return the first ``junction`` reached along each edge of each ``vertex``, with the route's ``length``."""
    routes = _single_hop_routes(edges, seeds, temp_dir)
    resolved_batches = []
    while True:
        routes, route_count, pending_count = materialize_with_metrics(
            routes, ["count(*)", "count(onward)"], temp_dir
        )
        resolved_batches.append(routes.filter("onward IS NULL"))
        resolved = reduce(DataFrame.unionByName, resolved_batches)
        pending = routes.filter("onward IS NOT NULL")
        # Each iteration resolves at least one route of any acyclic chain. If none was resolved, only cycles remain.
        if pending_count in (0, route_count):
            return resolved.selectExpr(
                "vertex", "from_junction", "length", "reached AS junction"
            ).dropna()
        next_segments = (
            resolved.unionByName(pending)
            .filter("NOT from_junction")
            .selectExpr(
                "vertex AS reached",
                "via AS onward",
                "struct(length, reached, onward) AS sequel",
            )
        )
        routes = pending.join(next_segments, ["reached", "onward"]).selectExpr(
            "vertex",
            "via",
            "from_junction",
            "length + sequel.length AS length",
            "sequel.reached",
            "sequel.onward",
        )


def _single_hop_routes(edges: DataFrame, seeds: DataFrame, temp_dir: str) -> DataFrame:
    """Build the single-edge routes from each ``vertex`` to each of its neighbours (``via``).

    ``reached`` is the neighbour, or null if it is a leaf. ``onward`` is the next vertex if the neighbour is in a chain.
    """
    both_directions = f"stack(2, {_MEMBER_VERTEX}, {_GROUP_VERTEX}, {_GROUP_VERTEX}, {_MEMBER_VERTEX}) AS (vertex, via)"
    directed_edges = materialize(edges.selectExpr(both_directions), temp_dir)
    # Add three to each origin's degree so that it always counts as a junction.
    endpoints = directed_edges.selectExpr("*", "1 AS links").unionByName(
        seeds.selectExpr("vertex", "3 AS links"), True
    )
    agg_exprs = (
        F.sum("links").alias("links"),
        F.min("via").alias("one"),
        F.max("via").alias("other"),
    )
    vertex_stats = materialize(endpoints.groupBy("vertex").agg(*agg_exprs), temp_dir)
    flagged = lookup_join(
        directed_edges,
        vertex_stats.selectExpr("vertex", "links > 2 AS from_junction"),
        ["vertex"],
        "via",
    )
    return lookup_join(
        flagged,
        vertex_stats.withColumnRenamed("vertex", "via"),
        ["via"],
        "vertex",
        traffic=directed_edges,
    ).selectExpr(
        "vertex",
        "via",
        "from_junction",
        "1 AS length",
        "IF(links > 1, via, NULL) AS reached",
        "IF(links = 2, IF(one = vertex, other, one), NULL) AS onward",
    )


def _find_shortest_paths(
    edges: DataFrame, seeds: DataFrame, temp_dir: str
) -> DataFrame:
    """Return the shortest path (``way``) to each reachable junction."""
    paths = Table(edges.sparkSession, f"{temp_dir}/found")
    frontier = paths.append(seeds)
    while frontier.row_count:
        candidates = _propagate_paths(edges, paths.read_back(frontier))
        not_improved = F.expr("vertex = known_vertex AND known_way <= way")
        frontier = paths.append(
            candidates.join(
                paths.read().toDF("known_vertex", "known_way"),
                not_improved,
                "left_anti",
            )
        )
    return materialize(
        paths.read().groupBy("vertex").agg(F.min("way").alias("way")), temp_dir
    )


def _propagate_paths(routes: DataFrame, junction_paths: DataFrame) -> DataFrame:
    """Extend ``junction_paths`` along ``routes`` and return the shortest path (``way``) for each ``vertex``."""
    candidates = lookup_join(
        routes, junction_paths.toDF("junction", "way"), ["junction"], "vertex"
    ).filter("way IS NOT NULL")
    extended_path = (
        "named_struct('distance', way.distance + length, 'origin', way.origin)"
    )
    return candidates.groupBy("vertex").agg(F.expr(f"min({extended_path}) AS way"))
