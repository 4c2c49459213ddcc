"""Test Hamming ball hashing against an all-pairs comparison of SimHash fingerprints."""

import random
import re

import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.simhash import (
    build_hamming_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from ledgerlake.operators.components import label_components
from ledgerlake.sources.scratch import new_scratch_path, create_local_dataframe
from tests.comparison import sort_rows, get_query_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, read_sample_rows


def generate_fingerprints(radius: int) -> set[int]:
    """Generate chains with steps within and just beyond the radius, plus a dense cluster that varies the sign bit."""
    rng, fingerprints = random.Random(radius), set()
    for _ in range(12):
        current = rng.getrandbits(64)
        for _ in range(40):
            current ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([1, radius, radius, radius + 1])
                )
            )
            fingerprints.add(current)
    fingerprints |= {current ^ rng.getrandbits(18) << 46 for _ in range(300)}
    return {fp - (fp >> 63 << 64) for fp in fingerprints}


@pytest.mark.parametrize(
    ("radius", "shard_variants"),
    [(3, 1 << 22), (3, 4000), (1, 1 << 22), (2, 500), (4, 1 << 22)],
)
def test_connected_components_match_all_pairs_comparison(spark, radius, shard_variants):
    fingerprints = generate_fingerprints(radius)
    fingerprints_df = create_local_dataframe(
        spark, [[fp] for fp in fingerprints], "fingerprint long"
    )
    labels = collect_rows(
        label_components(
            build_hamming_edges(
                fingerprints_df, len(fingerprints), radius, shard_variants
            ),
            new_scratch_path(spark),
        )
    )
    groups = {
        frozenset(member for member, label in labels if label == component)
        for _, component in labels
    }
    assert groups == {
        frozenset(group)
        for group in brute_force.group_by_hamming_distance(fingerprints, radius)
        if len(group) > 1
    }


def test_deduplicates_edge_case_rows_and_skewed_duplicates(spark, at_scale):
    near_duplicates = [(n, prose(1, 600) + f" tail{n}") for n in range(100, 130)]
    duplicates = [
        (n, prose(2).replace(" ", " \t", n % 3).replace("k", "K"))
        for n in range(200, 240)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        *duplicates,
        (None, prose(2)),
        (300, "One"),
        (301, "one two"),
        (302, "ONE  two\n"),
    ]
    docs_df = documents(spark, rows)
    expected = brute_force.find_simhash_components(rows)
    actual = collect_rows(
        find_near_duplicates(docs_df),
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0')",
        "component_id",
    )
    assert actual == sort_rows(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert len(re.findall(r"\) Exchange\nInput.*row#", get_query_plan(deduped_df))) == 1
    assert collect_rows(deduped_df, "doc_id") == sort_rows(
        [doc_id] for doc_id, _, component_id in set(expected) if doc_id == component_id
    )


def test_simhash_components_report_matches_brute_force(spark, sample):
    expected = brute_force.find_simhash_components(
        read_sample_rows("documents", "doc_id", "text")
    )
    assert collect_rows(queries.simhash_components(spark, sample)) == sort_rows(
        expected
    )
