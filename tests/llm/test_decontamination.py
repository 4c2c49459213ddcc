"""Test winnowing-based decontamination against a brute-force lookup of every n-gram in every document."""

import random

import numpy as np
import pytest

from ledgerlake.llm import decontamination, queries
from ledgerlake.llm.decontamination import decontaminate, find_contamination, winnow
from ledgerlake.sources.scratch import create_local_dataframe
from tests.comparison import STATEMENTS, assert_matches_sql, sort_rows, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return create_local_dataframe(
        spark, items, "item_id bigint, text string"
    ).selectExpr("*", "1 AS doc_id", "2 AS needed")


@pytest.mark.parametrize(
    ("window", "bitmap_words"), [(13, 1 << 22), (13, 1), (6, 1 << 22)]
)
def test_finds_all_matching_ngrams_among_near_matches(
    spark, at_scale, monkeypatch, window, bitmap_words
):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_WORDS", bitmap_words)
    rng = random.Random(window)
    docs = [(n, " ".join(rng.choices("ab", k=rng.randrange(300)))) for n in range(60)]
    items = [
        (n, " ".join(rng.choices("ab", k=size)))
        for n, size in enumerate([5, 7, 8, 9, 12, 13, 14, 40, 200])
    ]
    result_df = find_contamination(
        documents(spark, docs), benchmark(spark, items), window
    )
    assert collect_rows(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.compute_contamination(docs, items, window)
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = prose(7, 13)
    items = [
        (1, passage),
        (1, passage),
        (2, None),
        (3, "?!"),
        (None, prose(903)),
        (4, "漢字"),
        (5, "same word " * 20),
    ]
    edge_cases = [
        passage.replace(" ", " - "),
        passage.upper(),
        prose(7, 12),
        f"{prose(8, 247)} {passage}",
    ]
    docs = EDGE_CASE_ROWS + list(
        enumerate([*edge_cases, f"{passage} {prose(8, 248)}"], 100)
    )
    expected = brute_force.compute_contamination(docs, items)
    docs_df = documents(spark, docs)
    assert [row[-1] for row in expected[-5:]] == [True, False, False, True, False]
    assert collect_rows(
        find_contamination(docs_df, benchmark(spark, items)), *RESULT_COLUMNS
    ) == sort_rows(expected)
    clean_df = decontaminate(docs_df, benchmark(spark, items))
    assert clean_df.columns == docs_df.columns
    expected_clean = [
        doc
        for doc, (*_, contaminated) in zip(docs, expected, strict=True)
        if not contaminated
    ]
    assert collect_rows(clean_df, "doc_id", "text") == sort_rows(expected_clean)


def test_empty_benchmark_finds_no_contamination(spark):
    result_df = find_contamination(
        documents(spark, [(1, "two words")]), benchmark(spark, [])
    )
    assert collect_rows(result_df, *RESULT_COLUMNS) == [(1, 2, 0, [], False)]


def test_winnowing_selects_sparse_fingerprints_with_bounded_gaps():
    positions, _ = winnow(
        np.random.default_rng(0).integers(0, 2**64, 10_000, np.uint64), 13
    )
    assert len(positions) < 3000 and np.diff(positions).max() <= 6


def test_benchmark_overlap_report_matches_sql(spark, sample):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample),
        STATEMENTS.statement("benchmark_overlap"),
        sample,
    )
