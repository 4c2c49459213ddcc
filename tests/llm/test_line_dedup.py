"""Test ``SortedRuns`` in isolation, and line deduplication against an in-memory reference implementation."""

import random

import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.line_dedup import dedup_lines, drop_common_lines
from ledgerlake.llm.sorted_runs import SortedRuns
from ledgerlake.sources.scratch import new_scratch_path, create_local_dataframe
from tests.comparison import (
    STATEMENTS,
    assert_matches_sql,
    sort_rows,
    get_query_plan,
    collect_rows,
)
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

RESULT_COLUMNS = ("row.doc_id", "n_lines", "size(dropped)", "kept_text")


def batch(spark, owner: int, hashes: bytes):
    return create_local_dataframe(
        spark,
        [(bytes([byte]), owner) for byte in hashes],
        "line_hash binary, owner long",
    )


def test_sorted_runs_deduplicate_and_compact_across_reopens(spark):
    folder = new_scratch_path(spark)
    initial_tables = spark.catalog.listTables()
    for owner, (hashes, new_hashes, level_sizes) in enumerate(
        [
            (b"ab", b"ab", [1]),
            (b"bc", b"c", [0, 1]),
            (b"ac", b"", [1, 1]),
            (b"abcde", b"de", [0, 0, 1]),
        ]
    ):
        with SortedRuns(spark, folder, runs_per_level=2) as runs:
            assert collect_rows(runs.add(batch(spark, owner, hashes))) == collect_rows(
                batch(spark, owner, new_hashes)
            )
            assert [len(level) for level in runs.levels] == level_sizes
    assert collect_rows(runs.read()) == [
        (b"a", 0),
        (b"b", 0),
        (b"c", 1),
        (b"d", 3),
        (b"e", 3),
    ]
    assert spark.catalog.listTables() == initial_tables
    superseded = {path.rpartition("/")[2] for path in runs.superseded_folders()}
    assert len(superseded) == 6 and superseded.isdisjoint(runs.levels[-1])


def test_add_does_not_shuffle_existing_runs_and_is_atomic(spark, monkeypatch):
    folder = new_scratch_path(spark)

    def raise_with_query_plan(df):
        raise OSError(get_query_plan(df))

    with SortedRuns(spark, folder) as runs:
        runs.add(batch(spark, 1, b"ab"))
        runs.add(batch(spark, 2, b"cd"))
        monkeypatch.setattr(runs, "_write", raise_with_query_plan)
        with pytest.raises(OSError) as exc_info:
            runs.add(batch(spark, 3, b"de"))
    assert [
        str(exc_info.value).count(node) for node in (") SortMergeJoin", ") Exchange")
    ] == [2, 1]
    with SortedRuns(spark, folder) as runs:
        assert collect_rows(runs.add(batch(spark, 3, b"de"))) == [(b"e", 3)]


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 3), (7, 3), (4, 2)])
def test_batched_dedup_matches_global_dedup(spark, at_scale, batches, min_documents):
    rng = random.Random(batches)
    line_pool = [prose(n, 6) for n in range(300)] + [prose(0, 6)] * 100
    doc_ids = rng.sample(range(-999, 999), 200)
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(1, 8))))
        for doc_id in doc_ids
    ]
    result_df = dedup_lines(
        documents(spark, rows), min_documents=min_documents, batches=batches
    )
    assert collect_rows(result_df, *RESULT_COLUMNS) == sort_rows(
        brute_force.deduplicate_lines(rows, min_documents)
    )


def test_handles_edge_case_rows_and_dedup_keys(spark):
    footer, short = "Twenty code points é", "é" * 19
    edge_cases = [
        f"{footer}\n{short}",
        f" \t{footer.replace('wen', 'WEN')}\r\n{short}\n",
        f"{footer}\n{short}\n{footer}",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(edge_cases, 100),
        (None, footer),
        (99, footer),
        (99, footer),
        (103, footer.upper()),
    ]
    docs_df = documents(spark, rows)
    expected = brute_force.deduplicate_lines(rows)
    assert [row[2] for row in expected[-7:]] == [1, 1, 0, 1, 1, 1, 0]
    assert collect_rows(dedup_lines(docs_df), *RESULT_COLUMNS) == sort_rows(expected)
    deduped_df = drop_common_lines(docs_df)
    expected_texts = [
        (doc_id, text and row[3])
        for (doc_id, text), row in zip(rows, expected, strict=True)
    ]
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_rows(
        deduped_df.filter("n_chars <=> length(text)"), "doc_id", "text"
    ) == sort_rows(expected_texts)


def test_incremental_dedup_drops_previously_seen_lines_and_is_idempotent(spark):
    folder, (old, new) = new_scratch_path(spark), prose(1, 30).split("\n")
    for doc_id, text, expected_text in [
        (1, old, old),
        (2, f"{old}\n{new}", new),
        (2, f"{old}\n{new}", new),
    ]:
        deduped_df = drop_common_lines(
            documents(spark, [(doc_id, text)]), min_documents=2, runs_folder=folder
        )
        assert collect_rows(deduped_df, "text") == [(expected_text,)]


def test_shared_line_removal_report_matches_sql(spark, sample):
    assert_matches_sql(
        queries.shared_line_removal(spark, sample),
        STATEMENTS.statement("shared_line_removal"),
        sample,
    )
