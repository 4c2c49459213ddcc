"""Test the pipeline end to end on a corpus with injected bad records, and every report on empty tables."""

import pytest
from pyspark import TaskContext

import corpus_pipeline
from ledgerlake.llm.__main__ import main
from ledgerlake.llm.documents import read_table
from ledgerlake.llm.queries import REPORTS
from ledgerlake.sources.scratch import (
    materialize,
    new_scratch_path,
    create_local_dataframe,
)
from ledgerlake.sources.tables import Table
from tests.comparison import sort_rows, collect_rows, collect_values
from tests.llm.brute_force import load_reference_encoding, sha256
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, prose


def write_data_folder(spark, doc_rows=(), label_rows=(), benchmark_rows=()) -> str:
    folder = new_scratch_path(spark)
    documents(spark, doc_rows).write.parquet(f"{folder}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{folder}/labels.parquet")
    create_local_dataframe(
        spark, benchmark_rows, "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    turns_df = create_local_dataframe(
        spark, [], "conv_id long, turn long, role string, text string"
    )
    turns_df.write.parquet(f"{folder}/conversations.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_corpus(spark) -> str:
    return write_data_folder(spark)


def test_each_stage_removes_only_expected_records(spark):
    clean = [(n, prose(n)) for n in range(100, 180)]
    footer = prose(1, 8)
    question = prose(2, 30)
    # Inject corrupted texts, a shared footer, duplicates that differ in whitespace, and a leaked benchmark question.
    injected = [(n, prose(n).replace(" ", " | ")) for n in (200, 201)]
    injected += [(n, f"{prose(n)}\n{footer}") for n in (300, 301, 302)]
    injected += [
        (400, prose(3)),
        (401, prose(3).replace(" ", "  ")),
        (500, f"{prose(500)} {question}"),
    ]
    folder = write_data_folder(
        spark,
        clean + injected + EDGE_CASE_ROWS,
        [(n, 1) for n, _ in clean] + [(200, 0)],
        [(1, question)],
    )
    docs_df, removed_ids = read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids.append(
            set(
                collect_values(
                    input_df.select("doc_id").exceptAll(docs_df.select("doc_id")),
                    "doc_id",
                )
            )
        )
    assert removed_ids == [
        {None, 1, 2, 3, -6, 8, 9, 2**63 - 1, 200, 201},
        set(),
        {4, 401},
        {500},
    ]
    assert collect_values(docs_df.filter(docs_df.text.contains(footer)), "doc_id") == [
        302
    ]
    encode = load_reference_encoding().encode_ordinary
    expected = [
        (doc_id, encode(text), sha256(text))
        for doc_id, text in collect_rows(docs_df, "doc_id", "text")
    ]
    assert collect_rows(
        corpus_pipeline.run(spark, folder), "doc_id", "token_ids", "decoded_sha256"
    ) == sort_rows(expected)


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


def test_dedup_stages_are_deterministic_under_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs_df = materialize(
        documents(
            spark, [(n, f"{prose(n % 7)}\n{prose(n % 20, 9)}") for n in range(30)]
        )
    )
    for stage in (corpus_pipeline.line_dedup, corpus_pipeline.near_dedup):
        retried_df = stage(
            spark,
            docs_df.drop("dotted.name").mapInArrow(
                fail_first_attempt, docs_df.drop("dotted.name").schema
            ),
            "",
        )
        assert collect_rows(retried_df, "doc_id", "text") == collect_rows(
            stage(spark, docs_df, ""), "doc_id", "text"
        )


def test_failed_pipeline_resumes_after_last_completed_stage(spark, monkeypatch, capsys):
    def fail_while_writing(_, docs_df, __):
        return docs_df.filter("assert_true(doc_id < 0, 'cluster lost') IS NULL")

    input_path = write_data_folder(spark, [(1, prose(1)), (2, "too short")])
    output_path = new_scratch_path(spark)
    argv = ["--data", input_path, "--output", output_path]
    failing_stages = [
        ("rules", corpus_pipeline.quality_rules),
        ("tokens", fail_while_writing),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    with pytest.raises(Exception, match="cluster lost"):
        corpus_pipeline.main(argv)
    resumed_stages = [
        ("rules", fail_while_writing),
        ("tokens", corpus_pipeline.byte_bpe),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", resumed_stages)
    corpus_pipeline.main(argv)
    assert capsys.readouterr().out.endswith("rules: 1 documents\ntokens: 1 documents\n")
    tokens_df = Table(spark, f"{output_path}/tokens").read()
    assert collect_rows(tokens_df, "doc_id", "token_ids") == [
        (1, load_reference_encoding().encode_ordinary(prose(1)))
    ]


def test_cli_runs_report(spark, tmp_path):
    main(
        [
            "token_lengths",
            "--data",
            write_data_folder(spark, [(1, "two words")]),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (1, 9, 2, False)
    ]
