"""Test the linear-chain CRF against enumerating all label sequences, and the classifier on held-out documents."""

import zlib
from itertools import product

import numpy as np
import pytest

from ledgerlake.llm import chain_crf, queries
from ledgerlake.llm.quality_classifier import score, train
from tests.comparison import sort_rows, collect_rows, collect_values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, prose, read_sample_rows

RNG = np.random.default_rng(3)
LENGTHS = np.array([1, 7, 2, 4])
FEATURES = RNG.normal(size=(LENGTHS.sum(), 2))
WEIGHTS = RNG.normal(size=10)


def shouted(seed: int, words: int = 60) -> str:
    """Generate text that is deliberately corrupted with uppercase letters and exclamation marks."""
    return prose(seed, words).upper().replace(" ", "!! ")


def brute_force_marginals(features: np.ndarray) -> np.ndarray:
    padded = np.pad(features, ((1, 1), (0, 0)))
    emission_scores = np.hstack([features, padded[:-2], padded[2:]]) @ WEIGHTS[:6]
    paths = np.array(list(product((0, 1), repeat=len(features))))
    potentials = np.exp(
        paths @ emission_scores
        + WEIGHTS[6:][2 * paths[:, :-1] + paths[:, 1:]].sum(axis=1)
    )
    return potentials @ paths / potentials.sum()


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        (n, (shouted if n % 4 == 0 else prose)(n, 20 + n % 90)) for n in range(100, 500)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n, _ in rows] + [
        (None, 0),
        (1, None),
        (2, 0),
        (4, 1),
        (5, 1),
        (9, 0),
        (9, 1),
    ]
    return train(
        documents(spark, rows + EDGE_CASE_ROWS),
        labels(spark, label_rows),
        max_documents=300,
    )


def test_marginals_match_brute_force():
    expected = np.concatenate(
        [
            brute_force_marginals(chain)
            for chain in np.split(FEATURES, np.cumsum(LENGTHS)[:-1])
        ]
    )
    assert chain_crf.positive_marginals(WEIGHTS, FEATURES, LENGTHS) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    states = np.arange(LENGTHS.sum()) // 3 % 2

    def evaluate(weights: np.ndarray) -> np.ndarray:
        return chain_crf.loss_and_gradient(weights, FEATURES, states, LENGTHS)

    expected = [
        (evaluate(WEIGHTS + delta)[0] - evaluate(WEIGHTS - delta)[0]) / 2e-6
        for delta in 1e-6 * np.eye(10)
    ]
    assert evaluate(WEIGHTS)[1:] == pytest.approx(expected, abs=1e-6)


def test_detects_low_quality_lines_and_weights_score_by_line_length(spark, weights):
    text = f"{prose(1, 90)}\n{shouted(2, 45)}\n{prose(3, 45)}"
    [(doc_score, line_scores)] = collect_rows(
        score(documents(spark, [(1, text)]), weights), "score", "line_scores"
    )
    assert [line_score > 0.5 for line_score in line_scores] == [True] * 6 + [
        False
    ] * 3 + [True] * 3
    assert doc_score == pytest.approx(
        np.average(line_scores, weights=[len(line) + 1 for line in text.split("\n")])
    )


def test_edge_case_scores_are_valid_and_depend_only_on_text(spark, weights):
    scored_df = score(documents(spark, EDGE_CASE_ROWS), weights)
    assert collect_rows(
        scored_df.filter("score BETWEEN 0 AND 1"), "doc_id"
    ) == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    rekeyed_df = documents(
        spark,
        [(n, text, "fr") for n, (_, text) in enumerate(reversed(EDGE_CASE_ROWS))],
        partitions=1,
    )
    assert sorted(collect_values(score(rekeyed_df, weights), "score")) == sorted(
        collect_values(scored_df, "score")
    )


def test_scores_default_to_half_without_labels(spark):
    docs_df = documents(spark, [(1, prose(1)), (2, None)])
    assert collect_values(
        score(docs_df, train(docs_df, labels(spark, []))), "score"
    ) == pytest.approx([0.5, 0.5])


def test_per_class_recall_on_held_out_sample(spark, sample):
    true_labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    predictions = collect_rows(
        queries.quality_scores(spark, sample), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in predictions
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    pred == label
                    for n, held_out, pred in predictions
                    if held_out and true_labels.get(n) == label
                ]
            )
            >= 0.9
        )
