"""Test signal counts against a brute-force reference, and certified cutoffs against the exact binomial CDF."""

from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import binomial, queries
from ledgerlake.llm.quality_rules import (
    BASE_COUNTS,
    RULES,
    RiskPolicy,
    QualityRule,
    apply_cutoffs,
    calibrate,
    count_signals,
    evaluate_quality,
    filter_by_quality,
)
from ledgerlake.sources.scratch import create_local_dataframe
from tests.comparison import sort_rows, get_query_plan, collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, prose, read_sample_rows


def exact_binomial_cdf(events: int, trials: int, rate: float) -> float:
    p = Fraction(rate).limit_denominator(10**12)
    return float(
        sum(comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(events + 1))
    )


def make_corrupted_prose(seed: int, n_symbols: int = 100) -> str:
    """Generate 100 words of text, deliberately corrupted by appending ``#`` to at most ``n_symbols`` words."""
    return prose(seed, 100, 100).replace(" ", "# ", n_symbols)


def test_signal_counts_match_brute_force(spark):
    ngram = "a b c d e f g h "
    edge_cases = [
        ngram,
        ngram * 2,
        "a " * 8,
        "a " * 9,
        f"{ngram}x {ngram}y " + prose(1, 36),
        "q\n q\nq\n \n \nq\r",
        "<a|b>",
    ]
    rows = EDGE_CASE_ROWS + list(
        enumerate([*edge_cases, prose(2, 19), prose(2, 20)], 100)
    )
    actual = collect_rows(
        count_signals(documents(spark, rows)), "doc_id", *BASE_COUNTS, "base_failed"
    )
    assert actual == sort_rows(
        (doc_id, *brute_force.compute_base_counts(text)) for doc_id, text in rows
    )


def test_binomial_cdf_and_upper_bound_match_exact_values(spark):
    cases_df = create_local_dataframe(
        spark,
        [(0, 1), (0, 59), (1, 21), (3, 200), (140, 3000)],
        "events long, trials long",
    )
    cdf_col = binomial.binomial_cdf(cases_df.events, cases_df.trials, F.lit(0.05))
    for events, trials, cdf, bound in collect_rows(
        cases_df.select("*", cdf_col, binomial.upper_confidence_bound(*cases_df, 0.01))
    ):
        assert cdf == pytest.approx(exact_binomial_cdf(events, trials, 0.05), rel=1e-9)
        if trials <= 200:
            assert exact_binomial_cdf(events, trials, bound) == pytest.approx(
                0.01, rel=1e-6
            )


@pytest.mark.parametrize(
    ("good", "other_strata", "certified"),
    [(58, 0, 0), (59, 0, 1), (71, 1, 0), (72, 1, 1)],
)
def test_required_labels_per_stratum_increase_with_stratum_count(
    spark, good, other_strata, certified
):
    rows = [(n, prose(n), "en") for n in range(good)] + [
        (500, prose(500), None)
    ] * other_strata
    counts_df = count_signals(documents(spark, rows))
    assert (
        calibrate(counts_df, labels(spark, [(row[0], 1) for row in rows])).count()
        == certified
    )


def test_false_rejection_limit_prevents_stricter_cutoffs(spark):
    good_rows = [(n, make_corrupted_prose(n, n % 50), "code") for n in range(200)] + [
        (n, prose(n), "en") for n in range(200, 300)
    ]
    bad_rows = [
        (n, make_corrupted_prose(n, 20 + n % 80), ("code", "en")[n % 3 == 0])
        for n in range(1000, 2200)
    ]
    policy = RiskPolicy(
        0.15, rules=[QualityRule("symbols", "n_symbols / n_words", 0.95, 0.0)]
    )
    labels_df = labels(
        spark, [(row[0], int(row[0] < 1000)) for row in good_rows + bad_rows]
    )
    cutoffs_df = calibrate(
        count_signals(documents(spark, good_rows + bad_rows), policy), labels_df, policy
    )
    code, english = collect_rows(
        cutoffs_df,
        "stratum",
        "cutoffs.symbols",
        "good_rejected",
        "false_rejection_bound",
    )
    # A cutoff of 0.45 rejects 16 of the 200 good code documents; the next stricter cutoff rejects 36.
    assert exact_binomial_cdf(16, 200, 0.15) < 0.025 < exact_binomial_cdf(36, 200, 0.15)
    assert code[1:3] == (0.45, 16) and english[1:3] == (0.15, 0)
    assert max(code[3], english[3]) <= 0.15


def test_filter_keeps_rows_that_pass_quality_rules(spark):
    rows = (
        [(n, prose(n)) for n in range(100, 200)]
        + [(n, make_corrupted_prose(n)) for n in range(200, 220)]
        + EDGE_CASE_ROWS
    )
    edge_case_labels = [(None, 1), (4, None), (5, 7), (190, 0), (190, 1), (100, 1)]
    labels_df = labels(
        spark,
        [(n, 1) for n in range(100, 180)]
        + [(n, 0) for n in range(200, 210)]
        + edge_case_labels,
    )
    docs_df = documents(spark, rows)
    filtered_df = filter_by_quality(docs_df, labels_df)
    expected = sort_rows([n] for n in [*range(100, 200), None, None, 4, 4, 5, 5, 7])
    assert (
        collect_rows(evaluate_quality(docs_df, labels_df).where("kept"), "doc_id")
        == collect_rows(filtered_df, "doc_id")
        == expected
    )
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.exceptAll(docs_df).isEmpty()
    )
    assert not any(
        node in get_query_plan(filtered_df) for node in ("Python", "Arrow", "Pandas")
    )
    assert get_query_plan(filtered_df).count("regexp_extract_all") == 1


def test_each_rule_flags_only_its_own_violation(spark):
    # Deliberately corrupted texts that pass the base rules.
    violations = {
        "symbols_per_word": make_corrupted_prose(1),
        "capital_share": prose(2).upper(),
        "non_letter_share": " ".join(map(str, range(1000, 1060))),
        "duplicate_line_share": "\nHome\n".join(prose(3, 60, 2).split("\n")),
        "repeated_word_share": f"{prose(4, 12)} {prose(5, 70)} {prose(4, 12)}",
        "stutter_share": " ".join(f"{word} {word}" for word in prose(6).split()),
        "mean_word_length": prose(7, 200, 5).replace(" ", ""),
    }
    strict_cutoffs = {rule.name: rule.strict for rule in RULES}
    schema = "stratum string, cutoffs map<string, double>, false_rejection_bound double"
    counts_df = count_signals(
        documents(spark, enumerate([prose(0), *violations.values()]))
    )
    result_df = apply_cutoffs(
        counts_df, create_local_dataframe(spark, [("{}", strict_cutoffs, 0.0)], schema)
    ).where("NOT base_failed")
    assert collect_rows(result_df, "doc_id", "failed_rules") == list(
        enumerate([[], *([name] for name in violations)])
    )


def test_only_base_rules_apply_without_labels(spark):
    docs_df = documents(spark, [(1, make_corrupted_prose(1)), (2, "short")])
    assert collect_values(
        evaluate_quality(docs_df, labels(spark, [])).where("kept"), "doc_id"
    ) == [1]


def test_certified_strata_keep_good_and_reject_bad_sample_documents(spark, sample):
    report_df = queries.quality_verdicts(spark, sample)
    expected = [
        (doc_id, *brute_force.compute_base_counts(text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    assert collect_rows(report_df, "doc_id", *BASE_COUNTS, "base_failed") == sort_rows(
        expected
    )
    certified_df = report_df.where(
        "NOT base_failed AND false_rejection_bound IS NOT NULL"
    )
    labelled_df = certified_df.join(
        labels(spark, read_sample_rows("labels", "doc_id", "quality")), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.expr("avg(INT(kept))")).collect()
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.1
