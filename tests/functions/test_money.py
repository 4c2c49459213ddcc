"""Tests for the money functions, using Python's exact fractions as the reference."""

import math
import random
from fractions import Fraction

import pytest

from ledgerlake.functions import money
from ledgerlake.sources.scratch import create_local_dataframe
from tests.builders import evaluate_expression

PAIR_SCHEMA = "a double, b double"


def exact(value: float) -> Fraction:
    return Fraction(repr(value))


def round_to_cents(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


def generate_amounts(count: int, decimals: int = 2) -> list[float]:
    rng = random.Random(count)
    return [
        rng.choice((1, -1)) * rng.randrange(10 ** rng.randint(1, 11)) / 10**decimals
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("function", "formula", "operands"),
    [
        (
            money.convert,
            lambda a, b: a / b,
            [1.0, 2.0, 0.8, 0.4, 1.6, 0.912345, 148.25, 15000.123456, 0.000125],
        ),
        (
            money.percent_of,
            lambda a, b: a * b / 100,
            [0.0, 0.5, 1.25, 2.5, 10.0, 0.035],
        ),
        (money.difference, lambda a, b: a - b, [0.0, 0.005, -19.995, 1234.56]),
    ],
    ids=["convert", "percent_of", "difference"],
)
def test_results_are_exact_and_round_half_away_from_zero(
    spark, function, formula, operands
):
    pairs = [
        (amount, operand) for amount in generate_amounts(1000) for operand in operands
    ]
    expected = [round_to_cents(formula(exact(a), exact(b))) for a, b in pairs]
    assert expected != [
        round(formula(a, b), 2) for a, b in pairs
    ], "floating point alone would pass this test"
    assert (
        evaluate_expression(spark, function("a", "b"), PAIR_SCHEMA, pairs) == expected
    )


@pytest.mark.parametrize(
    "function", [money.convert, money.percent_of, money.difference]
)
def test_nulls_propagate_and_large_amounts_do_not_overflow(spark, function):
    *null_results, large_result = evaluate_expression(
        spark, function("a", "b"), PAIR_SCHEMA, [(None, 1.0), (1.0, None), (1e30, 2.0)]
    )
    assert null_results == [None, None]
    assert large_result >= 1e28


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_and_mean_are_exact_regardless_of_partitioning(spark, partitions):
    values = generate_amounts(5000)
    df = create_local_dataframe(
        spark, [(value,) for value in [*values, None]], "a double"
    ).repartition(partitions)
    expected = float(sum(map(exact, values)))
    assert df.agg(money.total("a"), money.mean("a")).first() == (
        expected,
        expected / len(values),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_preserves_cents_when_partial_sums_exceed_double_precision(
    spark, partitions
):
    amount_expr = (
        "CASE WHEN id < 1000 THEN 9e11 WHEN id < 2000 THEN 0.01D ELSE -9e11 END AS a"
    )
    assert spark.range(3000, numPartitions=partitions).selectExpr(amount_expr).agg(
        money.total("a")
    ).first() == (10.0,)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.1, 0.2], 0.3),
        ([49999.995, 0.005], 50000.0),
        ([1e20, 0.07, -1e20], 0.07),
        ([1e308], 1e308),
        ([None], None),
    ],
)
def test_totals_handle_edge_case_amounts(spark, values, expected):
    df = create_local_dataframe(spark, [(value,) for value in values], "a double")
    assert df.agg(money.total("a"), money.sum_or_zero("a")).first() == (
        expected,
        expected or 0,
    )


def test_exceeds_percent_is_false_at_exact_threshold(spark):
    limits = [cents * 20 / 100 for cents in range(1, 500)]
    pairs = [
        (float(exact(limit) * Fraction(85, 100) + offset), limit)
        for limit in limits
        for offset in (0, exact(0.01))
    ]
    assert evaluate_expression(
        spark, money.exceeds_percent("a", 85, "b"), PAIR_SCHEMA, pairs
    ) == [False, True] * len(limits)


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    counts = [(1, 3), (2, 3), (1, 800), (201, 20000), (3, 2), (0, 0)]
    expected = [33.33, 66.67, 0.13, 1.01, 150.0, None]
    assert (
        evaluate_expression(
            spark, money.percentage("part", "whole"), "part int, whole int", counts
        )
        == expected
    )
