"""The binomial CDF and the Clopper-Pearson upper bound, as Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BISECTION_STEPS = 40


def binomial_cdf(successes: Column, trials: Column, rate: Column) -> Column:
    """Return P(X <= successes) for X ~ Binomial(trials, rate), with ``rate`` in (0, 1) and >= ``successes / trials``.

    Sums the PMF directly. Terms more than ``10 * sqrt(successes)`` below ``successes`` are under e^-50 times
    the last term and negligible in double precision. Skipping them keeps the sum short for any number of trials.
    """

    def pmf(k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return F.exp(log_coefficient + k * F.log(rate) + (trials - k) * F.log1p(-rate))

    k_values = F.sequence(
        F.greatest(F.lit(0), successes - F.ceil(10 * F.sqrt(successes)) - 10), successes
    )
    return F.aggregate(k_values, F.lit(0.0), lambda acc, k: acc + pmf(k))


def upper_confidence_bound(successes: Column, trials: Column, alpha: float) -> Column:
    """Return the one-sided Clopper-Pearson upper bound at significance level ``alpha``, which must be below 0.5."""

    def bisect_interval(interval: Column, _: Column) -> Column:
        midpoint = (interval[0] + interval[1]) / 2
        is_below_bound = binomial_cdf(successes, trials, midpoint) > alpha
        return F.when(is_below_bound, F.array(midpoint, interval[1])).otherwise(
            F.array(interval[0], midpoint)
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
        F.array(successes / trials, F.lit(1.0)),
        bisect_interval,
    )[1]


def _log_factorial(number: Column) -> Column:
    """Compute log(n!). Spark's factorial stops at 20, so larger values use Stirling's series (accurate to 12 digits)."""
    n = number.cast("double")
    series = (
        (n + 0.5) * F.log(n)
        - n
        + math.log(2 * math.pi) / 2
        + (1 / 12 - (1 / 360 - 1 / 1260 / n**2) / n**2) / n
    )
    return F.when(n <= 20, F.log(F.factorial(number.cast("int")))).otherwise(series)
