"""Exact arithmetic on monetary amounts stored as doubles.

Sums use whole cents as 38-digit decimals, so their accuracy doesn't depend on row count or
partitioning. Conversions round half away from zero. Only results close to a half-cent boundary
are recomputed with decimals, because decimal division is much slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_cents_sql(amount: str) -> str:
    """Build SQL for the amount in cents, as a decimal that Spark sums with 38-digit precision."""
    return f"CAST({_cents_sql(amount)} AS DECIMAL(28, 0))"


def remainder_sql(amount: str) -> str:
    """Build SQL for the residual of :func:`whole_cents_sql`: fractional cents, or the amount on 64-bit overflow."""
    return f"(({amount}) - {_cents_sql(amount)} / 100)"


def amount_from_parts_sql(cents: str, remainder: str) -> str:
    """Build SQL that recombines sums of :func:`whole_cents_sql` and :func:`remainder_sql` into an amount."""
    return f"(DOUBLE({cents}) / 100 + round({remainder}, 10))"


def total(amount: str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.expr(_sum_sql(amount))


def sum_or_zero(amount: str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.expr(f"coalesce({_sum_sql(amount)}, 0D)")


def mean(amount: str) -> Column:
    """Average the non-null amounts, returning null if there are none."""
    return F.expr(f"try_divide({_sum_sql(amount)}, count({amount}))")


def convert(amount: str, rate: str) -> Column:
    """Return ``amount / rate`` rounded to the cent. The rate must be positive."""
    # Compute cents with integer division, because a decimal quotient would be rounded twice.
    divisor = f"try_cast({rate} AS DECIMAL(26, 16))"
    cents = f"(try_cast(abs({amount}) AS DECIMAL(23, 10)) * 200 + {divisor}) DIV {divisor} DIV 2"
    in_range = f"{rate} >= 1e-9 AND abs({amount}) < 1e13 * {rate}"
    return _round_to_cents(
        f"try_divide({amount}, {rate})",
        f"IF({in_range}, signum({amount}) * ({cents}) / 100, NULL)",
    )


def percent_of(amount: str, percent: str) -> Column:
    """Return ``amount * percent / 100`` rounded to the cent."""
    cents = f"round(try_cast({amount} AS DECIMAL(23, 8)) * try_cast({percent} AS DECIMAL(14, 10)))"
    return _round_to_cents(f"{amount} * {percent} / 100", f"DOUBLE({cents}) / 100")


def difference(left: str, right: str) -> Column:
    """Return ``left - right`` rounded to the cent."""
    return _round_to_cents(
        f"{left} - {right}",
        f"DOUBLE(round({_decimal_sql(left)} - {_decimal_sql(right)}, 2))",
    )


def exceeds_percent(amount: str, percent: int, limit: str) -> Column:
    """Check whether the amount is strictly greater than the given percentage of the limit."""
    excess = f"({amount} - {limit} * {percent} / 100)"
    exact_comparison = (
        f"{_decimal_sql(amount)} * 100 > {_decimal_sql(limit)} * {percent}"
    )
    return F.expr(
        f"coalesce(IF(abs({excess}) < 1, {exact_comparison}, NULL), {excess} > 0)"
    )


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to 2 decimals; null if ``denominator`` is 0."""
    return F.expr(
        f"IF(({denominator}) > 0, ((20000L * ({numerator}) + ({denominator})) DIV (2L * ({denominator}))) / 100, NULL)"
    )


def _cents_sql(amount: str) -> str:
    return f"coalesce(try_cast(rint(({amount}) * 100) AS BIGINT), 0)"


def _sum_sql(amount: str) -> str:
    return amount_from_parts_sql(
        f"sum({whole_cents_sql(amount)})", f"sum({remainder_sql(amount)})"
    )


def _decimal_sql(amount: str) -> str:
    return f"try_cast({amount} AS DECIMAL(28, 10))"


def _round_to_cents(estimate: str, exact: str) -> Column:
    """Round ``estimate`` if floating-point error can't affect the result; else use ``exact`` unless it overflows."""
    cents = f"(({estimate}) * 100)"
    is_safe_to_round = f"abs({cents} - rint({cents})) < 0.499 AND abs({cents}) < 1e12"
    # Adding zero turns -0.0 into 0.0.
    return F.expr(
        f"IF({is_safe_to_round}, rint({cents}) / 100, coalesce({exact}, round({estimate}, 2))) + 0D"
    )
