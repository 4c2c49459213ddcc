"""Forecast daily transaction counts per product category."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.scratch import materialize

# Exponential decay factors per week of age. Growth is a weaker signal than the level, so it decays more slowly.
WEEKLY_DECAY = 0.85
GROWTH_DECAY = 0.95

# Transaction count at which a category's weekday seasonality gets the same weight as the bank-wide prior.
PATTERN_PRIOR_WEIGHT = 2000


class _BankModel(NamedTuple):
    """Bank-wide trend and seasonality parameters.

    Ages are in weeks and growth is per week. ``day_scales`` correct for weekdays missing from the oldest week.
    """

    newest_week: int = 0
    total_weight: float = 1.0
    mean_age: float = 0.0
    growth: float = 0.0
    pattern: Sequence[float] = (1 / 7,) * 7
    day_scales: Sequence[float] = (1.0,) * 7


def forecast_daily_counts(
    fact_df: DataFrame, origin: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast daily transaction counts after ``origin`` for every category seen by that date.

    The forecast is the category's recent weekly level, extrapolated with bank-wide growth and
    distributed by weekday seasonality. Seasonality for small categories is shrunk towards the
    bank-wide pattern. Actual counts and a baseline from the last week of history are included for comparison.
    """
    valid_df = fact_df.filter(
        "product_category IS NOT NULL AND transaction_date IS NOT NULL"
    )
    day_offset = F.expr(f"datediff(transaction_date, DATE'{origin}') AS ahead")
    counts_df = materialize(valid_df.groupBy("product_category", day_offset).count())
    model = _fit_bank_model(counts_df.filter("ahead <= 0"))

    weight_sql = (
        f"IF(ahead <= 0, pow({WEEKLY_DECAY}, -ahead DIV 7 - {model.newest_week}), 0)"
    )
    weekday_sums = [
        f"sum(IF(pmod(ahead, 7) = {day}, count * {weight_sql}, 0)) * {model.day_scales[day]}D"
        for day in range(7)
    ]
    categories_df = counts_df.groupBy("product_category").agg(
        F.expr("min(ahead) AS first_seen"),
        F.expr(" + ".join(weekday_sums)).alias("weighted"),
        F.array(*map(F.expr, weekday_sums)).alias("by_day"),
        F.array(
            *(
                F.expr(f"sum(IF(ahead = {day}, count, 0))")
                for day in range(-6, horizon_days + 1)
            )
        ).alias("counts"),
    )
    horizon_df = categories_df.filter("first_seen <= 0").selectExpr(
        "*", f"explode(sequence(1, {horizon_days})) AS ahead"
    )
    share_sql = f"(by_day[ahead % 7] + {PATTERN_PRIOR_WEIGHT} * pattern[ahead % 7]) / (weighted + {PATTERN_PRIOR_WEIGHT})"
    trend_sql = (
        f"greatest(1 + {model.growth}D * ({model.mean_age}D + (ahead + 6) DIV 7), 0)"
    )
    return horizon_df.withColumn("pattern", F.lit(list(model.pattern))).selectExpr(
        "product_category",
        f"DATE'{origin}' + ahead AS forecast_date",
        "counts[ahead + 6] AS actual_txns",
        "counts[(ahead - 1) % 7] AS baseline_txns",
        f"weighted / {model.total_weight}D * {share_sql} * {trend_sql} AS forecast_txns",
    )


def _fit_bank_model(history_df: DataFrame) -> _BankModel:
    """Fit trend and weekday seasonality to the bank-wide daily totals.

    Only one row per day is collected to the driver. Weeks without transactions are treated as
    missing data, as are the days before the first transaction in the oldest week.
    """
    daily_totals = history_df.groupBy("ahead").sum("count").collect()
    if not daily_totals:
        return _BankModel()
    day_offsets, counts = np.array(daily_totals).T
    week_ages, week_indices = np.unique(-day_offsets // 7, return_inverse=True)
    count_matrix = np.zeros((len(week_ages), 7))
    count_matrix[week_indices, day_offsets % 7] = counts
    is_observed = -7 * week_ages[:, None] - (-np.arange(7) % 7) >= day_offsets.min()
    weights = WEEKLY_DECAY ** (week_ages - week_ages[0])
    day_scales = np.divide(
        weights.sum(),
        weights @ is_observed,
        out=np.zeros(7),
        where=is_observed.any(axis=0),
    )
    weekday_means = weights @ count_matrix * day_scales / weights.sum()
    pattern = weekday_means / weekday_means.sum()
    slope = 0.0
    coverage = np.maximum(is_observed @ pattern, 1e-9)
    if len(week_ages) >= 4:
        fit_weights = np.sqrt(GROWTH_DECAY ** (week_ages - week_ages[0]) * coverage)
        slope = np.polyfit(
            -week_ages, count_matrix.sum(axis=1) / coverage, 1, w=fit_weights
        )[0]
    mean_age = np.average(week_ages, weights=weights * coverage)
    return _BankModel(
        week_ages[0],
        weights.sum(),
        mean_age,
        slope / weekday_means.sum(),
        pattern.tolist(),
        day_scales.tolist(),
    )
