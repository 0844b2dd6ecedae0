"""Forecast daily approach counts to check load volumes more precisely than a fixed minimum can.

Spark aggregates the history to daily counts. The model is fitted to all of these counts,
which amount to a few hundred values per year regardless of warehouse size.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import DateType, DoubleType

from nearpass.days import DayRange
from nearpass.operators.versions import (
    filter_by_approach_dates,
    count_current_rows_by_date,
)
from nearpass.schemas import DATE, build_schema
from nearpass.sources.literal import create_literal_df

# Objects are discovered on dark nights, so counts follow the lunar cycle.
_LUNAR_MONTH_DAYS = 29.530588
_DECAY_SCALES_DAYS = (np.inf, 365, 120, 40)
_PENALTIES = (1_000, 10, 0.1)
_N_BACKTESTS = 3
_IRLS_ITERATIONS = 30
_SCHEMA = build_schema(close_approach_date=DateType(), expected=DoubleType())


def forecast_counts(history: DataFrame, days: DayRange) -> DataFrame:
    """Return the actual and ``expected`` count for each of ``days``, forecast from the days before the range.

    Days without rows are treated as outages, not zeros, and excluded from training. All other days are used.
    The recency decay and regularization strength are selected by backtesting on the latest periods.
    """
    past_counts = sorted(
        count_current_rows_by_date(history.filter(col(DATE) < days.start)).collect()
    )
    train_days = np.array(
        [(day - days.start).days for day, _ in past_counts], dtype=float
    )
    counts = np.array([count for _, count in past_counts], dtype=float)
    forecast_days = np.arange(len(days), dtype=float)
    best_params = min(
        product(_DECAY_SCALES_DAYS, _PENALTIES),
        key=lambda params: _backtest(train_days, counts, len(days), *params),
    )
    expected = (
        _extrapolate(train_days, counts, forecast_days, *best_params)
        if past_counts
        else 0 * forecast_days
    )
    actual_counts = count_current_rows_by_date(filter_by_approach_dates(history, days))
    return (
        create_literal_df(history.sparkSession, zip(days, expected.tolist()), _SCHEMA)
        .join(broadcast(actual_counts), DATE, "left")
        .select(DATE, coalesce("n_current", lit(0)).alias("n_current"), "expected")
    )


def _backtest(
    days: np.ndarray,
    counts: np.ndarray,
    horizon: int,
    decay_scale: float,
    penalty: float,
) -> float:
    """Return the total absolute forecast error over the latest holdout periods."""
    error = 0.0
    for cutoff in -horizon * np.arange(1, _N_BACKTESTS + 1):
        train_mask = days < cutoff
        test_mask = (days >= cutoff) & (days < cutoff + horizon)
        if train_mask.any():
            expected = _extrapolate(
                days[train_mask],
                counts[train_mask],
                days[test_mask],
                decay_scale,
                penalty,
            )
            error += np.abs(expected - counts[test_mask]).sum()
    return error


def _extrapolate(
    days: np.ndarray,
    counts: np.ndarray,
    forecast_days: np.ndarray,
    decay_scale: float,
    penalty: float,
) -> np.ndarray:
    """Forecast exponential trend times lunar seasonality, fitted by least absolute deviations to resist outliers.

    An observation ``decay_scale`` days old has a quarter of the latest one's weight; weights never reach zero.
    ``penalty`` regularizes trend and seasonality, so a short history yields a flat forecast.
    """

    def build_design_matrix(t: np.ndarray) -> np.ndarray:
        phase = 2 * np.pi * t / _LUNAR_MONTH_DAYS
        return np.column_stack(
            [np.ones_like(t), (t - days[-1]) / 365, np.sin(phase), np.cos(phase)]
        )

    design = build_design_matrix(days)
    target = np.log(counts)
    weights = recency = (1 + (days[-1] - days) / decay_scale) ** -2
    for _ in range(_IRLS_ITERATIONS):
        weighted = design.T * weights
        coefficients = np.linalg.solve(
            weighted @ design + penalty * np.diag([0, 1, 1, 1]), weighted @ target
        )
        weights = recency / np.hypot(target - design @ coefficients, 0.05)
    return np.exp(
        np.minimum(build_design_matrix(forecast_days) @ coefficients, target.max() + 1)
    )
