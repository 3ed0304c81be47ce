"""A GARCH(1,1) model per equity, with its long-run variance fixed at the mean squared return."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from strikebook.functions.vectorized import in_blocks, to_lists, to_matrix
from strikebook.settings import TRADING_DAYS_PER_YEAR

MAX_PERSISTENCE = 0.99
_COARSE_GRID = (
    np.array([(alpha, beta) for alpha in range(20) for beta in range(20 - alpha)])
    * 0.05
)
_NEIGHBOUR_OFFSETS = np.array(
    [(alpha, beta) for alpha in range(-4, 5) for beta in range(-4, 5)]
)
_FINE_SPACINGS = (0.01, 0.002)


def _select_best_candidate(squares: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the maximum-likelihood (alpha, beta, log likelihood, next variance) for each row of squared returns."""
    alpha = candidates[..., 0]
    beta = candidates[..., 1]
    variance = long_run_variance = squares.mean(axis=1, keepdims=True) * np.ones_like(
        alpha
    )
    omega = (1 - alpha - beta) * long_run_variance
    log_likelihood = 0.0
    for squared_return in squares.T[:, :, None]:
        log_likelihood = log_likelihood - 0.5 * (
            np.log(variance) + squared_return / variance
        )
        variance = omega + alpha * squared_return + beta * variance
    fits = np.stack(np.broadcast_arrays(alpha, beta, log_likelihood, variance), axis=-1)
    return fits[np.arange(len(fits)), log_likelihood.argmax(axis=1)]


def _grid_search(squares: np.ndarray) -> np.ndarray:
    """Run a coarse-to-fine grid search, since the likelihood often has several local maxima."""
    best = _select_best_candidate(squares, _COARSE_GRID)
    for spacing in _FINE_SPACINGS:
        centre = best[:, None, :2]
        neighbours = np.maximum(centre + _NEIGHBOUR_OFFSETS * spacing, 0).round(6)
        best = _select_best_candidate(
            squares,
            np.where(
                neighbours.sum(axis=2, keepdims=True) <= MAX_PERSISTENCE,
                neighbours,
                centre,
            ),
        )
    return best


def _fit(histories: pa.Array) -> pa.Array:
    lengths = histories.value_lengths().to_numpy()
    fits = np.empty((len(histories), 4))
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        fits[indices] = in_blocks(
            _grid_search, to_matrix(histories.take(indices)) ** 2, rows=64
        )
    return to_lists(fits)


def fit_garch(returns: DataFrame, min_returns: int = 60) -> DataFrame:
    """Estimate each equity's parameters by maximum likelihood and forecast its next-day annualised volatility."""
    histories = (
        returns.groupBy("equity")
        .agg(
            count("*").alias("return_count"),
            bool_or(col("log_return") != 0).alias("moves"),
            sort_array(collect_list(struct("price_date", "log_return")))[
                "log_return"
            ].alias("history"),
        )
        .filter(col("moves") & (col("return_count") >= min_returns))
    )
    return histories.withColumn(
        "fit", arrow_udf(_fit, "array<double>")("history")
    ).selectExpr(
        "equity",
        "return_count",
        "fit[0] AS alpha",
        "fit[1] AS beta",
        "fit[2] AS log_likelihood",
        f"sqrt({TRADING_DAYS_PER_YEAR} * fit[3]) AS next_volatility",
    )
