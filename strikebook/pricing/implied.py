"""Implied volatilities of traded premiums, and a fitted volatility surface per underlying."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    covar_pop,
    expr,
    var_pop,
    when,
)

from strikebook.functions.black_scholes import Option
from strikebook.functions.numeric import is_positive, has_multiple_values
from strikebook.functions.vectorized import (
    normal_pdf,
    option_value,
    to_lists,
    to_matrix,
    to_numpy,
)
from strikebook.operators.projection import with_columns_no_pushdown
from strikebook.pricing.premiums import get_unexpired_trades, with_spot
from strikebook.settings import Valuation

LOWEST_VOLATILITY, HIGHEST_VOLATILITY = 0.01, 5.0
# Implied volatility is ill-conditioned when the premium is this close to the option value at either bound.
_BOUND_TOLERANCE = 1e-6
_SOLVER_TOLERANCE = 1e-12
_NEWTON_STEPS = 25

_SURFACE_TERMS = {
    "skew": "log_moneyness",
    "smile": "pow(log_moneyness, 2)",
    "term_slope": "sqrt(years_left)",
}


def _solve_volatility(*columns: pa.Array) -> pa.Array:
    """Solve with Newton's method, falling back to bisection if a step leaves the bracket or convergence is slow."""
    side, spot, strike, years, premium = to_numpy(*columns)
    sqrt_years = np.sqrt(years)
    low = np.full(len(spot), LOWEST_VOLATILITY)
    high = np.full(len(spot), HIGHEST_VOLATILITY)
    min_premium, max_premium = (
        option_value(side, spot, strike, bound * sqrt_years) for bound in (low, high)
    )
    solvable = (premium - min_premium > _BOUND_TOLERANCE) & (
        max_premium - premium > _BOUND_TOLERANCE
    )

    moneyness = np.log(spot / strike)
    # Starting at the inflection point makes Newton's method converge monotonically (Manaster and Koehler, 1982).
    guess = np.clip(np.sqrt(2 * np.abs(moneyness) / years), low, high)
    rows, iteration = np.flatnonzero(solvable), 0
    while len(rows):
        current = guess[rows]
        deviation = guess[rows] * sqrt_years[rows]
        error = (
            option_value(side[rows], spot[rows], strike[rows], deviation)
            - premium[rows]
        )
        low[rows], high[rows] = np.where(error < 0, current, low[rows]), np.where(
            error < 0, high[rows], current
        )
        density = normal_pdf(moneyness[rows] / deviation + deviation / 2)
        with np.errstate(all="ignore"):
            newton = current - error / (spot[rows] * density * sqrt_years[rows])
        use_newton = (
            (newton >= low[rows]) & (newton <= high[rows]) & (iteration < _NEWTON_STEPS)
        )
        guess[rows] = np.where(use_newton, newton, (low[rows] + high[rows]) / 2)
        rows = rows[np.abs(guess[rows] - current) > _SOLVER_TOLERANCE]
        iteration = iteration + 1
    return pa.array(guess, mask=~solvable)


def compute_implied_volatilities(
    deals: DataFrame,
    instruments: DataFrame,
    closes: DataFrame,
    rate: float = Valuation.rate,
) -> DataFrame:
    """Compute each deal's Black-Scholes implied volatility, or null if there is no solution between 1% and 500%."""
    trades = with_spot(
        get_unexpired_trades(deals.filter(is_positive("premium")), instruments), closes
    )
    option = Option("spot", "implied_vol", "years_left", rate)
    implied_vol = arrow_udf(_solve_volatility, "double")(
        expr(option.side),
        "spot",
        expr(option.discounted_strike),
        "years_left",
        "premium",
    )
    return with_columns_no_pushdown(trades, implied_vol=implied_vol).selectExpr(
        "deal_id",
        "underlying",
        "years_left",
        "ln(strike / spot) AS log_moneyness",
        "implied_vol",
    )


def _solve_slopes(covariances: pa.Array, targets: pa.Array) -> pa.Array:
    """Solve each row's normal equations, using the minimum-norm solution when the terms are collinear."""
    rhs = to_matrix(targets)
    lhs = to_matrix(covariances).reshape(len(rhs), rhs.shape[1], rhs.shape[1])
    stddev = np.sqrt(np.einsum("nii->ni", lhs))
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    inverse = np.linalg.pinv(
        lhs * scale[:, :, None] * scale[:, None, :], rcond=1e-12, hermitian=True
    )
    return to_lists(np.einsum("nij,nj->ni", inverse, rhs * scale) * scale)


def fit_surfaces(implied_vols: DataFrame, min_points: int = 30) -> DataFrame:
    """Fit `base + skew * m + smile * m^2 + term_slope * sqrt(years)` per underlying by least squares.

    A single aggregation reduces each underlying's deals to means and covariances, so Python only has to
    solve one 3x3 system per underlying.
    """
    terms = list(_SURFACE_TERMS)

    def covariance(x: str, y: str):
        return when(
            has_multiple_values(x) & has_multiple_values(y), covar_pop(*sorted([x, y]))
        ).otherwise(0.0)

    moments = (
        implied_vols.filter("implied_vol IS NOT NULL")
        .withColumns({name: expr(term) for name, term in _SURFACE_TERMS.items()})
        .groupBy("underlying")
        .agg(
            count("*").alias("point_count"),
            avg("implied_vol").alias("mean"),
            var_pop("implied_vol").alias("variance"),
            array(*map(avg, terms)).alias("means"),
            array(*(covariance(x, y) for x, y in product(terms, terms))).alias(
                "covariances"
            ),
            array(*(covariance(x, "implied_vol") for x in terms)).alias("targets"),
        )
        .filter(col("point_count") >= min_points)
    )

    def dot_with_slopes(vector: str) -> str:
        return " + ".join(
            f"slopes[{index}] * {vector}[{index}]" for index in range(len(terms))
        )

    slopes = arrow_udf(_solve_slopes, "array<double>")("covariances", "targets")
    return moments.withColumn("slopes", slopes).selectExpr(
        "underlying",
        "point_count",
        f"mean - ({dot_with_slopes('means')}) AS base",
        *(f"slopes[{index}] AS {name}" for index, name in enumerate(terms)),
        f"sqrt(greatest(0D, variance - ({dot_with_slopes('targets')}))) AS rmse",
    )
