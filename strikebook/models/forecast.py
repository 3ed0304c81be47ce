"""A pooled regression across all equities that forecasts next month's volatility.

Following Corsi's (2009) HAR model, it combines trailing weekly, monthly and half-yearly volatility. These are
estimated from mean absolute returns and the model is fitted in log space, so outliers don't dominate the fit.
"""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    ln,
    row_number,
    sqrt,
    struct,
    when,
)

from strikebook.market.closes import equity_date_window
from strikebook.settings import TRADING_DAYS_PER_YEAR

TRADING_DAYS_PER_MONTH = 20
FEWEST_PAST_RETURNS, FEWEST_LATER_RETURNS = 60, 10
_LOOKBACKS = (5, TRADING_DAYS_PER_MONTH, 120)
# Added to every volatility to avoid log(0), since a suspended equity has zero volatility.
_VOLATILITY_OFFSET = 0.05


def _annualised_volatility(mean_square: Column) -> Column:
    return sqrt(mean_square * TRADING_DAYS_PER_YEAR)


def _with_features(returns: DataFrame) -> DataFrame:
    """Add point-in-time columns: the running return count `seen`, the `naive` forecast and the `features`."""
    log_return = col("log_return")
    volatility_scale = math.sqrt(TRADING_DAYS_PER_YEAR * math.pi / 2)
    volatilities = (
        avg(F.abs(log_return)).over(equity_date_window().rowsBetween(1 - days, 0))
        * volatility_scale
        for days in _LOOKBACKS
    )
    return returns.withColumns(
        {
            "seen": row_number().over(equity_date_window()),
            "naive": _annualised_volatility(
                avg(log_return * log_return).over(
                    equity_date_window().rowsBetween(1 - TRADING_DAYS_PER_MONTH, 0)
                )
            ),
            "features": array(
                *(ln(volatility + _VOLATILITY_OFFSET) for volatility in volatilities)
            ),
        }
    )


def build_training_examples(returns: DataFrame, cutoff: date) -> DataFrame:
    """Build an example per equity and date with two months of history and one of future returns, all up to `cutoff`."""
    label_window = equity_date_window().rowsBetween(1, TRADING_DAYS_PER_MONTH)
    return (
        _with_features(returns.filter(col("price_date") <= cutoff))
        .withColumns(
            {
                "label": ln(
                    _annualised_volatility(
                        avg(F.pow("log_return", 2)).over(label_window)
                    )
                    + _VOLATILITY_OFFSET
                ),
                "ahead": count("*").over(label_window),
            }
        )
        .filter(
            (col("seen") >= FEWEST_PAST_RETURNS - TRADING_DAYS_PER_MONTH)
            & (col("ahead") == TRADING_DAYS_PER_MONTH)
        )
        .select(array_to_vector(col("features")).alias("features"), "label")
    )


def train(examples: DataFrame) -> LinearRegressionModel:
    """Fit least squares in one pass, with minimal regularisation to handle constant features."""
    return LinearRegression(solver="normal", regParam=1e-6).fit(examples)


def held_out(returns: DataFrame, cutoff: date) -> DataFrame:
    """Build the holdout set: each equity's features as of `cutoff` and its realised volatility afterwards.

    Equities with too few returns on either side of `cutoff` are excluded.
    """
    is_holdout = col("price_date") > cutoff
    return (
        _with_features(returns)
        .groupBy("equity")
        .agg(
            F.max(when(~is_holdout, struct("seen", "naive", "features"))).alias(
                "known"
            ),
            count_if(is_holdout).alias("later"),
            _annualised_volatility(avg(when(is_holdout, F.pow("log_return", 2)))).alias(
                "realised"
            ),
        )
        .filter(
            (col("known.seen") >= FEWEST_PAST_RETURNS)
            & (col("later") >= FEWEST_LATER_RETURNS)
        )
        .select(
            "equity",
            "realised",
            "known.naive",
            array_to_vector(col("known.features")).alias("features"),
        )
    )


def predict(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace `features` with `forecast`, rounded to remove floating-point noise from Spark's summation order."""
    forecast = F.round(greatest(exp("prediction") - _VOLATILITY_OFFSET, lit(0.0)), 8)
    return (
        model.transform(examples)
        .withColumn("forecast", forecast)
        .drop("features", "prediction")
    )
