"""American option pricing with a Cox-Ross-Rubinstein (1979) binomial tree."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from strikebook.functions.vectorized import in_blocks, to_lists, to_numpy
from strikebook.pricing.implied import HIGHEST_VOLATILITY, LOWEST_VOLATILITY
from strikebook.pricing.values import CORRECTED_TODAY, filter_live_quotes
from strikebook.workspace import repartition_fixed

TREE_STEPS = 100
# At the minimum volatility and a rate of 1%, longer time steps would push the up probability above one.
_MAX_YEARS = 100


def _run_backward_induction(side, spot, strike, years, volatility, rate) -> np.ndarray:
    """Return the American and European value of each option. Intermediate arrays index tree nodes along axis 0."""
    step_years = years / TREE_STEPS
    up = np.exp(volatility * np.sqrt(step_years))
    growth = np.exp(rate * step_years)
    up_probability = (growth - 1 / up) / (up - 1 / up)
    up_weight = up_probability / growth
    down_weight = (1 - up_probability) / growth

    levels = np.arange(-TREE_STEPS, TREE_STEPS + 1)[:, None]
    payoff = np.maximum(side * (spot * up**levels - strike), 0)
    american = european = payoff[::2]
    for step in range(1, TREE_STEPS + 1):
        european = up_weight * european[1:] + down_weight * european[:-1]
        american = np.maximum(
            up_weight * american[1:] + down_weight * american[:-1], payoff[step:-step:2]
        )
    return np.column_stack([american[0], european[0]])


def _compute_tree_values(*columns: pa.Array) -> pa.Array:
    return to_lists(in_blocks(_run_backward_induction, *to_numpy(*columns)))


def compute_american_values(quotes: DataFrame) -> DataFrame:
    """Compute the American value and early exercise premium of each live option."""
    eligible = filter_live_quotes(quotes).filter(
        (col("years_today") > 0)
        & (col("years_today") <= _MAX_YEARS)
        & col("annual_volatility").between(LOWEST_VOLATILITY, HIGHEST_VOLATILITY)
    )
    tree_values = arrow_udf(_compute_tree_values, "array<double>")(
        expr(CORRECTED_TODAY.side),
        "price_today",
        "strike",
        "years_today",
        "annual_volatility",
        "rate",
    )
    return (
        repartition_fixed(eligible, "instrument_id")
        .select("instrument_id", tree_values.alias("tree"))
        .selectExpr(
            "instrument_id",
            "tree[0] AS american_value",
            "tree[0] - tree[1] AS early_exercise_premium",
        )
    )
