"""Sensitivities and stress losses of open positions under price and volatility shocks."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    count,
    expr,
    greatest,
    lit,
    try_divide,
)

from strikebook.book.positions import compute_open_positions
from strikebook.functions.arrays import sum_arrays
from strikebook.functions.numeric import is_positive
from strikebook.functions.vectorized import in_blocks, option_value, to_lists, to_numpy
from strikebook.margin.calls import Book
from strikebook.operators.joins import lookup_join
from strikebook.pricing.values import CORRECTED_TODAY, filter_live_quotes, with_greeks
from strikebook.workspace import repartition_fixed

SPOT_SHOCKS = (0.85, 0.9, 0.95, 1.0, 1.05, 1.1, 1.15)
VOLATILITY_SHOCKS = (0.75, 1.0, 1.25)
# Each scenario is a (spot multiplier, volatility multiplier) pair applied to every underlying.
MARGIN_SCENARIOS = tuple(product(SPOT_SHOCKS, VOLATILITY_SHOCKS))


def compute_contract_losses(
    quotes: DataFrame, scenarios: Sequence[tuple[float, float]]
) -> DataFrame:
    """Return the underlying and per-contract scenario `losses` of each live instrument with a valid lot size."""
    spot_factors, volatility_factors = np.array(scenarios).T

    def revalue(lot_size, side, spot, strike, deviation):
        shocked_value = option_value(
            side, spot * spot_factors, strike, deviation * volatility_factors
        )
        return lot_size * (option_value(side, spot, strike, deviation) - shocked_value)

    @arrow_udf("array<double>")
    def compute_losses(*columns: pa.Array) -> pa.Array:
        return to_lists(
            in_blocks(
                revalue, *(column[:, None] for column in to_numpy(*columns)), rows=1024
            )
        )

    option = CORRECTED_TODAY
    inputs = map(
        expr,
        [
            "lot_size",
            option.side,
            option.spot,
            option.discounted_strike,
            option.deviation,
        ],
    )
    contracts = repartition_fixed(
        filter_live_quotes(quotes).filter(is_positive("lot_size")), "instrument_id"
    )
    return contracts.select(
        "instrument_id", "underlying", compute_losses(*inputs).alias("losses")
    )


def stress_portfolios(
    book: Book, scenarios: Sequence[tuple[float, float]]
) -> DataFrame:
    """Compute each counterparty's scenario `losses` and `initial_margin`, the sum of its worst losses per underlying.

    Each instrument is revalued once, and its losses are joined to positions as a single array.
    """
    return (
        lookup_join(
            compute_open_positions(book.deals),
            compute_contract_losses(book.quotes, scenarios),
            "instrument_id",
        )
        .groupBy("cpty_id", "underlying")
        .agg(sum_arrays("losses", len(scenarios), weight="net_volume").alias("losses"))
        .groupBy("cpty_id")
        .agg(
            count("*").alias("underlying_count"),
            expr("sum(greatest(array_max(losses), 0))").alias("initial_margin"),
            sum_arrays("losses", len(scenarios)).alias("losses"),
        )
    )


def compute_stress_margin(
    book: Book, scenarios: Sequence[tuple[float, float]] = MARGIN_SCENARIOS
) -> DataFrame:
    """Compute each counterparty's worst loss over a grid of price and volatility shocks.

    `initial_margin` uses the worst scenario per underlying; `joint_loss` applies one scenario to all underlyings.
    """
    joint_loss = greatest(array_max("losses"), lit(0.0))
    return (
        stress_portfolios(book, scenarios)
        .withColumn("joint_loss", joint_loss)
        .drop("losses")
    )


def compute_portfolio_greeks(book: Book) -> DataFrame:
    """Aggregate the Greeks of open positions by counterparty and underlying. `delta` is in shares."""
    greeks = ["delta", "gamma", "vega", "theta"]
    contract_greeks = (
        with_greeks(book.quotes)
        .filter(is_positive("lot_size"))
        .selectExpr(
            "instrument_id",
            "underlying",
            *(f"lot_size * {name} AS {name}" for name in greeks),
            "lot_size * delta * price_today AS cash_delta",
        )
    )
    totals = (
        F.sum(col("net_volume") * col(name)).alias(name)
        for name in [*greeks, "cash_delta"]
    )
    return (
        lookup_join(
            compute_open_positions(book.deals),
            contract_greeks,
            "instrument_id",
            bound=book.instruments,
        )
        .groupBy("cpty_id", "underlying")
        .agg(count("*").alias("position_count"), *totals)
    )


def days_to_hedge(
    greeks: DataFrame, volumes: DataFrame, participation_rate: float = 0.25
) -> DataFrame:
    """Estimate the days needed to hedge each `delta`, trading at most `participation_rate` of daily share volume.

    Margin assumes that a defaulter's risk is closed out within a day or two. If the underlying has no delivered
    prices or no trading volume, that assumption is in doubt: the estimate is null and `reason` gives the cause.
    """
    days = try_divide(F.abs("delta"), col("daily_volume") * participation_rate)
    reason = expr(
        "CASE WHEN daily_volume IS NULL THEN 'no_prices' WHEN daily_volume = 0 THEN 'no_trades' END"
    )
    return lookup_join(
        greeks, volumes.withColumnRenamed("equity", "underlying"), "underlying", "left"
    ).select(
        "cpty_id",
        "underlying",
        "delta",
        "daily_volume",
        days.alias("days_to_hedge"),
        reason.alias("reason"),
    )
