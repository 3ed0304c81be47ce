"""Volatility measures and the market snapshot used for option valuation.

Two measures are computed. The standard margin call uses the standard deviation of an equity's price
levels; the corrected call and the risk metrics use the annualised standard deviation of its log returns.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    last,
    lead,
    lit,
    ln,
    row_number,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    weekday,
    when,
)

from strikebook.functions.dates import previous_weekday
from strikebook.functions.moments import moments_sql, pooled_sum_of_squares_sql
from strikebook.functions.numeric import zero_if_null, has_multiple_values
from strikebook.market.closes import (
    CLOSE_KEY,
    equity_date_window,
    get_latest_closes,
    returns,
    with_log_returns,
)
from strikebook.settings import TRADING_DAYS_PER_YEAR, Valuation
from strikebook.workspace import repartition_fixed

_ANNUALISATION_FACTOR = math.sqrt(TRADING_DAYS_PER_YEAR)


def level_volatility() -> Column:
    """Return an aggregate for the population standard deviation of `price`, exactly 0 for a constant price."""
    return when(has_multiple_values("price"), stddev_pop("price")).otherwise(0.0)


def compute_window_statistics(
    closes: DataFrame, valuation: Valuation = Valuation()
) -> DataFrame:
    """Compute both volatility measures over each equity's latest closes.

    The result includes the prices on the current and previous valuation dates, null where missing.
    """

    def price_on(day: date) -> Column:
        return F.max(when(col("price_date") == day, col("price")))

    # Use lead() over the descending order that ranked the closes to avoid a second sort.
    previous_price = lead("price").over(
        Window.partitionBy("equity").orderBy(desc("price_date"))
    )
    return (
        get_latest_closes(closes, valuation.observations)
        .withColumn("log_return", ln(col("price") / previous_price))
        .groupBy("equity")
        .agg(
            level_volatility().alias("volatility"),
            (stddev_samp("log_return") * _ANNUALISATION_FACTOR).alias(
                "annual_volatility"
            ),
            price_on(valuation.today).alias("price_today"),
            price_on(valuation.yesterday).alias("price_yesterday"),
            count("*").alias("observations"),
            count("log_return").alias("return_count"),
            F.min("price_date").alias("window_start"),
            F.max("price_date").alias("last_date"),
        )
    )


def build_market_snapshot(
    closes: DataFrame, valuation: Valuation = Valuation()
) -> DataFrame:
    """Return window statistics for equities with a close on both valuation dates, adding the dates as columns."""
    return (
        compute_window_statistics(closes, valuation)
        .filter("price_today IS NOT NULL AND price_yesterday IS NOT NULL")
        .withColumns(
            {
                "valuation_date": lit(valuation.today),
                "previous_date": lit(valuation.yesterday),
            }
        )
    )


def with_rolling_statistics(
    closes: DataFrame,
    window_size: int = Valuation.observations,
    most_rows: int | None = None,
) -> DataFrame:
    """Add rolling `observations`, `level_volatility` and `annual_volatility` columns to each close.

    Spark re-aggregates a sliding frame for every row. To avoid that, each price history is split into blocks of
    `window_size - 1` closes. Every window is then a suffix of one block plus a prefix of the next, both of which
    are running aggregates, so the cost per row is independent of the window size.

    `most_rows` is an upper bound on the input row count and determines the number of partitions. If omitted,
    `closes` is evaluated an extra time to count its rows.
    """
    block_size = window_size - 1
    suffix_window = "PARTITION BY equity, block ORDER BY price_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    prefix_window = (
        "PARTITION BY equity, block ORDER BY price_date ROWS UNBOUNDED PRECEDING"
    )
    equity_window = "PARTITION BY equity ORDER BY block, price_date"
    return (
        with_log_returns(
            repartition_fixed(
                closes, "equity", closes.count() if most_rows is None else most_rows
            )
        )
        .withColumn("earlier", row_number().over(equity_date_window()) - 1)
        .selectExpr(
            "*",
            f"earlier div {block_size} AS block",
            f"least(earlier, {block_size}L) + 1 AS observations",
        )
        .selectExpr(
            "*",
            f"{moments_sql('price', f'{suffix_window} CURRENT ROW')} AS prices_on",
            # Exclude the return on the window's first close, which depends on a price outside the window.
            f"{moments_sql('log_return', f'{suffix_window} 1 PRECEDING')} AS returns_on",
        )
        .selectExpr(
            "*",
            f"{moments_sql('price', prefix_window)} AS late_prices",
            f"{moments_sql('log_return', prefix_window)} AS late_returns",
            f"lag(prices_on, {block_size}) OVER ({equity_window}) AS early_prices",
            f"lag(returns_on, {block_size}) OVER ({equity_window}) AS early_returns",
        )
        .selectExpr(
            *closes.columns,
            "observations",
            f"sqrt({pooled_sum_of_squares_sql('early_prices', 'late_prices')} / observations) AS level_volatility",
            f"sqrt(try_divide({pooled_sum_of_squares_sql('early_returns', 'late_returns')}, observations - 2))"
            f" * {_ANNUALISATION_FACTOR}D AS annual_volatility",
        )
    )


def build_daily_snapshots(
    closes: DataFrame,
    dates: Sequence[date],
    window_size: int = Valuation.observations,
    most_rows: int | None = None,
) -> DataFrame:
    """Build a market snapshot for each weekday in `dates` as `valuation_date`, paired with the previous weekday.

    For `most_rows`, see `with_rolling_statistics`.
    """
    # Look back up to three rows, since weekend closes may fall between a Friday and the following Monday.
    lookback_window = equity_date_window().rowsBetween(-min(3, window_size - 1), -1)
    weekday_close = when(weekday("price_date") < 5, struct("price_date", "price"))
    return (
        with_rolling_statistics(
            closes.filter(col("price_date") <= max(dates)), window_size, most_rows
        )
        .withColumn(
            "previous", last(weekday_close, ignorenulls=True).over(lookback_window)
        )
        .filter(
            col("price_date").isin(*dates)
            & (col("previous.price_date") == previous_weekday("price_date"))
        )
        .selectExpr(
            "equity",
            "price_date AS valuation_date",
            "previous.price_date AS previous_date",
            "level_volatility AS volatility",
            "annual_volatility",
            "price AS price_today",
            "previous.price AS price_yesterday",
        )
    )


def compute_ewma_volatility(closes: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute annualised EWMA volatility at each return, seeding the variance with the first squared return.

    The recursion unrolls to decay^n times a running sum of squared returns weighted by decay^-i, which a
    window function computes. To avoid overflowing a double, the exponent resets after each long block of
    returns. Blocks older than the previous one are dropped, as their weights have decayed below 1e-200.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_size = math.ceil(-200 / math.log10(decay))
    current_block = (
        Window.partitionBy("equity", "block")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_block = Window.partitionBy("equity").orderBy("block").rangeBetween(-1, -1)
    weighted_sum = (
        F.sum("term").over(current_block)
        + zero_if_null(F.sum("term").over(previous_block)) * decay**block_size
    )
    variance = F.pow(lit(decay), "step") * weighted_sum
    return (
        returns(closes)
        .withColumn("position", row_number().over(equity_date_window()) - 1)
        .selectExpr(
            "*",
            f"position div {block_size} AS block",
            f"position % {block_size} AS step",
        )
        .selectExpr(
            "*",
            f"IF(position = 0, 1D, {1 - decay}D) * pow(log_return, 2) * pow({decay}D, -step) AS term",
        )
        .select(
            *CLOSE_KEY,
            "log_return",
            sqrt(variance * TRADING_DAYS_PER_YEAR).alias("annual_volatility"),
        )
    )
