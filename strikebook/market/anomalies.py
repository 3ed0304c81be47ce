"""Detect closing price anomalies that distort volatility: jumps, stale prices and stock splits."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    ln,
    product,
    row_number,
    size,
    sort_array,
    stddev_samp,
    when,
)

from strikebook.functions.numeric import is_not_true
from strikebook.market.closes import (
    CLOSE_KEY,
    equity_date_window,
    returns,
    with_log_returns,
)
from strikebook.workspace import repartition_fixed

# Common split ratios, in new shares per old share. Reverse splits use the reciprocals.
SPLIT_RATIOS = (
    1.5,
    2.0,
    2.5,
    3.0,
    4.0,
    5.0,
    6.0,
    7.0,
    8.0,
    10.0,
    15.0,
    20.0,
    25.0,
    50.0,
    100.0,
)


def detect_price_jumps(
    closes: DataFrame,
    lookback: int = 20,
    num_stddevs: float = 5.0,
    min_abs_return: float = 0.01,
) -> DataFrame:
    """Find outliers relative to the previous `lookback` returns, and flag those the next return at least half reverses."""
    log_return = col("log_return")
    next_return = lead("log_return").over(equity_date_window())
    stats_df = returns(closes).withColumns(
        {
            "earlier": row_number().over(equity_date_window()) - 1,
            "usual_move": stddev_samp(log_return).over(
                equity_date_window().rowsBetween(-lookback, -1)
            ),
            "bounced_back": (log_return * next_return < 0)
            & (F.abs(next_return) >= F.abs(log_return) / 2),
        }
    )
    is_large = F.abs(log_return) > greatest(
        col("usual_move") * num_stddevs, lit(min_abs_return)
    )
    is_jump = (col("earlier") >= lookback) & is_large
    return stats_df.filter(is_jump).drop("earlier")


def detect_stale_prices(closes: DataFrame, min_run_length: int = 5) -> DataFrame:
    """Find runs of at least `min_run_length` consecutive closes with an identical price."""
    is_run_start = is_not_true(col("price") == lag("price").over(equity_date_window()))
    return (
        closes.withColumns(
            {
                "first_date": when(is_run_start, col("price_date")),
                "is_newest": lead("price_date").over(equity_date_window()).isNull(),
            }
        )
        .withColumn("first_date", F.max("first_date").over(equity_date_window()))
        .groupBy("equity", "first_date")
        .agg(
            F.max("price_date").alias("last_date"),
            F.max("price").alias("price"),
            count("*").alias("close_count"),
            bool_or("is_newest").alias("ongoing"),
        )
        .filter(col("close_count") >= min_run_length)
    )


def _median_of_closes(offsets: range) -> Column:
    """Return the median of the closes at the given row offsets, or null if fewer than three exist."""
    prices = sort_array(
        array_compact(
            array(
                *(
                    lead("price", offset).over(equity_date_window())
                    for offset in offsets
                )
            )
        )
    )
    return when(size(prices) >= 3, get(prices, floor(size(prices) / 2).cast("int")))


def adjust_closes_for_splits(closes: DataFrame, num_stddevs: float = 4.0) -> DataFrame:
    """Detect stock splits and adjust each close to the current share count.

    A price move is classified as a split if it matches a common ratio within the equity's daily noise, is much
    larger than that noise, and persists: the median of the five closes starting at the move must differ from the
    median of the previous five by roughly the same ratio. This excludes one or two bad ticks and their reversal,
    but means a split is only detected two closes after it occurs.

    `split_ratio` is the number of new shares per old share on the first close after a split, and null otherwise.
    """
    noise_window = equity_date_window().rowsBetween(-30, 30)
    is_large = F.abs("log_return") > math.log(SPLIT_RATIOS[0]) / 2
    # Normally distributed returns have a mean absolute value of 0.8 standard deviations. Exclude split-sized moves.
    noise_stddev = avg(when(~is_large, F.abs("log_return"))).over(noise_window) / 0.8
    ratio_errors = (
        f"struct(abs(abs(log_return) - ln({ratio}D)) AS miss, {ratio}D AS ratio)"
        for ratio in SPLIT_RATIOS
    )
    nearest_match = least(*map(expr, ratio_errors))
    stats_df = with_log_returns(repartition_fixed(closes, "equity")).withColumns(
        {
            "tolerance": greatest(noise_stddev * num_stddevs, lit(0.01)),
            "shift": when(
                is_large,
                ln(_median_of_closes(range(5)) / _median_of_closes(range(-5, 0))),
            ),
            "nearest": when(is_large, nearest_match),
        }
    )
    is_split = expr(
        "nearest.miss <= tolerance AND abs(log_return) > 2 * tolerance"
        " AND abs(shift * sign(log_return) - ln(nearest.ratio)) < ln(nearest.ratio) / 3"
    )
    ratio = when(is_split, expr("IF(log_return < 0, nearest.ratio, 1 / nearest.ratio)"))
    later_closes_window = (
        Window.partitionBy("equity")
        .orderBy(desc("price_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stats_df.select(*CLOSE_KEY, "price", ratio.alias("split_ratio"))
        .withColumn(
            "adjustment_factor",
            1 / coalesce(product("split_ratio").over(later_closes_window), lit(1.0)),
        )
        .withColumn("adjusted_price", col("price") * col("adjustment_factor"))
    )
