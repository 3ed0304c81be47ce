"""95% value at risk (VaR) by historical simulation, and its backtest."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if

from strikebook.book.positions import build_contract_legs, compute_open_positions
from strikebook.functions.arrays import array_of
from strikebook.functions.dates import utc_date
from strikebook.margin.calls import Book
from strikebook.market.closes import get_trading_dates, returns
from strikebook.market.volatility import build_daily_snapshots, build_market_snapshot
from strikebook.risk.replay import Replay, compute_replay_losses
from strikebook.settings import weekday_after
from strikebook.workspace import materialize

# At the 95% confidence level, one scenario in twenty falls in the tail.
_SCENARIOS_PER_TAIL_LOSS = 20


def _build_replays(
    history: DataFrame, days: Sequence[date], num_scenarios: int
) -> list[Replay]:
    """Build a replay per day, using the latest dates with returns as of that day and the next weekday as outcome."""
    dates = get_trading_dates(history)
    lookbacks = (
        (day, dates[: bisect_right(dates, day)][-num_scenarios:]) for day in days
    )
    return [
        Replay(
            day,
            weekday_after(day),
            window,
            math.ceil(len(window) / _SCENARIOS_PER_TAIL_LOSS),
        )
        for day, window in lookbacks
    ]


def compute_historical_var(book: Book, num_scenarios: int = 100) -> DataFrame:
    """Compute each counterparty's VaR, expected shortfall and worst loss from the last `num_scenarios` daily returns."""
    closes = materialize(book.closes)
    history = returns(closes)
    snapshot = build_market_snapshot(closes, book.valuation)
    holdings = compute_open_positions(book.deals).select(
        "cpty_id", "instrument_id", array("net_volume").alias("volumes")
    )
    replays = _build_replays(history, [book.valuation.today], num_scenarios)
    return compute_replay_losses(
        holdings, book.instruments, snapshot, history, replays, book.valuation.rate
    ).selectExpr(
        "cpty_id",
        "position_count",
        "array_min(worst) AS var_95",
        "aggregate(worst, 0D, (total, loss) -> total + loss) / size(worst) AS expected_shortfall",
        "array_max(worst) AS worst_loss",
    )


def _compute_daily_holdings(deals: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute each position's end-of-day net `volumes` for all `days` in a single aggregation over the deals."""
    trades = deals.withColumn("trade_date", utc_date("traded_at")).filter(
        col("trade_date") <= max(days)
    )
    volumes = array_of(
        f"sum(IF(trade_date <= DATE '{day}', contracts, 0))" for day in days
    )
    return (
        build_contract_legs(trades)
        .groupBy("cpty_id", "instrument_id")
        .agg(volumes.alias("volumes"))
    )


def backtest(
    book: Book, days: Sequence[date], num_scenarios: int = 100, tolerance: float = 0.01
) -> DataFrame:
    """Count, per counterparty, the weekdays in `days` on which the realised next-day loss exceeded that day's VaR.

    All days are processed together, so the deals are scanned once regardless of the number of days.
    """
    if not days:
        raise ValueError("there is no day to test")
    closes = materialize(book.closes)
    history = returns(closes)
    snapshots = build_daily_snapshots(closes, days, book.valuation.observations)
    holdings = _compute_daily_holdings(book.deals, days)
    replays = _build_replays(history, days, num_scenarios)
    return (
        compute_replay_losses(
            holdings, book.instruments, snapshots, history, replays, book.valuation.rate
        )
        .selectExpr("cpty_id", "realised - array_min(worst) AS excess")
        .groupBy("cpty_id")
        .agg(
            count("*").alias("tested_days"),
            count_if(col("excess") > tolerance).alias("breaches"),
            F.max("excess").alias("worst_excess"),
        )
    )
