"""Daily P&L ledger per counterparty from trade to expiry: premiums, payoffs and the value of open positions."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, lag, posexplode, struct

from strikebook.book.positions import build_contract_legs
from strikebook.functions.arrays import (
    array_of,
    compute_in_date_batches,
    collect_by_day,
)
from strikebook.functions.black_scholes import Option
from strikebook.functions.dates import date_array, utc_date, years_between
from strikebook.functions.numeric import is_finite, is_positive
from strikebook.margin.calls import Book
from strikebook.market.volatility import with_rolling_statistics
from strikebook.operators.joins import as_of_join, lookup_join
from strikebook.pricing.values import with_option_values
from strikebook.sources.schemas import TICKET
from strikebook.workspace import spill, repartition_fixed, task_count


def compute_daily_accounts(book: Book, days: Sequence[date]) -> DataFrame:
    """Compute cumulative cash, open value and profit per date in `days` and counterparty that has traded by then.

    Only includes deals with a finite premium, valid terms and a volatility for the underlying as of the trade date.
    Each instrument's daily values are stored in one array to avoid exploding deals into a row per day held.
    """
    history = with_rolling_statistics(book.closes, book.valuation.observations).filter(
        "annual_volatility IS NOT NULL"
    )
    history = history.selectExpr(
        "equity AS underlying", "price_date", "price AS spot", "annual_volatility"
    )
    history = spill(history)
    first_quote_dates = history.groupBy("underlying").agg(
        F.min("price_date").alias("quoted_from")
    )
    valid_instruments = book.instruments.filter(
        is_positive("strike") & is_positive("lot_size")
    )
    terms = valid_instruments.select(
        "instrument_id", "underlying", "call_put", "expiry", "strike", "lot_size"
    )
    quotes = history.select(
        "underlying", "price_date", struct("spot", "annual_volatility").alias("quote")
    )
    expiry_quotes = as_of_join(
        terms, quotes, "underlying", "expiry", valid_from="price_date"
    )
    instruments = spill(
        lookup_join(
            expiry_quotes.withColumnRenamed("quote", "last_quote"),
            first_quote_dates,
            "underlying",
        )
    )
    deals_with_premium = book.deals.filter(is_finite("premium"))
    trades = deals_with_premium.select(
        *TICKET, "premium", utc_date("traded_at").alias("trade_date")
    )

    balances = compute_in_date_batches(
        partial(
            _compute_daily_balances, trades, instruments, quotes, book.valuation.rate
        ),
        days,
    )
    previous_profit = lag("total_profit", default=0.0).over(
        Window.partitionBy("cpty_id").orderBy("ledger_date")
    )
    totals = balances.withColumn(
        "total_profit", expr("premium_cash + payoff_cash + open_value")
    )
    return totals.withColumn("day_profit", col("total_profit") - previous_profit)


def _get_daily_quotes(
    instruments: DataFrame, quotes: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return `spots` and `volatilities` arrays per underlying, using the latest quote as of each day."""
    date_spine = (
        instruments.select("underlying")
        .distinct()
        .withColumn("valuation_date", explode(date_array(days)))
    )
    return (
        as_of_join(
            date_spine, quotes, "underlying", "valuation_date", valid_from="price_date"
        )
        .groupBy("underlying")
        .agg(
            collect_by_day("quote.spot", days).alias("spots"),
            collect_by_day("quote.annual_volatility", days).alias("volatilities"),
        )
    )


def _compute_daily_option_values(
    instruments: DataFrame, quotes: DataFrame, rate: float, days: Sequence[date]
) -> DataFrame:
    """Compute each instrument's daily per-share `worth` array: model value before expiry, payoff from expiry onward.

    Instruments are exploded to one row per day only after the last shuffle, so those rows are never sorted or stored.
    """
    instrument_quotes = lookup_join(
        instruments, _get_daily_quotes(instruments, quotes, days), "underlying"
    )
    instrument_days = repartition_fixed(
        instrument_quotes, "instrument_id", instruments.count()
    ).select("*", posexplode(date_array(days)).alias("day", "valuation_date"))
    pricing_inputs = instrument_days.selectExpr(
        *instruments.columns,
        "valuation_date",
        "least(valuation_date, expiry) AS priced_on",
        "IF(expiry < valuation_date, last_quote.spot, spots[day]) AS spot",
        "IF(expiry < valuation_date, last_quote.annual_volatility, volatilities[day]) AS annual_volatility",
    )
    option_values = with_option_values(
        pricing_inputs.withColumn("years_left", years_between("priced_on", "expiry")),
        worth=Option("spot", "annual_volatility", "years_left", rate),
    )
    group_cols = ["instrument_id", "underlying", "expiry", "lot_size", "quoted_from"]
    return option_values.groupBy(*group_cols).agg(
        collect_by_day("worth", days).alias("worth")
    )


def _compute_daily_balances(
    trades: DataFrame,
    instruments: DataFrame,
    quotes: DataFrame,
    rate: float,
    days: Sequence[date],
) -> DataFrame:
    trades_to_date = trades.filter(col("trade_date") <= max(days))
    priced_trades = lookup_join(
        trades_to_date,
        spill(_compute_daily_option_values(instruments, quotes, rate, days)),
        "instrument_id",
    )
    # Limit the deals per task, since each task holds three sums per day and counterparty. Range partitioning by
    # underlying co-locates a counterparty's deals while still spreading a skewed instrument across partitions.
    num_partitions = task_count(trades.sparkSession, trades_to_date.count())
    partition_cols = ["underlying", "instrument_id", "buyer_id"]
    eligible_trades = priced_trades.filter("trade_date BETWEEN quoted_from AND expiry")
    legs = build_contract_legs(
        eligible_trades.repartitionByRange(num_partitions, *partition_cols)
    )

    def build_balance_expr(index: int, day: date) -> str:
        def build_sum_expr(per_share: str, condition: str = "true") -> str:
            return f"sum(IF(trade_date <= DATE '{day}' AND {condition}, contracts * lot_size * {per_share}, 0))"

        return f"""struct(
            DATE '{day}' AS ledger_date,
            {build_sum_expr("-premium")} AS premium_cash,
            {build_sum_expr(f"worth[{index}]", f"expiry <= DATE '{day}'")} AS payoff_cash,
            {build_sum_expr(f"worth[{index}]", f"expiry > DATE '{day}'")} AS open_value)"""

    daily_balances = array_of(
        build_balance_expr(index, day) for index, day in enumerate(days)
    )
    return (
        legs.groupBy("cpty_id")
        .agg(F.min("trade_date").alias("first_trade"), daily_balances.alias("by_day"))
        .select("cpty_id", "first_trade", inline("by_day"))
        .filter("ledger_date >= first_trade")
        .select("ledger_date", "cpty_id", "premium_cash", "payoff_cash", "open_value")
    )
