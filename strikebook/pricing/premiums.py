"""Comparison of traded premiums with model values and put-call parity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, when

from strikebook.functions.black_scholes import Option
from strikebook.functions.dates import utc_date, years_between
from strikebook.functions.numeric import is_finite, is_positive
from strikebook.market.volatility import with_rolling_statistics
from strikebook.operators.joins import as_of_join, lookup_join
from strikebook.pricing.values import with_option_values
from strikebook.settings import Valuation


def with_terms(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Join trades to their contract terms, keeping only instruments with a valid strike."""
    valid_instruments = instruments.filter(is_positive("strike"))
    terms = valid_instruments.select(
        "instrument_id", "underlying", "call_put", "expiry", "strike"
    )
    return lookup_join(trades, terms, "instrument_id", bound=instruments)


def with_spot(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Add the underlying's close on `trade_date` as `spot`, dropping trades with no matching close."""
    spots = closes.selectExpr(
        "equity AS underlying", "price_date AS trade_date", "price AS spot"
    )
    return lookup_join(trades, spots, ["underlying", "trade_date"])


def get_unexpired_trades(deals: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return deals traded before their expiry date, with contract terms and `years_left` as of the trade date."""
    trades = deals.select(
        "deal_id", "instrument_id", "premium", utc_date("traded_at").alias("trade_date")
    )
    return (
        with_terms(trades, instruments)
        .filter("expiry > trade_date")
        .withColumn("years_left", years_between("trade_date", "expiry"))
    )


def compute_trade_date_values(
    deals: DataFrame,
    instruments: DataFrame,
    closes: DataFrame,
    valuation: Valuation = Valuation(),
) -> DataFrame:
    """Compute each deal's model premium from the latest close as of its trade date, and the amount overpaid."""
    history = with_rolling_statistics(closes, valuation.observations).selectExpr(
        "equity AS underlying",
        "price_date AS spot_date",
        "price AS spot",
        "annual_volatility",
    )
    quoted = as_of_join(
        get_unexpired_trades(deals, instruments),
        history,
        "underlying",
        "trade_date",
        valid_from="spot_date",
    )
    valued = with_option_values(
        quoted.filter("annual_volatility IS NOT NULL"),
        model_premium=Option("spot", "annual_volatility", "years_left", valuation.rate),
    )
    overpaid = when(is_finite("premium"), col("premium") - col("model_premium"))
    return valued.select(
        "deal_id", "spot_date", "spot", "model_premium", overpaid.alias("overpaid")
    )


def compute_parity_gaps(
    deals: DataFrame,
    instruments: DataFrame,
    closes: DataFrame,
    rate: float = Valuation.rate,
) -> DataFrame:
    """Compute the daily put-call parity gap from volume-weighted premiums of calls and puts with matching terms."""
    trades = deals.filter((col("volume") > 0) & is_positive("premium")).select(
        "instrument_id", "volume", "premium", utc_date("traded_at").alias("trade_date")
    )

    def mean_premium(condition: str):
        return expr(
            f"sum(volume * premium) FILTER (WHERE {condition}) / sum(volume) FILTER (WHERE {condition})"
        )

    group_keys = ["underlying", "expiry", "strike", "trade_date"]
    pairs = (
        with_terms(trades, instruments)
        .filter("expiry >= trade_date")
        .groupBy(*group_keys)
        .agg(
            mean_premium("call_put != 'P'").alias("call_premium"),
            mean_premium("call_put = 'P'").alias("put_premium"),
        )
        .filter("call_premium IS NOT NULL AND put_premium IS NOT NULL")
    )
    discounted_strike = col("strike") * exp(
        years_between("trade_date", "expiry") * -rate
    )
    gap = expr("call_premium - put_premium - spot") + discounted_strike
    return with_spot(pairs, closes).select(
        *group_keys, "call_premium", "put_premium", gap.alias("parity_gap")
    )
