"""Detect wash trading: deals that transfer money or inflate volume without transferring risk."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from strikebook.functions.dates import seconds_between
from strikebook.functions.numeric import is_finite
from strikebook.operators.ordering import GroupAggregator, apply_per_group
from strikebook.workspace import materialize


def find_round_trips(deals: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Find deals that sell an instrument back to the original seller within `window_minutes` of the purchase.

    Each deal is paired only with the latest preceding deal in the opposite direction, so frequent trading between two
    parties yields at most one row per deal. `contracts` is capped at the earlier deal's unreversed volume, and the row
    is dropped if none remains. `seller_gain` is the premium the seller received minus the premium it originally paid.
    """
    trades = deals.filter("buyer_id != seller_id AND volume > 0").selectExpr(
        "instrument_id",
        "least(buyer_id, seller_id) AS low",
        "greatest(buyer_id, seller_id) AS high",
        "buyer_id < seller_id AS low_buys",
        "traded_at",
        "deal_id",
        "volume",
        "premium",
    )
    paired_trades = apply_per_group(
        trades, ["instrument_id", "low", "high"], _with_last_opposite_trade
    )
    within_window = paired_trades.filter(
        f"traded_at <= earlier.traded_at + INTERVAL {window_minutes} MINUTES"
    )
    reversals = materialize(
        within_window.withColumn("earlier_id", col("earlier.deal_id"))
    )
    gain = col("premium") - col("earlier.premium")
    return apply_per_group(reversals, ["earlier_id"], _with_matched_contracts).select(
        "deal_id",
        "earlier_id",
        seconds_between("earlier.traded_at", "traded_at").alias("seconds_apart"),
        "contracts",
        when(is_finite(gain), gain).alias("seller_gain"),
    )


def _with_matched_contracts(
    reversals: DataFrame, purchases: GroupAggregator
) -> DataFrame:
    running_totals = purchases.running_sum(
        reversals, ["traded_at", "deal_id"], sold_back="volume"
    )
    matched_contracts = expr(
        "int(least(volume, greatest(earlier.volume - sold_back + volume, 0)))"
    )
    return running_totals.withColumn("contracts", matched_contracts).filter(
        "contracts > 0"
    )


def _with_last_opposite_trade(trades: DataFrame, pairs: GroupAggregator) -> DataFrame:
    trade = struct("traded_at", "deal_id", "volume", "premium")
    is_lower_id_buyer = col("low_buys")
    with_latest_buys = pairs.running_max(
        trades,
        ["traded_at", "deal_id"],
        low_bought=when(is_lower_id_buyer, trade),
        high_bought=when(~is_lower_id_buyer, trade),
    )
    return with_latest_buys.withColumn(
        "earlier", expr("IF(low_buys, high_bought, low_bought)")
    )
