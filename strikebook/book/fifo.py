"""Realised profit using first-in, first-out (FIFO) matching of buys and sells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strikebook.book.positions import BUYS, SELLS, explode_legs
from strikebook.functions.numeric import is_finite, is_positive
from strikebook.operators.joins import lookup_join
from strikebook.operators.ordering import GroupAggregator, apply_per_group

_POSITION_KEY = ["instrument_id", "cpty_id"]


def realised_profit(deals: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute matched volume, realised profit and the remaining open position per counterparty and instrument."""
    trades = explode_legs(
        deals.filter(
            expr("buyer_id != seller_id AND volume > 0") & is_finite("premium")
        )
    )
    trades = trades.select(
        *_POSITION_KEY, "side", "traded_at", "deal_id", "volume", "premium"
    )
    lot_sizes = instruments.filter(is_positive("lot_size")).select(
        "instrument_id", "lot_size"
    )
    return lookup_join(
        apply_per_group(trades, _POSITION_KEY, _match_fifo),
        lot_sizes,
        "instrument_id",
        bound=instruments,
    ).selectExpr(
        "cpty_id",
        "instrument_id",
        "matched_volume",
        "profit_per_share * lot_size AS realised_profit",
        "open_volume",
        "open_premium",
    )


def _match_fifo(trades: DataFrame, positions: GroupAggregator) -> DataFrame:
    """Match buys and sells without pairing individual contracts. The nth contract bought is matched if at least n
    were sold in total, and vice versa, so a running sum gives each deal's unmatched volume.
    """
    buy_volume, sell_volume = (
        expr(f"IF(side = {side}, volume, 0)") for side in (BUYS, SELLS)
    )
    running_totals = positions.running_sum(
        trades, ["traded_at", "deal_id"], bought=buy_volume, sold=sell_volume
    )
    excess_volume_expr = f"IF(side = {BUYS}, bought - ever_sold, sold - ever_bought)"
    return (
        positions.total(running_totals, ever_bought=buy_volume, ever_sold=sell_volume)
        .withColumn(
            "unmatched", expr(f"least(volume, greatest({excess_volume_expr}, 0))")
        )
        .groupBy(*_POSITION_KEY)
        .agg(
            expr("sum(volume - unmatched) div 2").alias("matched_volume"),
            expr("sum(-side * (volume - unmatched) * premium)").alias(
                "profit_per_share"
            ),
            expr("sum(side * unmatched)").alias("open_volume"),
            expr("try_divide(sum(unmatched * premium), sum(unmatched))").alias(
                "open_premium"
            ),
        )
    )
