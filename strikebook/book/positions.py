"""Counterparty positions, measured in contracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from strikebook.functions.dates import utc_date
from strikebook.functions.numeric import is_positive
from strikebook.operators.joins import as_of_join, lookup_join
from strikebook.settings import Valuation
from strikebook.sources.schemas import TICKET

BUYS, SELLS = 1, -1


def explode_legs(deals: DataFrame) -> DataFrame:
    """Explode each deal into two legs in one pass: `cpty_id` is the buyer (`side` +1), then the seller (-1)."""
    return deals.selectExpr(
        "*", f"stack(2, buyer_id, {BUYS}L, seller_id, {SELLS}L) AS (cpty_id, side)"
    )


def build_contract_legs(deals: DataFrame) -> DataFrame:
    """Return deal legs with signed `contracts`, excluding deals with a null buyer, seller, volume or instrument."""
    complete_deals = deals.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in TICKET)
    )
    return explode_legs(complete_deals).withColumn(
        "contracts", col("side") * col("volume")
    )


def net_positions(deals: DataFrame) -> DataFrame:
    """Compute bought, sold and net volume per counterparty and instrument, including closed positions."""
    return (
        build_contract_legs(deals)
        .groupBy("cpty_id", "instrument_id")
        .agg(
            expr(f"sum(IF(side = {BUYS}, volume, 0))").alias("bought"),
            expr(f"sum(IF(side = {SELLS}, volume, 0))").alias("sold"),
            F.sum("contracts").alias("net_volume"),
            F.max("traded_at").alias("last_traded_at"),
        )
    )


def compute_open_positions(deals: DataFrame) -> DataFrame:
    """Return the non-zero `net_volume` per counterparty and instrument."""
    positions = (
        build_contract_legs(deals)
        .groupBy("cpty_id", "instrument_id")
        .agg(F.sum("contracts").alias("net_volume"))
    )
    return positions.filter("net_volume != 0")


def compute_position_differences(deals: DataFrame, others: DataFrame) -> DataFrame:
    """Subtract the net positions of `others` from those of `deals` and return the non-zero differences."""
    offsetting_deals = others.selectExpr(
        "seller_id AS buyer_id", "buyer_id AS seller_id", "volume", "instrument_id"
    )
    return compute_open_positions(
        deals.select(*offsetting_deals.columns).unionByName(offsetting_deals)
    )


def open_interest(deals: DataFrame) -> DataFrame:
    """Compute traded volume, end-of-day open interest and holder count per instrument and trading day.

    A counterparty affects these totals only on days when it trades, so a running sum of daily deltas
    avoids forward-filling each holder's position across its inactive days.
    """
    daily_activity = (
        build_contract_legs(deals)
        .groupBy("instrument_id", "cpty_id", utc_date("traded_at").alias("trade_date"))
        .agg(
            F.sum("contracts").alias("change"),
            expr(f"sum(IF(side = {BUYS}, volume, 0))").alias("bought"),
        )
    )
    position_window = Window.partitionBy("instrument_id", "cpty_id").orderBy(
        "trade_date"
    )
    daily_deltas = (
        daily_activity.withColumn("after", F.sum("change").over(position_window))
        .withColumn("before", col("after") - col("change"))
        .groupBy("instrument_id", "trade_date")
        .agg(
            F.sum("bought").alias("traded_volume"),
            expr("sum(greatest(after, 0) - greatest(before, 0))").alias(
                "open_interest"
            ),
            expr("sum(int(after != 0) - int(before != 0))").alias("holders"),
        )
    )
    instrument_window = Window.partitionBy("instrument_id").orderBy("trade_date")
    return daily_deltas.withColumns(
        {
            name: F.sum(name).over(instrument_window)
            for name in ("open_interest", "holders")
        }
    )


def compute_writer_concentration(
    deals: DataFrame, instruments: DataFrame, valuation: Valuation = Valuation()
) -> DataFrame:
    """Compute the concentration of short positions among writers of unexpired options, per underlying."""
    unexpired = instruments.filter(col("expiry") >= valuation.today).select(
        "instrument_id", "underlying"
    )
    writers = (
        lookup_join(
            compute_open_positions(deals).filter("net_volume < 0"),
            unexpired,
            "instrument_id",
            bound=instruments,
        )
        .groupBy("underlying", "cpty_id")
        .agg((-F.sum("net_volume")).alias("written"))
    )
    return writers.groupBy("underlying").agg(
        count("*").alias("writers"),
        F.sum("written").alias("short_volume"),
        expr("min(struct(-written, cpty_id)).cpty_id").alias("top_writer_id"),
        expr("max(written) / sum(written)").alias("top_share"),
        expr("sum(pow(written, 2)) / pow(sum(written), 2)").alias("herfindahl"),
    )


def compute_expiry_settlement(
    deals: DataFrame,
    instruments: DataFrame,
    closes: DataFrame,
    valuation: Valuation = Valuation(),
) -> DataFrame:
    """Compute the cash settlement of each open position in an expired option, using the latest close as of expiry."""
    expired = instruments.filter(
        (col("expiry") <= valuation.today)
        & is_positive("strike")
        & is_positive("lot_size")
    )
    history = closes.selectExpr(
        "equity AS underlying", "price_date", "price AS settlement_price"
    )
    settlements = as_of_join(
        expired, history, "underlying", "expiry", valid_from="price_date"
    ).selectExpr(
        "instrument_id",
        "expiry",
        "settlement_price",
        "lot_size",
        "IF(call_put = 'P', strike - settlement_price, settlement_price - strike) AS gain",
    )
    return lookup_join(
        compute_open_positions(deals), settlements, "instrument_id", bound=instruments
    ).selectExpr(
        "cpty_id",
        "instrument_id",
        "expiry",
        "net_volume",
        "settlement_price",
        "IF(gain <= 0, 0D, net_volume * lot_size * gain) AS cash",
    )
