"""Margin call breakdowns by side, counterparty pair, underlying, instrument and risk factor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    percentile_approx,
    when,
)

from strikebook.book.positions import BUYS, explode_legs
from strikebook.functions.formats import round_to_cents
from strikebook.functions.numeric import zero_if_null
from strikebook.margin.calls import (
    Book,
    build_margin_legs,
    position_change,
    compute_position_changes,
)
from strikebook.operators.ranking import get_top_n_per_group
from strikebook.pricing.values import attribute_change_to_greeks, attribute_value_change


def compute_margin_by_side(changes_df: DataFrame) -> DataFrame:
    """Return each counterparty's deal count and margin as buyer and as seller, plus its net margin."""
    is_buyer = col("side") == BUYS
    amount = col("amount")
    return (
        build_margin_legs(changes_df)
        .groupBy("cpty_id")
        .agg(
            count_if(is_buyer).alias("bought_deals"),
            zero_if_null(F.sum(when(is_buyer, amount))).alias("buyer_margin"),
            count_if(~is_buyer).alias("sold_deals"),
            zero_if_null(F.sum(when(~is_buyer, amount))).alias("seller_margin"),
        )
        .withColumn("net_margin", col("buyer_margin") + col("seller_margin"))
    )


def compute_bilateral_payments(changes_df: DataFrame) -> DataFrame:
    """Return one net payment per counterparty pair, omitting pairs that net to less than half a cent."""
    pairs_df = (
        changes_df.filter("buyer_id != seller_id")
        .groupBy(
            least("buyer_id", "seller_id").alias("low"),
            greatest("buyer_id", "seller_id").alias("high"),
        )
        .agg(
            expr(
                "sum(IF(buyer_id < seller_id, position_change, -position_change))"
            ).alias("low_gains"),
            count("*").alias("deal_count"),
        )
    )
    return pairs_df.select(
        expr("IF(low_gains < 0, low, high)").alias("payer_id"),
        expr("IF(low_gains < 0, high, low)").alias("receiver_id"),
        round_to_cents("abs(low_gains)").alias("amount"),
        "deal_count",
    ).filter("amount > 0")


def build_statements(book: Book) -> DataFrame:
    """Return each counterparty's margin by underlying and expiry, with subtotals per underlying and a total."""
    # Roll up subtotals from pre-aggregated detail lines so the grouping sets don't triple the deal rows.
    detail_df = (
        build_margin_legs(
            compute_position_changes(book, terms=["underlying", "expiry"])
        )
        .groupBy("cpty_id", "underlying", "expiry")
        .agg(count("*").alias("leg_count"), F.sum("amount").alias("amount"))
    )
    grouping_sets = [
        ["cpty_id", "underlying", "expiry"],
        ["cpty_id", "underlying"],
        ["cpty_id"],
    ]
    line_kind = expr(
        "CASE grouping_id() WHEN 0 THEN 'expiry' WHEN 1 THEN 'underlying' ELSE 'total' END"
    )
    return (
        detail_df.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            line_kind.alias("line_kind"),
            F.sum("leg_count").alias("leg_count"),
            F.sum("amount").alias("amount"),
        )
        .select("cpty_id", "line_kind", "underlying", "expiry", "leg_count", "amount")
    )


def find_largest_contributions(changes_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each counterparty's `top_n` instruments by absolute margin, with their share of its gross margin."""
    amounts_df = (
        build_margin_legs(changes_df)
        .groupBy("cpty_id", "instrument_id")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("amount", round_to_cents("amount"))
        .filter("amount != 0 AND cpty_id IS NOT NULL")
    )
    gross_df = amounts_df.groupBy("cpty_id").agg(F.sum(F.abs("amount")).alias("gross"))
    return (
        get_top_n_per_group(
            amounts_df, ["cpty_id"], [F.abs("amount").desc(), "instrument_id"], top_n
        )
        .join(gross_df, "cpty_id")
        .selectExpr(
            "cpty_id",
            "place",
            "instrument_id",
            "amount",
            "abs(amount) / gross AS gross_share",
        )
    )


def _net_effects(book: Book, per_share_df: DataFrame, *effect_cols: str) -> DataFrame:
    """Net each component of the instruments' `value_change` by counterparty, skipping deals that cannot be valued."""
    deals_df = book.deals_with(per_share_df, "value_change", *effect_cols)
    agg_exprs = (
        expr(f"sum(side * (volume * lot_size * {effect}))").alias(effect)
        for effect in effect_cols
    )
    return (
        explode_legs(deals_df.filter(position_change().isNotNull()))
        .groupBy("cpty_id")
        .agg(*agg_exprs)
    )


def compute_attribution(book: Book) -> DataFrame:
    """Attribute each counterparty's corrected margin to the price move and one day of time decay."""
    net_df = _net_effects(
        book, attribute_value_change(book.quotes), "price_effect", "time_effect"
    )
    return net_df.withColumn("total_change", col("price_effect") + col("time_effect"))


def compute_greek_attribution(book: Book) -> DataFrame:
    """Attribute each counterparty's corrected margin to the previous day's Greeks, plus an unexplained residual.

    A large `unexplained` residual means that hedges and limits based on those Greeks are unreliable.
    """
    return _net_effects(
        book,
        attribute_change_to_greeks(book.quotes),
        "delta_effect",
        "gamma_effect",
        "theta_effect",
        "unexplained",
    )


def estimate_change_quantiles(book: Book, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of deal position changes per underlying, using mergeable sketches."""
    quantiles = percentile_approx(
        "position_change", [0.01, 0.5, 0.99], accuracy=round(1 / rank_error)
    )
    return (
        compute_position_changes(book, terms=["underlying"])
        .groupBy("underlying")
        .agg(count("*").alias("deal_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "underlying",
            "deal_count",
            "quantiles[0] AS p01",
            "quantiles[1] AS p50",
            "quantiles[2] AS p99",
        )
    )
