"""Trade compression: reduce the number of deals while preserving net positions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from strikebook.book.positions import compute_open_positions
from strikebook.operators.ordering import GroupAggregator, apply_per_group


def compress(deals: DataFrame) -> DataFrame:
    """Return a book with the same net positions and fewer deals than holders for each instrument."""
    return apply_per_group(deals, ["instrument_id"], _match_longs_to_shorts)


def _match_longs_to_shorts(deals: DataFrame, instruments: GroupAggregator) -> DataFrame:
    """Match each instrument's long and short positions using cumulative volume intervals, ordered by counterparty.
    Both sides have the same total volume, and each overlap between a long and a short interval becomes a deal.
    """
    intervals = instruments.running_sum(
        compute_open_positions(deals),
        ["cpty_id"],
        long_end=expr("greatest(net_volume, 0)"),
        short_end=expr("greatest(-net_volume, 0)"),
    ).selectExpr(
        "instrument_id",
        "net_volume > 0 AS is_long",
        "IF(net_volume > 0, long_end, short_end) - abs(net_volume) AS start",
        "struct(IF(net_volume > 0, long_end, short_end) AS end, cpty_id) AS holder",
    )
    # Each interval start opens an overlap between the most recently started long and short intervals.
    overlaps = instruments.running_max(
        intervals,
        ["start", "is_long"],
        buyer=expr("IF(is_long, holder, NULL)"),
        seller=expr("IF(is_long, NULL, holder)"),
    )
    return overlaps.filter("buyer.end > start AND seller.end > start").selectExpr(
        "instrument_id",
        "buyer.cpty_id AS buyer_id",
        "seller.cpty_id AS seller_id",
        "least(buyer.end, seller.end) - start AS volume",
    )
