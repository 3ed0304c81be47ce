"""Deduplicate raw prices into daily closes and compute the returns between them.

Deduplication uses an aggregation and leaves at most one row per equity and date. Each equity's window
partition is therefore bounded by the number of dates, regardless of how often its prices were loaded.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    lag,
    lead,
    lit,
    ln,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from strikebook.functions.numeric import is_positive
from strikebook.operators.ranking import get_latest_per_group, get_top_n_per_group
from strikebook.settings import Valuation

CLOSE_KEY = ["equity", "price_date"]


def equity_date_window() -> WindowSpec:
    """Return a window partitioned by equity and ordered by ascending price date."""
    return Window.partitionBy("equity").orderBy("price_date")


def filter_valid_loads(
    raw_prices: DataFrame, valuation: Valuation = Valuation()
) -> DataFrame:
    """Keep records with a finite, positive price dated on or before the valuation date.

    Prices read directly from files have no `loaded_at` and are treated as loaded at the same time.
    """
    if "loaded_at" not in raw_prices.columns:
        raw_prices = raw_prices.withColumn("loaded_at", lit(None).cast("timestamp"))
    return raw_prices.filter(
        (col("price_date") <= valuation.today) & is_positive("price")
    )


def closes(raw_prices: DataFrame, valuation: Valuation = Valuation()) -> DataFrame:
    """Return the last loaded valid price per equity and date up to the valuation date, breaking ties by highest price."""
    valid_prices = filter_valid_loads(raw_prices, valuation).select(
        *CLOSE_KEY, "loaded_at", "price"
    )
    return get_latest_per_group(valid_prices, CLOSE_KEY, ["loaded_at", "price"]).select(
        *CLOSE_KEY, "price"
    )


def rank_closes(raw_prices: DataFrame, valuation: Valuation = Valuation()) -> DataFrame:
    """Rank closes by recency, count the distinct prices loaded for each, and flag those in the volatility window."""
    price_versions = (
        filter_valid_loads(raw_prices, valuation)
        .groupBy(*CLOSE_KEY, "price")
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    recency = row_number().over(
        Window.partitionBy("equity").orderBy(desc("price_date"))
    )
    return (
        get_latest_per_group(
            price_versions,
            CLOSE_KEY,
            ["loaded_at", "price"],
            F.count("*").alias("versions"),
        )
        .select(*CLOSE_KEY, "price", "versions", recency.alias("recency"))
        .withColumn("in_window", col("recency") <= valuation.observations)
    )


def get_latest_closes(closes: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` closes per equity, with `recency` 1 for the most recent."""
    return get_top_n_per_group(
        closes, ["equity"], [desc("price_date")], count, rank="recency"
    )


def with_log_returns(closes: DataFrame) -> DataFrame:
    """Add the `log_return` since the equity's previous close, ignoring date gaps. It is null for the first close."""
    return closes.withColumn(
        "log_return", ln(col("price") / lag("price").over(equity_date_window()))
    )


def returns(closes: DataFrame) -> DataFrame:
    """Compute the `log_return` between consecutive closes, dated by the later close."""
    return (
        with_log_returns(closes)
        .filter("log_return IS NOT NULL")
        .select(*CLOSE_KEY, "log_return")
    )


def get_trading_dates(df: DataFrame) -> list[date]:
    """Collect the distinct price dates across all equities in ascending order."""
    return df.agg(sort_array(collect_set("price_date"))).first()[0]


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill each equity's missing closes over the shared trading calendar."""
    # The calendar is safe to broadcast: it has one row per date, regardless of the number of equities or loads.
    calendar_df = closes.agg(
        sort_array(collect_set("price_date")).alias("dates")
    ).select(
        posexplode("dates").alias("day", "price_date"), size("dates").alias("day_count")
    )
    next_close_index = coalesce(lead("day").over(equity_date_window()), "day_count")
    fill_indices = sequence("day", col("replaced_on") - 1)
    return (
        closes.join(broadcast(calendar_df), "price_date")
        .select(
            "equity",
            "price",
            col("price_date").alias("source_date"),
            "day",
            next_close_index.alias("replaced_on"),
        )
        .select(
            "equity",
            "price",
            "source_date",
            posexplode(fill_indices).alias("days_carried", "day"),
        )
        .join(broadcast(calendar_df), "day")
        .select(*CLOSE_KEY, "price", "source_date", "days_carried")
    )


def build_return_histories(returns: DataFrame) -> DataFrame:
    """Collect each equity's (price_date, log_return) pairs into an unordered `history` array."""
    return returns.groupBy("equity").agg(
        collect_list(struct("price_date", "log_return")).alias("history")
    )
