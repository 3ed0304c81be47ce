"""Margin controls: excluded deals, missing market data and collateral shortfalls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, when

from strikebook.book.positions import explode_legs
from strikebook.functions.formats import round_to_cents
from strikebook.functions.numeric import (
    first_failed_check,
    is_finite,
    is_positive,
    zero_if_null,
)
from strikebook.margin.calls import Book, position_change
from strikebook.operators.joins import lookup_join
from strikebook.pricing.values import with_standard_values


def compute_instrument_states(book: Book) -> DataFrame:
    """Return the standard `value_change` and validation flags for each instrument in the book."""
    values = with_standard_values(book.quotes).select(
        "instrument_id", "value_change", lit(True).alias("is_priced")
    )
    flags_df = book.instruments.select(
        "instrument_id",
        lit(True).alias("is_known"),
        (col("expiry").isNotNull() & is_positive("strike")).alias("has_terms"),
        (col("expiry") >= book.valuation.today).alias("is_live"),
    )
    return flags_df.join(values, "instrument_id", "left")


def validate_deals(
    deals: DataFrame, instrument_states: DataFrame, size_bound: DataFrame | int
) -> DataFrame:
    """Annotate each deal with its `position_change` or the `reason` it cannot be valued."""
    checks = {
        "missing_party": expr("buyer_id IS NOT NULL AND seller_id IS NOT NULL"),
        "missing_size": col("volume").isNotNull() & is_finite("lot_size"),
        "unknown_instrument": col("is_known"),
        "no_market_data": col("is_priced"),
        "bad_terms": col("has_terms"),
        "expired": col("is_live"),
        "no_value": col("position_change").isNotNull(),
    }
    return (
        lookup_join(deals, instrument_states, "instrument_id", "left", size_bound)
        .withColumn("position_change", position_change())
        .withColumn("reason", first_failed_check(checks))
    )


def unvalued_deals(book: Book) -> DataFrame:
    """Return the deals excluded from the margin call, each with its first failed check."""
    validated_df = validate_deals(
        book.deals, compute_instrument_states(book), book.instruments
    )
    return validated_df.filter("position_change IS NULL").select(
        *book.deal_names, "reason"
    )


def compute_coverage(book: Book) -> DataFrame:
    """Count the legs covered by each counterparty's call, and compute the call it would get if NaNs were summed."""
    return (
        explode_legs(
            validate_deals(
                book.deals, compute_instrument_states(book), book.instruments
            )
        )
        .filter("cpty_id IS NOT NULL")
        .groupBy("cpty_id")
        .agg(
            count("*").alias("leg_count"),
            count("position_change").alias("valued_legs"),
            count_if(col("reason").isin("expired", "no_value")).alias("nan_legs"),
            expr("sum(side * position_change)").alias("margin_call"),
        )
        .withColumn("margin_call", round_to_cents("margin_call"))
        .withColumn("unguarded_call", expr("IF(nan_legs > 0, 0D, margin_call)"))
    )


def find_unpriced_equities(book: Book) -> DataFrame:
    """Find equities missing a close on either valuation date, with counts of the affected instruments and deals."""
    today = book.valuation.today
    yesterday = book.valuation.yesterday
    close_date = when(
        is_positive("price") & (col("price_date") <= today), col("price_date")
    )
    price_coverage = book.prices.groupBy("equity").agg(
        F.max(close_date).alias("last_date"),
        bool_or(close_date == yesterday).alias("has_yesterday"),
    )
    exposure_counts = (
        book.instruments.join(
            book.deals.groupBy("instrument_id").count(), "instrument_id", "left"
        )
        .groupBy(col("underlying").alias("equity"))
        .agg(count("*").alias("instrument_count"), F.sum("count").alias("deal_count"))
    )
    has_today = col("last_date") == today
    has_yesterday = col("has_yesterday")
    checks = {
        "no_closes": col("last_date").isNotNull(),
        "both_missing": has_today | has_yesterday,
        "today_missing": has_today,
        "yesterday_missing": has_yesterday,
    }
    count_cols = (
        zero_if_null(name).alias(name) for name in ("instrument_count", "deal_count")
    )
    return (
        price_coverage.join(exposure_counts, "equity", "full")
        .select(
            "equity",
            first_failed_check(checks).alias("reason"),
            "last_date",
            *count_cols
        )
        .filter("reason IS NOT NULL")
    )


def usable_collateral() -> Column:
    """Return the posted collateral if it is finite and positive, otherwise zero."""
    return when(is_positive("collateral"), col("collateral")).otherwise(0.0)


def find_collateral_shortfalls(
    margins: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Find counterparties whose daily loss exceeds their collateral by more than half a cent."""
    amounts_due = margins.select(
        "cpty_id", (-round_to_cents("net_margin")).alias("amount_due")
    ).filter("amount_due > 0")
    return (
        amounts_due.join(
            counterparties.withColumn("on_file", lit(True)), "cpty_id", "left"
        )
        .select(
            "cpty_id",
            "cpty_name",
            col("on_file").isNotNull().alias("on_file"),
            "amount_due",
            usable_collateral().alias("collateral"),
        )
        .withColumn("shortfall", col("amount_due") - col("collateral"))
        .filter("shortfall > 0.005")
    )
