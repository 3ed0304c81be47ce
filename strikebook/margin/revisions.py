"""Recompute margin for historical dates, late-arriving data and deal amendments."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit, when

from strikebook.book.amendments import get_latest_events
from strikebook.book.positions import build_contract_legs
from strikebook.functions.arrays import (
    array_of,
    compute_in_date_batches,
    collect_by_day,
)
from strikebook.functions.dates import utc_date
from strikebook.functions.formats import round_to_cents
from strikebook.functions.numeric import is_finite, zero_if_null
from strikebook.margin.calls import Book, compute_net_margins, position_change
from strikebook.market.volatility import build_daily_snapshots
from strikebook.operators.joins import lookup_join
from strikebook.operators.skew import assign_slices_by_keys
from strikebook.pricing.values import with_standard_values, with_market_data
from strikebook.sources.schemas import TICKET
from strikebook.workspace import spill, repartition_fixed

EVENING_RUN_TIME = time(18, tzinfo=timezone.utc)
_DEALS_PER_SLICE = 500_000


def compute_daily_margin_calls(book: Book, days: Sequence[date]) -> DataFrame:
    """Compute margin calls for each weekday in `days`, using the closes and deals as of that date.

    Daily value changes are held in one array per instrument, and daily sums in one array per counterparty, so the
    deals are shuffled, joined and aggregated only once per batch of several weeks.
    """
    return compute_in_date_batches(partial(_compute_margin_call_batch, book), days)


def _join_daily_value_changes(book: Book, days: Sequence[date]) -> DataFrame:
    """Join each deal traded on or before the last of `days` to its instrument's array of daily value `changes`.

    The arrays are much larger than the terms and snapshots they derive from, so they are never shuffled. Instead,
    those inputs are co-partitioned with each slice of deals, and instruments are valued within the slice. Slicing by
    underlying limits replication and confines a counterparty's partial sums to few slices. A deal's denormalized
    underlying is used only for partitioning; valuation always uses the instrument table.
    """
    # Deals with a null underlying could be on any equity, so grouping them would send every snapshot to one slice.
    partition_key = expr("coalesce(underlying, string(instrument_id))")
    keyed_deals = book.deals.withColumns(
        {"trade_date": utc_date("traded_at"), "family": partition_key}
    )
    deals, num_slices = assign_slices_by_keys(
        keyed_deals, ["family", "instrument_id", "deal_id"], _DEALS_PER_SLICE
    )

    instrument_slices = deals.select("instrument_id", "slice").distinct()
    terms = book.instruments.select(
        "instrument_id", "underlying", "call_put", "expiry", "strike"
    )
    instruments = spill(
        repartition_fixed(terms, "instrument_id").join(
            instrument_slices, "instrument_id"
        )
    )
    # The raw price count is an upper bound on the number of closes and avoids shuffling the prices.
    market_data = build_daily_snapshots(
        book.closes, days, book.valuation.observations, most_rows=book.prices.count()
    )
    snapshots = lookup_join(
        market_data,
        instruments.selectExpr("underlying AS equity", "slice").distinct(),
        "equity",
    )

    def repartition_by_slice(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_slices, "slice")

    # Both joins build a hash table of a slice's instruments, whose size is bounded by the number of deals per slice.
    options = repartition_by_slice(instruments).hint("shuffle_hash")
    changes = (
        with_standard_values(
            with_market_data(
                options,
                repartition_by_slice(snapshots),
                book.valuation.rate,
                within=["slice"],
            )
        )
        .filter(is_finite("value_change"))
        .groupBy("slice", "instrument_id")
        .agg(collect_by_day("value_change", days).alias("changes"))
    )
    traded_deals = deals.select("slice", *TICKET, "lot_size", "trade_date").filter(
        col("trade_date") <= max(days)
    )
    return lookup_join(
        repartition_by_slice(traded_deals),
        changes.hint("shuffle_hash"),
        ["slice", "instrument_id"],
    )


def _compute_margin_call_batch(book: Book, days: Sequence[date]) -> DataFrame:
    legs = build_contract_legs(_join_daily_value_changes(book, days))

    def build_net_margin_sql(index: int, day: date) -> str:
        amount_sql = f"contracts * lot_size * changes[{index}]"
        condition_sql = (
            f"trade_date <= DATE '{day}' AND abs({amount_sql}) < double('Infinity')"
        )
        return f"struct(DATE '{day}' AS valuation_date, sum(IF({condition_sql}, {amount_sql}, NULL)) AS net_margin)"

    return (
        legs.groupBy("cpty_id")
        .agg(
            array_of(
                build_net_margin_sql(index, day) for index, day in enumerate(days)
            ).alias("by_day")
        )
        .select("cpty_id", inline("by_day"))
        .filter("net_margin IS NOT NULL")
        .select(
            "valuation_date",
            "cpty_id",
            round_to_cents("net_margin").alias("margin_call"),
        )
    )


def compute_restatement(book: Book, first_run_at: datetime | None = None) -> DataFrame:
    """Return each counterparty's call as of `first_run_at`, its call including late data, and the difference.

    `first_run_at` defaults to 18:00 UTC on the valuation date.
    """
    cutoff = lit(
        first_run_at or datetime.combine(book.valuation.today, EVENING_RUN_TIME)
    )
    initial_book = replace(book, prices=book.prices.filter(col("loaded_at") <= cutoff))
    initial_values = with_standard_values(initial_book.quotes).selectExpr(
        "instrument_id", "value_change AS first"
    )
    final_values = with_standard_values(book.quotes).selectExpr(
        "instrument_id", "value_change AS final"
    )
    net_margins = compute_net_margins(
        book.deals_with(
            initial_values.join(final_values, "instrument_id", "full"), "first", "final"
        ),
        first=when(col("booked_at") <= cutoff, position_change("first")),
        final=position_change("final"),
    )
    calls = net_margins.filter("coalesce(first, final) IS NOT NULL").select(
        "cpty_id",
        round_to_cents("first").alias("first_call"),
        round_to_cents("final").alias("final_call"),
    )
    return calls.withColumn(
        "adjustment",
        round_to_cents("(coalesce(final_call, 0) - coalesce(first_call, 0))"),
    )


def compute_amended_margin(book: Book, events: DataFrame) -> DataFrame:
    """Compute each counterparty's unrounded margin before and after applying the change feed to the book.

    Events have no lot size, so inserted and updated deals use the lot size of their instrument.
    """
    latest_events = get_latest_events(events)
    booked_deals = lookup_join(
        book.deals,
        latest_events.select("deal_id", "event_id"),
        "deal_id",
        "left",
        bound=events,
    ).select(
        *TICKET,
        "lot_size",
        lit(True).alias("was_booked"),
        col("event_id").isNull().alias("stands"),
    )
    upserted_deals = latest_events.filter("event_kind != 'CANCEL'").select(
        *TICKET, lit(False).alias("was_booked"), lit(True).alias("stands")
    )
    combined_book = replace(
        book, deals=booked_deals.unionByName(upserted_deals, allowMissingColumns=True)
    )
    values = with_standard_values(book.quotes).withColumnRenamed(
        "lot_size", "listed_lot_size"
    )
    deals = combined_book.deals_with(values, "value_change", "listed_lot_size")
    net_margins = compute_net_margins(
        deals.withColumn("lot_size", expr("IF(was_booked, lot_size, listed_lot_size)")),
        before=when(col("was_booked"), position_change()),
        after=when(col("stands"), position_change()),
    )
    margins = net_margins.filter("coalesce(before, after) IS NOT NULL").select(
        "cpty_id",
        zero_if_null("before").alias("margin_before"),
        zero_if_null("after").alias("margin_after"),
    )
    return margins.withColumn("adjustment", col("margin_after") - col("margin_before"))
