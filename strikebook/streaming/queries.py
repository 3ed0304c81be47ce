"""Queries that each run one streaming job over the input tables and return its output table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from strikebook.run import QueryContext
from strikebook.settings import Settings
from strikebook.streaming import (
    bars,
    cancels,
    limits,
    margin,
    market,
    positions,
    series,
)
from strikebook.streaming.runner import await_all


def stream_margin_calls(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Stream all deals and return each counterparty's net margin."""
    ctx = QueryContext(spark, folder, settings)
    await_all(
        margin.start(
            replace(ctx.book, deals=ctx.stream("deals")), ctx.output, settings.every
        )
    )
    return margin.table(spark, ctx.output).read()


def stream_amended_positions(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Stream the full change feed and return the open positions."""
    ctx = QueryContext(spark, folder, settings)
    await_all(
        positions.start(
            ctx["deals"], ctx.stream("deal_events"), ctx.output, settings.every
        )
    )
    return positions.table(spark, ctx.output).read()


def stream_market_data(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Stream all price loads and return each equity's latest prices and volatility."""
    ctx = QueryContext(spark, folder, settings)
    await_all(
        market.start(
            ctx.stream("closing_prices"), ctx.output, settings.valuation, settings.every
        )
    )
    return market.table(spark, ctx.output).read().drop("window")


def stream_series_ingest(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Stream all series files and return the latest terms of each series."""
    ctx = QueryContext(spark, folder, settings)
    await_all(series.start(ctx.stream("series_lines"), ctx.output, settings.every))
    return series.table(spark, ctx.output).read()


def stream_premium_bars(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Stream all deals and return hourly premium bars for each instrument."""
    ctx = QueryContext(spark, folder, settings)
    await_all(bars.start(ctx.stream("deals"), ctx.output, settings.every))
    return bars.read(spark, ctx.output)


def stream_limit_breaches(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Stream all deals and return the daily limit alerts."""
    ctx = QueryContext(spark, folder, settings)
    await_all(
        limits.start(
            ctx.stream("deals"), ctx["counterparts"], ctx.output, settings.every
        )
    )
    return limits.table(spark, ctx.output).read()


def stream_quick_cancels(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Stream all deals and deal events and return cancellations made within 15 minutes of the trade."""
    ctx = QueryContext(spark, folder, settings)
    await_all(
        cancels.start(
            ctx.stream("deals"),
            ctx.stream("deal_events"),
            ctx.output,
            every=settings.every,
        )
    )
    return cancels.table(spark, ctx.output).read()
