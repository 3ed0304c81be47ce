"""Queries on the stored equity prices."""

from pyspark.sql import DataFrame, SparkSession

from strikebook.market import anomalies, closes, comovement, volatility
from strikebook.run import QueryContext
from strikebook.settings import Settings


def daily_closes(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return one valid close per equity and date, ranked by date descending."""
    return closes.rank_closes(
        QueryContext(spark, folder, settings)["closing_prices"], settings.valuation
    )


def market_data(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the volatility and the current and previous closes used by the standard valuation."""
    snapshot = volatility.build_market_snapshot(
        QueryContext(spark, folder, settings).closes, settings.valuation
    )
    return snapshot.select(
        "equity",
        "volatility",
        "price_today",
        "price_yesterday",
        "observations",
        "window_start",
    )


def volatility_price_level(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the standard deviation of each equity's latest closes, including equities with no close today."""
    statistics = volatility.compute_window_statistics(
        QueryContext(spark, folder, settings).closes, settings.valuation
    )
    return statistics.select("equity", "observations", "volatility")


def log_return_volatility(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each equity's annualised volatility from its latest daily log returns."""
    statistics = volatility.compute_window_statistics(
        QueryContext(spark, folder, settings).closes, settings.valuation
    )
    return statistics.select("equity", "last_date", "return_count", "annual_volatility")


def rolling_volatility(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the rolling price-level and annualised volatility for each equity and close date."""
    statistics = volatility.with_rolling_statistics(
        QueryContext(spark, folder, settings).closes, settings.valuation.observations
    )
    return statistics.select(
        "equity", "price_date", "observations", "level_volatility", "annual_volatility"
    )


def ewma_volatility(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the exponentially weighted volatility for each equity and return date."""
    return volatility.compute_ewma_volatility(
        QueryContext(spark, folder, settings).closes
    )


def filled_closes(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Align all equities to a common calendar and forward-fill missing closes."""
    return closes.forward_fill_closes(QueryContext(spark, folder, settings).closes)


def price_jumps(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect price jumps and flag those that reverted."""
    return anomalies.detect_price_jumps(QueryContext(spark, folder, settings).closes)


def stale_prices(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Detect periods in which an equity's close was unchanged."""
    return anomalies.detect_stale_prices(QueryContext(spark, folder, settings).closes)


def split_adjusted_closes(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return all closes, back-adjusted for detected stock splits."""
    return anomalies.adjust_closes_for_splits(
        QueryContext(spark, folder, settings).closes
    )


def equity_betas(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each equity's market beta."""
    return comovement.compute_market_betas(
        QueryContext(spark, folder, settings).returns
    )


def proxy_hedges(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the three heavily traded underlyings most correlated with each equity."""
    context = QueryContext(spark, folder, settings)
    return comovement.find_proxy_hedges(context.returns, context["deals"])
