"""Query entry points for portfolio risk."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from strikebook.risk import scenarios, value_at_risk
from strikebook.risk.default_fund import size_default_fund
from strikebook.run import QueryContext
from strikebook.settings import Settings, weekdays


def portfolio_greeks(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each counterparty's Greeks per underlying."""
    return scenarios.compute_portfolio_greeks(
        QueryContext(spark, folder, settings).book
    )


def stress_margin(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each counterparty's worst loss across 21 price and volatility scenarios."""
    return scenarios.compute_stress_margin(QueryContext(spark, folder, settings).book)


def historical_var(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each counterparty's value at risk based on the last 100 daily returns."""
    return value_at_risk.compute_historical_var(
        QueryContext(spark, folder, settings).book
    )


def var_backtest(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Count each counterparty's VaR breaches, by default over the last two weeks."""
    start_date = settings.first_day or settings.valuation.today - timedelta(weeks=2)
    return value_at_risk.backtest(
        QueryContext(spark, folder, settings).book,
        weekdays(start_date, settings.valuation.yesterday),
    )


def default_fund(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each counterparty's contribution to a fund covering the two largest group defaults under stress."""
    ctx = QueryContext(spark, folder, settings)
    return size_default_fund(ctx.book, ctx["counterparts"], ctx.output).rows
