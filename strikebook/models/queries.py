"""Queries that fit a model."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from strikebook.models import garch, jobs
from strikebook.run import QueryContext
from strikebook.settings import Settings


def garch_volatility(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each equity's GARCH(1,1) parameters and next-day volatility forecast."""
    return garch.fit_garch(QueryContext(spark, folder, settings).returns)


def volatility_forecast(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each equity's realised volatility with the model and naive forecasts, by default for the last month."""
    context = QueryContext(spark, folder, settings)
    training_end = settings.training_end or settings.valuation.today - timedelta(
        weeks=4
    )
    return jobs.forecast_volatility(context.returns, context.output, training_end).rows


def return_factors(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each equity's loadings on the three leading common factors."""
    context = QueryContext(spark, folder, settings)
    return jobs.learn_return_factors(context.returns, context.output).rows


def counterpart_segments(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each counterparty's trading profile and its assignment to one of five segments."""
    context = QueryContext(spark, folder, settings)
    return jobs.segment_counterparts(context["deals"], context.output).rows


def cancel_risk_scores(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each recent deal's cancellation probability, by default for the current and previous week."""
    context = QueryContext(spark, folder, settings)
    today = settings.valuation.today
    training_end = settings.training_end or today - timedelta(
        weeks=1, days=today.isoweekday()
    )
    return jobs.score_cancel_risk(
        context["deals"], context["deal_events"], context.output, training_end
    ).rows
