"""Query entry points for the resumable pipelines."""

from pyspark.sql import DataFrame, SparkSession

from strikebook.plans.backfill import backfill_margin
from strikebook.plans.end_of_day import run_end_of_day
from strikebook.run import QueryContext
from strikebook.settings import Settings


def end_of_day_run(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the margin report for a random book generated from the day's raw delivery."""
    ctx = QueryContext(spark, folder, settings)
    return run_end_of_day(ctx.raw, ctx.output, settings).rows


def margin_backfill(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Backfill margin calls per counterparty and weekday, by default for this week and the previous five."""
    ctx = QueryContext(spark, folder, settings)
    return backfill_margin(
        ctx.book,
        ctx.output,
        settings.range_start,
        settings.valuation.today,
        settings.resume,
    ).rows
