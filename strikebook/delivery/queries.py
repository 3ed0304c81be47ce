"""Queries on the exchange's data delivery."""

from pyspark.sql import DataFrame, SparkSession

from strikebook.delivery import instruments, readiness
from strikebook.run import QueryContext
from strikebook.settings import Settings
from strikebook.sources.raw import read_price_lines


def required_equity_check(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Report whether each required equity has a usable price file and whether the end-of-day run can start."""
    return readiness.check_required_equities(
        QueryContext(spark, input_dir, settings).raw,
        settings.delivery,
        settings.valuation,
    )


def filter_series(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the delivery date's active option series on the configured exchange, before the product lookup."""
    return instruments.get_active_series(
        QueryContext(spark, input_dir, settings)["series_lines"], settings.delivery
    )


def filter_product_group(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """The products that the exchange lists as single stock options."""
    return instruments.get_option_products(
        QueryContext(spark, input_dir, settings)["vendor_codes"], settings.delivery
    )


def build_instruments(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Build the instrument table for the delivery date without writing any files."""
    return instruments.build_instruments(
        QueryContext(spark, input_dir, settings).raw, settings.delivery
    )
