"""Query entry points for option pricing."""

from pyspark.sql import DataFrame, SparkSession

from strikebook.delivery.instruments import build_instruments
from strikebook.functions.catalog import register_sql_functions
from strikebook.market.closes import closes
from strikebook.pricing import american, implied, premiums, values
from strikebook.run import QueryContext
from strikebook.settings import Settings


def instrument_market_data(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each instrument's pricing inputs so that valuations can be checked manually."""
    contract_columns = ["instrument_id", "underlying", "call_put", "strike"]
    market_columns = [
        "price_today",
        "price_yesterday",
        "volatility",
        "rate",
        "years_today",
        "years_yesterday",
    ]
    return QueryContext(spark, folder, settings).quotes.select(
        *contract_columns, *market_columns
    )


def instrument_values(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each option's standard value on both valuation dates, and register the `black_scholes` SQL function."""
    register_sql_functions(spark)
    valued = values.with_standard_values(QueryContext(spark, folder, settings).quotes)
    return valued.select(
        "instrument_id", "underlying", "years_today", *values.VALUE_COLUMNS
    )


def instrument_values_corrected(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Value each live option on both valuation dates, using return-based volatility and each date's price."""
    valued = values.compute_corrected_values(
        QueryContext(spark, folder, settings).quotes
    )
    return valued.select(
        "instrument_id", "underlying", "annual_volatility", *values.VALUE_COLUMNS
    )


def option_greeks(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each live option's Greeks and exercise probability."""
    greeks = values.with_greeks(QueryContext(spark, folder, settings).quotes)
    return greeks.select(
        "instrument_id",
        "delta",
        "gamma",
        "vega",
        "theta",
        "rho",
        "exercise_probability",
    )


def american_values(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each live option's value with early exercise allowed."""
    return american.compute_american_values(
        QueryContext(spark, folder, settings).quotes
    )


def trade_date_valuation(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare each deal's premium with the model value on its trade date."""
    ctx = QueryContext(spark, folder, settings)
    return premiums.compute_trade_date_values(
        ctx["deals"], ctx["instruments"], ctx.closes, settings.valuation
    )


def put_call_parity_gaps(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the put-call parity gaps of traded calls and puts with matching terms."""
    ctx = QueryContext(spark, folder, settings)
    return premiums.compute_parity_gaps(
        ctx["deals"], ctx["instruments"], ctx.closes, settings.valuation.rate
    )


def implied_volatility(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the implied volatility of each deal."""
    ctx = QueryContext(spark, folder, settings)
    return implied.compute_implied_volatilities(
        ctx["deals"], ctx["instruments"], ctx.closes, settings.valuation.rate
    )


def volatility_surface(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Fit each underlying's implied volatility as a function of strike and time to expiry."""
    return implied.fit_surfaces(implied_volatility(spark, folder, settings))
