"""Valuation of every instrument on the current and previous valuation dates.

The standard method is the agreed basis for margin calls. It treats the standard deviation of price levels as
annual volatility and uses today's price for both dates, so its value change is pure time decay. The corrected
method is a true mark-to-market: it uses return-based volatility and each date's own price.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from strikebook.functions.black_scholes import Option
from strikebook.functions.dates import years_between
from strikebook.functions.numeric import is_positive
from strikebook.market.volatility import build_market_snapshot
from strikebook.operators.joins import lookup_join
from strikebook.operators.projection import with_columns_no_pushdown
from strikebook.settings import Valuation

VALUE_COLUMNS = ("value_today", "value_yesterday", "value_change")

STANDARD_TODAY = Option("price_today", "volatility", "years_today", "rate")
STANDARD_YESTERDAY = Option("price_today", "volatility", "years_yesterday", "rate")
CORRECTED_TODAY = Option("price_today", "annual_volatility", "years_today", "rate")
CORRECTED_YESTERDAY = Option(
    "price_yesterday", "annual_volatility", "years_yesterday", "rate"
)


def with_option_values(
    df: DataFrame, nan_at_the_money: bool = False, **options: Option
) -> DataFrame:
    """Add a Black-Scholes value column for each entry in `options`, named after its keyword."""
    scores = {
        f"_{name}_z{n}": expr(z)
        for name, option in options.items()
        for n, z in enumerate(option.scores(), 1)
    }
    values = {
        name: expr(option.value(f"_{name}_z1", f"_{name}_z2", nan_at_the_money))
        for name, option in options.items()
    }
    return with_columns_no_pushdown(df.withColumns(scores), **values).drop(*scores)


def with_market_data(
    instruments: DataFrame,
    snapshots: DataFrame,
    rate: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Build quotes by joining instruments to their underlying's dated snapshots, adding times to expiry and the rate.

    `within` lists additional join keys.
    """
    quotes = lookup_join(
        instruments,
        snapshots.withColumnRenamed("equity", "underlying"),
        [*within, "underlying"],
    )
    return quotes.withColumns(
        {
            "years_today": years_between("valuation_date", "expiry"),
            "years_yesterday": years_between("previous_date", "expiry"),
            "rate": lit(float(rate)),
        }
    )


def quotes(
    instruments: DataFrame, closes: DataFrame, valuation: Valuation = Valuation()
) -> DataFrame:
    """Return the pricing inputs for every instrument whose underlying has a price on both valuation dates."""
    return with_market_data(
        instruments, build_market_snapshot(closes, valuation), valuation.rate
    )


def _with_value_change(df: DataFrame) -> DataFrame:
    return df.withColumn("value_change", col("value_today") - col("value_yesterday"))


def with_standard_values(quotes: DataFrame) -> DataFrame:
    """Add `value_today`, `value_yesterday` and `value_change`; null or NaN where the formula is undefined."""
    options = {"value_today": STANDARD_TODAY, "value_yesterday": STANDARD_YESTERDAY}
    return _with_value_change(
        with_option_values(quotes, nan_at_the_money=True, **options)
    )


def filter_live_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes that the corrected method can value: valid strike, not expired and non-null volatility."""
    return quotes.filter(
        is_positive("strike")
        & expr("expiry >= valuation_date AND annual_volatility IS NOT NULL")
    )


def _mark_to_market(quotes: DataFrame) -> DataFrame:
    return _with_value_change(
        with_option_values(
            quotes, value_today=CORRECTED_TODAY, value_yesterday=CORRECTED_YESTERDAY
        )
    )


def compute_corrected_values(quotes: DataFrame) -> DataFrame:
    """Return live quotes with the corrected `value_today`, `value_yesterday` and `value_change`."""
    return _mark_to_market(filter_live_quotes(quotes))


def compare_value_changes(quotes: DataFrame) -> DataFrame:
    """Return each instrument's `standard` and `corrected` value change; null or NaN where a method is undefined."""
    standard = (
        with_standard_values(quotes)
        .withColumnRenamed("value_change", "standard")
        .drop(*VALUE_COLUMNS)
    )
    return _mark_to_market(standard).selectExpr(
        "instrument_id", "standard", "value_change AS corrected"
    )


def attribute_value_change(quotes: DataFrame) -> DataFrame:
    """Decompose the corrected value change into a price effect and a time effect, applied in that order."""
    repriced_option = Option(
        "price_today", "annual_volatility", "years_yesterday", "rate"
    )
    return with_option_values(
        compute_corrected_values(quotes), value_moved=repriced_option
    ).selectExpr(
        "*",
        "value_moved - value_yesterday AS price_effect",
        "value_today - value_moved AS time_effect",
    )


def _with_option_greeks(option: Option, df: DataFrame) -> DataFrame:
    z1, z2 = option.scores()
    greeks = {
        name: expr(formula) for name, formula in option.greeks("_z1", "_z2").items()
    }
    return with_columns_no_pushdown(
        df.selectExpr("*", f"{z1} AS _z1", f"{z2} AS _z2"), **greeks
    ).drop("_z1", "_z2")


def with_greeks(quotes: DataFrame) -> DataFrame:
    """Add today's corrected-method Greeks, keeping only live quotes with positive volatility and time to expiry."""
    return _with_option_greeks(
        CORRECTED_TODAY,
        filter_live_quotes(quotes).filter(
            "expiry > valuation_date AND annual_volatility > 0"
        ),
    )


def attribute_change_to_greeks(quotes: DataFrame) -> DataFrame:
    """Decompose the corrected value change into the effects explained by yesterday's Greeks and a residual.

    Greeks are undefined at zero volatility, so such an option's entire change is `unexplained`.
    """
    effects = {
        "delta_effect": "delta * (price_today - price_yesterday)",
        "gamma_effect": "gamma * pow(price_today - price_yesterday, 2) / 2",
        "theta_effect": "theta * (years_yesterday - years_today)",
    }
    return (
        _with_option_greeks(CORRECTED_YESTERDAY, compute_corrected_values(quotes))
        .selectExpr(
            "*",
            *(
                f"IF(annual_volatility > 0, {term}, 0) AS {name}"
                for name, term in effects.items()
            ),
        )
        .selectExpr("*", f"value_change - ({' + '.join(effects)}) AS unexplained")
    )
