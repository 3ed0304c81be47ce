"""Register the pricing and formatting expressions as Spark SQL functions."""

from pyspark.sql import SparkSession

from strikebook.functions.black_scholes import Option
from strikebook.functions.formats import round_to_cents_sql, counterpart_label_sql
from strikebook.functions.normal import normal_cdf_sql

_OPTION = Option(spot="spot", volatility="volatility", years="years", rate="rate")
_OPTION_INPUTS = "spot DOUBLE, strike DOUBLE, rate DOUBLE, volatility DOUBLE, years DOUBLE, call_put STRING"

_SQL_FUNCTION_DEFINITIONS = {
    "normal_cdf(x DOUBLE) RETURNS DOUBLE": normal_cdf_sql("x"),
    f"black_scholes_at_scores({_OPTION_INPUTS}, z1 DOUBLE, z2 DOUBLE) RETURNS DOUBLE": (
        _OPTION.value("z1", "z2", nan_at_the_money=True)
    ),
    f"black_scholes({_OPTION_INPUTS}) RETURNS DOUBLE": (
        f"black_scholes_at_scores(spot, strike, rate, volatility, years, call_put, {', '.join(_OPTION.scores())})"
    ),
    "position_change(volume DOUBLE, lot_size DOUBLE, value_change DOUBLE) RETURNS DOUBLE": (
        "volume * lot_size * value_change"
    ),
    "counterpart_label(cpty_id STRING) RETURNS STRING": counterpart_label_sql(
        "cpty_id"
    ),
    "cents(amount DOUBLE) RETURNS DOUBLE": round_to_cents_sql("amount"),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register `black_scholes`, `normal_cdf`, `position_change`, `counterpart_label` and `cents`.

    Spark inlines these SQL functions, so calling them does not start a Python worker.
    """
    for signature, body in _SQL_FUNCTION_DEFINITIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
