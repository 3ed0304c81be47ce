"""Check that the price files for the end-of-day run have arrived and are usable for option valuation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    when,
)

from strikebook.delivery.instruments import get_listed_options
from strikebook.delivery.prices import delivered_lines
from strikebook.functions.numeric import first_failed_check
from strikebook.settings import Delivery, Valuation
from strikebook.sources.lines import validate_price_lines
from strikebook.sources.raw import RawInputs
from strikebook.workspace import materialize


def require_price_files(price_lines: DataFrame, delivery: Delivery) -> None:
    """Raise FileNotFoundError listing any required price files that are missing or empty.

    If `delivery.equities` is None, raise only when a download directory has no price files for the delivery.
    """
    if delivery.equities is None:
        if not price_lines.inputFiles() and price_lines.isEmpty():
            raise FileNotFoundError(
                f"the delivery lacks any file named *{delivery.price_file_suffix}"
            )
        return
    delivered_files = {
        name
        for (name,) in delivered_lines(price_lines, delivery)
        .select("file_name")
        .distinct()
        .collect()
    }
    if missing_files := [
        name for name in delivery.price_files if name not in delivered_files
    ]:
        raise FileNotFoundError(f"the delivery lacks {', '.join(missing_files)}")


def check_required_equities(
    raw: RawInputs, delivery: Delivery = Delivery(), valuation: Valuation = Valuation()
) -> DataFrame:
    """Return the valid close count, instrument count and first failed check (`finding`) per required equity.

    If `delivery.equities` is None, all equities in the product map are required. `may_run` is true when every
    required equity has a price file.
    """
    if delivery.equities is None:
        required_df = raw.product_map.select(col("file_prefix").alias("equity"))
    else:
        equity_col = explode(lit(list(delivery.equities))).alias("equity")
        required_df = raw.product_map.sparkSession.range(1).select(equity_col)
    is_valid_close = expr("well_formed AND close_price > 0") & (
        col("price_date") <= valuation.today
    )
    close_date = when(is_valid_close, col("price_date"))
    file_stats_df = (
        validate_price_lines(delivered_lines(raw.price_lines, delivery))
        .groupBy("file_name")
        .agg(
            lit(True).alias("has_file"),
            count_distinct(close_date).alias("close_count"),
            bool_or(close_date == valuation.today).alias("has_today"),
            bool_or(close_date == valuation.yesterday).alias("has_yesterday"),
        )
    )
    options_by_equity = get_listed_options(raw, delivery).groupBy(
        col("underlying").alias("equity")
    )
    checks = {
        "no_file": col("has_file"),
        "no_closes": col("close_count") > 0,
        "today_missing": col("has_today"),
        "yesterday_missing": col("has_yesterday"),
        "short_history": col("close_count") >= valuation.observations,
    }
    findings_df = materialize(
        required_df.distinct()
        .withColumn("file_name", concat("equity", lit(delivery.price_file_suffix)))
        .join(file_stats_df, "file_name", "left")
        .join(
            options_by_equity.agg(count("*").alias("instrument_count")),
            "equity",
            "left",
        )
        .fillna(0, ["close_count", "instrument_count"])
        .select(
            "equity",
            "close_count",
            "instrument_count",
            first_failed_check(checks).alias("finding"),
        )
        .fillna("ok", "finding")
    )
    return findings_df.withColumn(
        "may_run", lit(findings_df.filter("finding = 'no_file'").isEmpty())
    )
