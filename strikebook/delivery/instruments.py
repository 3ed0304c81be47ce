"""Build the instrument table from the daily series file."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from strikebook.functions.numeric import first_failed_check, shift_decimals
from strikebook.operators.joins import lookup_join
from strikebook.operators.ordering import number_rows
from strikebook.settings import Delivery
from strikebook.sources import schemas
from strikebook.sources.lines import validate_series_lines, parse_series
from strikebook.sources.raw import RawInputs


def _build_series_checks(delivery: Delivery) -> dict[str, Column]:
    """Return the checks for an active option in the configured market, keyed by rejection reason."""
    return {
        "record_type": col("first_char") == "|",
        "zero_strike": col("current_strike") != 0,
        "not_option": col("call_put") != "F",
        "inactive": col("status") == "A",
        "exchange": col("exchange_code") == delivery.exchange,
        "currency": col("currency") == delivery.currency,
    }


def _has_real_strike() -> Column:
    """Return a predicate excluding low exercise price options (one-tick strike), which are effectively shares."""
    return col("current_strike") > 1


def filter_delivery_date_lines(
    series_lines: DataFrame, delivery: Delivery = Delivery()
) -> DataFrame:
    """Return the lines of the series file for the delivery date."""
    return series_lines.filter(col("file_name") == delivery.series_file)


def get_active_series(
    series_lines: DataFrame, delivery: Delivery = Delivery()
) -> DataFrame:
    """Return all fields of the delivery date's active option series for the configured exchange and currency."""
    return parse_series(filter_delivery_date_lines(series_lines, delivery)).filter(
        reduce(and_, _build_series_checks(delivery).values())
    )


def get_option_products(
    vendor_codes: DataFrame, delivery: Delivery = Delivery()
) -> DataFrame:
    """Return the distinct products that the exchange lists in the configured product group."""
    product_group_df = vendor_codes.filter(
        col("legal_product_group") == delivery.product_group
    )
    return (
        product_group_df.select(col("product_id").alias("product")).dropna().distinct()
    )


def get_product_underlyings(product_map: DataFrame) -> DataFrame:
    """Return each mapped product with its `underlying` equity."""
    return product_map.select("product", col("file_prefix").alias("underlying"))


def get_listed_options(raw: RawInputs, delivery: Delivery = Delivery()) -> DataFrame:
    """Return the line_id and contract terms of every active series whose product is both mapped and listed."""
    products_df = get_product_underlyings(raw.product_map).join(
        get_option_products(raw.vendor_codes, delivery), "product", "left_semi"
    )
    series_df = get_active_series(raw.series_lines, delivery).filter(_has_real_strike())
    contract_terms = {
        "strike": shift_decimals("current_strike", "strike_decimals"),
        "lot_size": col("shares_per_contract"),
    }
    return lookup_join(
        series_df.withColumns(contract_terms), products_df, "product"
    ).select("line_id", *schemas.TERMS)


def build_instruments(raw: RawInputs, delivery: Delivery = Delivery()) -> DataFrame:
    """Return the listed options with deterministic instrument IDs, assigned from 0 in file order."""
    return number_rows(
        get_listed_options(raw, delivery), ["line_id"], "instrument_id"
    ).select(*schemas.INSTRUMENTS)


def find_rejected_series(raw: RawInputs, delivery: Delivery = Delivery()) -> DataFrame:
    """Return the daily series records that produce no instrument, each with its first failed check."""
    products_df = get_product_underlyings(raw.product_map).join(
        get_option_products(raw.vendor_codes, delivery).withColumn(
            "in_group", lit(True)
        ),
        "product",
        "left",
    )
    checks = {
        "malformed": col("well_formed"),
        **_build_series_checks(delivery),
        "unmapped_product": col("underlying").isNotNull(),
        "product_group": col("in_group"),
        "low_strike": _has_real_strike(),
    }
    return (
        lookup_join(
            validate_series_lines(
                filter_delivery_date_lines(raw.series_lines, delivery)
            ),
            products_df,
            "product",
            "left",
        )
        .select("line_id", first_failed_check(checks).alias("reason"), "line_text")
        .filter("reason IS NOT NULL")
    )
