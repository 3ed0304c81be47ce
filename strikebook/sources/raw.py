"""Readers for the raw files downloaded from the exchange."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from strikebook.settings import Delivery
from strikebook.sources import filesystem
from strikebook.sources.schemas import PRODUCT_MAP, TEXT_LINES, to_ddl
from strikebook.sources.tables import empty_table

VENDOR_CODES_FILE = "vendorcodes.csv"
PRODUCT_MAP_FILE = "productmap.csv"

# Maps the exchange's option product codes for six Helsinki-listed shares to their price file prefixes.
# Used when a delivery does not include a product map.
DEFAULT_PRODUCT_MAP = {
    "ERCB": "ERIBR",
    "ENUR": "STE-R",
    "NOA1": "NOKIA",
    "NOA2": "NOKIA",
    "NOA3": "NOKIA",
    "NOA4": "NOKIA",
    "NOA5": "NOKIA",
    "NOAE": "NOKIA",
    "SMPA": "SAMPO",
    "TLSN": "TELIA1",
    "TTEB": "TIETO",
}


def read_lines(
    spark: SparkSession, folder: str, pattern: str, line_end: str | None = None
) -> DataFrame:
    """Read the files in `folder` that match `pattern` into line_id, file_name and line_text columns.

    Spark assigns a file's splits to partitions in file order, so `line_id` follows line order within
    each file without a shuffle. Lines may end in LF, CRLF or CR unless `line_end` specifies a separator.
    """
    return spark.read.text(f"{folder}/{pattern}", lineSep=line_end).select(
        monotonically_increasing_id().alias("line_id"),
        # The file name is percent-encoded except for plus signs, so escape those before decoding.
        url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("value").alias("line_text"),
    )


def read_series_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all series files in `folder`, regardless of date."""
    return read_lines(spark, folder, "ct*.txt")


def read_price_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read the lines of all price files in `folder`, regardless of date range."""
    return read_lines(spark, folder, "*-????-??-??-????-??-??.csv", line_end)


def _read_delivered_price_lines(
    spark: SparkSession, folder: str, delivery: Delivery
) -> DataFrame:
    if delivery.equities is None:
        pattern = f"*{delivery.price_file_suffix}"
    else:
        pattern = (
            "{"
            + ",".join(
                re.sub(r"([\\*?\[\]{},])", r"\\\1", name)
                for name in delivery.price_files
            )
            + "}"
        )
    if not filesystem.glob_exists(spark, f"{folder}/{pattern}"):
        return empty_table(spark, TEXT_LINES)
    return read_lines(spark, folder, pattern)


def _read_csv_with_header(
    spark: SparkSession, path: str, column_headers: dict[str, str]
) -> DataFrame:
    # Disable column pruning so rows with the wrong field count are dropped regardless of which columns are selected.
    reader = spark.read.options(
        sep=";", header=True, mode="DROPMALFORMED", columnPruning=False
    )
    return reader.csv(path).select(
        *(col(f"`{header}`").alias(name) for name, header in column_headers.items())
    )


def read_vendor_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exchange's product list, ignoring extra columns and column order."""
    column_headers = {
        "product_id": "PRODUCT ID",
        "legal_product_group": "LEGAL PRODUCT GROUP",
    }
    return _read_csv_with_header(spark, f"{folder}/{VENDOR_CODES_FILE}", column_headers)


def read_product_map(spark: SparkSession, folder: str) -> DataFrame:
    """Read the mapping of in-scope products to equities from `folder`, falling back to the default mapping."""
    path = f"{folder}/{PRODUCT_MAP_FILE}"
    if not filesystem.exists(spark, path):
        return spark.createDataFrame(
            list(DEFAULT_PRODUCT_MAP.items()), to_ddl(PRODUCT_MAP)
        )
    products_df = (
        _read_csv_with_header(
            spark, path, {"product": "PRODUCT", "file_prefix": "FILE_PREFIX"}
        )
        .dropna()
        .distinct()
    )
    duplicate_row = products_df.groupBy("product").count().filter("count > 1").first()
    if duplicate_row:
        raise ValueError(
            f"{path} maps product {duplicate_row['product']} to more than one equity"
        )
    return products_df


@dataclass(frozen=True)
class RawInputs:
    """The four inputs of the cleaning job, read from either files or tables."""

    series_lines: DataFrame
    price_lines: DataFrame
    vendor_codes: DataFrame
    product_map: DataFrame

    def fingerprint(self) -> str:
        """Return a hash that changes whenever an input file is added, removed or rewritten."""
        return filesystem.fingerprint(*vars(self).values())


def read_delivery(
    spark: SparkSession, folder: str, delivery: Delivery = Delivery()
) -> RawInputs:
    """Read one day's delivery, opening only the series and price files whose names match its dates."""
    return RawInputs(
        read_lines(spark, folder, delivery.series_file),
        _read_delivered_price_lines(spark, folder, delivery),
        read_vendor_codes(spark, folder),
        read_product_map(spark, folder),
    )
