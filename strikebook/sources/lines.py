"""Strict parsers for the exchange's series lists and price histories.

Both take a DataFrame of text lines (line_id, file_name, line_text). Spark's CSV reader is not used: it accepts
numbers such as `1e3`, and whether it drops a malformed line depends on which columns the query selects.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    left,
    length,
    lit,
    right,
    split,
    substring,
    when,
)

from strikebook.functions.dates import parse_compact_date_sql
from strikebook.operators.projection import with_columns_no_pushdown

_NUMBER_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
}
_COMPACT_DATE_PATTERN = "(?!0000)[0-9]{8}"
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_SERIES_FILE_PATTERN = rf"\Act({_COMPACT_DATE_PATTERN})\.txt\z"
_PRICE_FILE_SUFFIX_PATTERN = rf"\A-{_ISO_DATE_PATTERN}-{_ISO_DATE_PATTERN}\.csv\z"
_PRICE_FILE_SUFFIX_LENGTH = len("-yyyy-mm-dd-yyyy-mm-dd.csv")


@dataclass(frozen=True)
class LineLayout:
    """A delimited record format with a fixed number of typed fields and no quoting. Empty fields are parsed as null."""

    separator: str
    date_pattern: str
    fields: dict[str, str]

    @property
    def columns(self) -> list[str]:
        return [name for name in self.fields if name != "unused"]

    def _pattern(self) -> str:
        type_patterns = {
            dtype: f"(?:{regex})?"
            for dtype, regex in {**_NUMBER_PATTERNS, "date": self.date_pattern}.items()
        }
        field_patterns = (
            type_patterns.get(dtype, f"[^{self.separator}]*")
            for dtype in self.fields.values()
        )
        return rf"\A{self.separator.join(field_patterns)}\z"

    def _typed(self, field_expr: str, dtype: str) -> str:
        if dtype == "date" and self.date_pattern == _COMPACT_DATE_PATTERN:
            return parse_compact_date_sql(field_expr)
        return f"try_cast(nullif({field_expr}, '') AS {dtype})"

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add the typed columns and a `well_formed` flag that always validates every field."""
        line = col("line_text")
        split_df = with_columns_no_pushdown(
            lines_df,
            _fields=when(line.rlike(self._pattern()), split(line, self.separator)),
        )
        field_exprs = {
            name: f"get(_fields, {index})" for index, name in enumerate(self.fields)
        }
        typed_df = split_df.selectExpr(
            "*",
            *(
                f"{self._typed(field_exprs[n], self.fields[n])} AS {n}"
                for n in self.columns
            ),
        )
        # The regex cannot detect integer overflow or invalid dates, so check that those casts succeeded.
        range_checks = [
            f"({field_exprs[name]} = '' OR {name} IS NOT NULL)"
            for name, dtype in self.fields.items()
            if dtype in ("int", "bigint", "date")
        ]
        well_formed = expr(" AND ".join(["_fields IS NOT NULL", *range_checks]))
        return with_columns_no_pushdown(typed_df, well_formed=well_formed).drop(
            "_fields"
        )


# Schemas of the two file formats, with fields in file order.
SERIES_LAYOUT = LineLayout(
    separator=" ",
    date_pattern=_COMPACT_DATE_PATTERN,
    fields={
        "first_char": "string",
        "product": "string",
        "call_put": "string",
        "expiry": "date",
        "unused": "string",
        "current_strike": "double",
        "strike_decimals": "int",
        "version_number": "int",
        "status": "string",
        "isin": "string",
        "exchange_code": "string",
        "currency": "string",
        "currency_decimal_shift": "int",
        "type_month_code": "string",
        "expiration_year": "int",
        "original_strike": "double",
        "generation_number": "int",
        "original_strike_decimals": "int",
        "shares_per_contract": "double",
        "delivery_multiplier": "double",
    },
)
PRICE_LAYOUT = LineLayout(
    separator=";",
    date_pattern=_ISO_DATE_PATTERN,
    fields={
        "price_date": "date",
        "bid": "double",
        "ask": "double",
        "open_price": "double",
        "high_price": "double",
        "low_price": "double",
        "close_price": "double",
        "average_price": "double",
        "total_volume": "bigint",
        "turnover": "double",
        "trades": "int",
        "unused": "string",
    },
)


def series_file_date() -> Column:
    """Extract the date from a `ct<yyyyMMdd>.txt` file name; return null for any other name."""
    return when(
        col("file_name").rlike(_SERIES_FILE_PATTERN),
        expr(parse_compact_date_sql("substr(file_name, 3, 8)")),
    )


def price_file_end_date() -> Column:
    """Extract the end date, as a string, from an `<equity>-<start date>-<end date>.csv` file name."""
    return substring("file_name", -len("yyyy-mm-dd.csv"), len("yyyy-mm-dd"))


def is_series_record() -> Column:
    """Return a predicate that excludes blank lines and comments in a series file."""
    line = col("line_text")
    return (line != "") & ~line.startswith("!")


def is_price_record() -> Column:
    """Return a predicate that excludes blank lines, the separator hint and the header in a price file."""
    line = col("line_text")
    return (line != "") & ~line.startswith("sep=") & ~line.startswith("Date;")


def validate_series_lines(lines_df: DataFrame) -> DataFrame:
    """Parse every series record, adding its typed columns and the `well_formed` flag."""
    return SERIES_LAYOUT.parse(lines_df.filter(is_series_record()))


def validate_price_lines(lines_df: DataFrame) -> DataFrame:
    """Parse every price line, adding the equity from its file name, its typed columns and the `well_formed` flag."""
    equity = left("file_name", length("file_name") - _PRICE_FILE_SUFFIX_LENGTH)
    suffix = right("file_name", lit(_PRICE_FILE_SUFFIX_LENGTH))
    with_equity_df = with_columns_no_pushdown(
        lines_df,
        equity=when(suffix.rlike(_PRICE_FILE_SUFFIX_PATTERN), equity).otherwise(""),
    )
    well_formed = (
        col("well_formed") & col("price_date").isNotNull() & (col("equity") != "")
    )
    return PRICE_LAYOUT.parse(with_equity_df).withColumn("well_formed", well_formed)


def parse_series(lines_df: DataFrame) -> DataFrame:
    """Parse series lines into typed rows, dropping malformed lines."""
    return (
        validate_series_lines(lines_df)
        .filter("well_formed")
        .select("line_id", "file_name", *SERIES_LAYOUT.columns)
    )


def parse_prices(lines_df: DataFrame) -> DataFrame:
    """Parse price lines into typed rows, dropping malformed lines."""
    return (
        validate_price_lines(lines_df)
        .filter("well_formed")
        .select("line_id", "file_name", "equity", *PRICE_LAYOUT.columns)
    )
