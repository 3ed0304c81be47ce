"""Aggregate deals into one signed margin amount per counterparty.

Options are valued once per instrument rather than per deal. The deals are then scanned once and partially
aggregated before the shuffle, so a counterparty with many deals does not cause skew.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, when

from strikebook.book.positions import explode_legs
from strikebook.functions.formats import round_to_cents, counterpart_label
from strikebook.functions.numeric import is_finite
from strikebook.market.closes import closes
from strikebook.operators.joins import lookup_join
from strikebook.pricing.values import (
    compare_value_changes,
    quotes,
    with_standard_values,
)
from strikebook.settings import Valuation
from strikebook.sources import handover


@dataclass(frozen=True)
class Book:
    """Deals together with the instruments, prices and settings needed to value them."""

    deals: DataFrame
    instruments: DataFrame
    prices: DataFrame
    valuation: Valuation = Valuation()
    # Source handover files, if any, keyed by name and in the same order as the three tables above.
    files: Mapping[str, handover.CsvFile] = field(default_factory=dict)

    @classmethod
    def from_files(
        cls, spark: SparkSession, input_dir: str, valuation: Valuation = Valuation()
    ) -> "Book":
        """Load a book from the three handover files in `input_dir`. Its deals have no IDs, premiums or timestamps."""
        layouts = (
            handover.DEALS_LAYOUT,
            handover.INSTRUMENTS_LAYOUT,
            handover.PRICES_LAYOUT,
        )
        files = {layout.name: layout.open(spark, input_dir) for layout in layouts}
        return cls(*(file.rows for file in files.values()), valuation, files)

    def watched(self) -> "Book":
        """Return a single-use book that counts malformed lines as its files are read."""
        files = {name: file.watched() for name, file in self.files.items()}
        return (
            Book(*(file.rows for file in files.values()), self.valuation, files)
            if files
            else self
        )

    def stored(self, deal_columns: Sequence[str]) -> "Book":
        """Return a book with its files parsed once and materialized, pruning the deal file to `deal_columns`."""
        columns_by_file = {handover.DEALS_LAYOUT.name: deal_columns}
        files = {
            name: file.stored(columns_by_file.get(name, ()))
            for name, file in self.files.items()
        }
        return (
            Book(*(file.rows for file in files.values()), self.valuation, files)
            if files
            else self
        )

    def malformed_counts(self) -> dict[str, int]:
        """Return the malformed line count per handover file, omitting files with none."""
        return {
            name: count
            for name, file in self.files.items()
            if (count := file.malformed_count())
        }

    @property
    def deal_names(self) -> list[str]:
        """The columns that identify a deal in reports: deal ID (if present), buyer, seller and instrument."""
        return [
            name
            for name in ("deal_id", "buyer_id", "seller_id", "instrument_id")
            if name in self.deals.columns
        ]

    @cached_property
    def closes(self) -> DataFrame:
        return closes(self.prices, self.valuation)

    @cached_property
    def quotes(self) -> DataFrame:
        return quotes(self.instruments, self.closes, self.valuation)

    def deals_with(
        self, instrument_df: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join the deals to `columns` from `instrument_df`, which must have at most one row per instrument.

        The joined columns replace any denormalized deal columns of the same name.
        """
        dimension_df = instrument_df.select("instrument_id", *columns)
        return lookup_join(
            self.deals.drop(*columns),
            dimension_df,
            "instrument_id",
            how,
            bound=self.instruments,
        )


def position_change(value_change_col: str = "value_change") -> Column:
    """Return the buyer's gain on a deal, or null if a party is missing or the amount is not finite.

    The null excludes the deal from sums, where a NaN would propagate to both parties' totals.
    """
    amount = col("volume") * col("lot_size") * col(value_change_col)
    return when(
        expr("buyer_id IS NOT NULL AND seller_id IS NOT NULL") & is_finite(amount),
        amount,
    )


def compute_position_changes(book: Book, terms: Sequence[str] = ()) -> DataFrame:
    """Return the deals the standard method can value, with `position_change` and the instrument columns in `terms`."""
    deals = book.deals_with(with_standard_values(book.quotes), "value_change", *terms)
    return deals.withColumn("position_change", position_change()).filter(
        "position_change IS NOT NULL"
    )


def build_margin_legs(changes: DataFrame) -> DataFrame:
    """Explode each deal into two legs, with a signed `amount` that credits the buyer and debits the seller."""
    return explode_legs(changes).withColumn(
        "amount", col("side") * col("position_change")
    )


def net_margin(changes: DataFrame) -> DataFrame:
    """Return the unrounded net margin and leg count per counterparty."""
    grouped_legs = build_margin_legs(changes).groupBy("cpty_id")
    return grouped_legs.agg(
        F.sum("amount").alias("net_margin"), F.count("*").alias("leg_count")
    )


def compute_net_margins(deals: DataFrame, **change_exprs: Column) -> DataFrame:
    """Net several position change expressions per counterparty in one pass over `deals`.

    Each keyword produces two columns: `<name>`, the sum (null if the expression is null for all of the
    counterparty's deals), and `<name>_left_out`, the number of legs excluded from that sum.
    """
    sums = (F.sum(col("side") * col(name)).alias(name) for name in change_exprs)
    excluded_counts = (
        count_if(isnull(name)).alias(f"{name}_left_out") for name in change_exprs
    )
    return (
        explode_legs(deals.withColumns(change_exprs))
        .groupBy("cpty_id")
        .agg(*sums, *excluded_counts)
    )


def standard_margins(book: Book) -> DataFrame:
    """Compute net margins for the whole book using the `standard` method."""
    deals = book.deals_with(
        with_standard_values(book.quotes), "value_change", how="left"
    )
    return compute_net_margins(deals, standard=position_change())


def compared_margins(book: Book) -> DataFrame:
    """Compute net margins for the whole book using both the `corrected` and `standard` methods."""
    deals = book.deals_with(
        compare_value_changes(book.quotes), "corrected", "standard", how="left"
    )
    return compute_net_margins(
        deals,
        corrected=position_change("corrected"),
        standard=position_change("standard"),
    )


def format_report(margins: DataFrame, **amount_cols: str) -> DataFrame:
    """Label the counterparties and round each of `amount_cols` to cents, aliased to its keyword."""
    rounded_cols = (
        round_to_cents(column).alias(alias) for alias, column in amount_cols.items()
    )
    return margins.select(
        counterpart_label("cpty_id").alias("counterpart"), *rounded_cols
    )
