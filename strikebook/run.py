"""Resolves a query's input sources and output folder."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strikebook.margin.calls import Book
from strikebook.market.closes import closes, returns
from strikebook.pricing.values import quotes
from strikebook.settings import Settings
from strikebook.sources import handover, raw
from strikebook.sources.raw import RawInputs
from strikebook.sources.tables import read_table, stream_table
from strikebook.workspace import new_scratch_path

_FILE_READERS = {
    "series_lines": raw.read_series_lines,
    "price_lines": raw.read_price_lines,
    "vendor_codes": raw.read_vendor_codes,
    "product_map": raw.read_product_map,
    "instruments": handover.INSTRUMENTS_LAYOUT.read,
    "closing_prices": handover.PRICES_LAYOUT.read,
    "deals": handover.DEALS_LAYOUT.read,
}


class UsageError(ValueError):
    """Raised when the settings are invalid for the query."""


@dataclass(frozen=True)
class QueryContext:
    """Lazy access to a query's inputs in `folder`. Tables are opened on demand, e.g. `ctx["deals"]`."""

    spark: SparkSession
    folder: str
    settings: Settings = Settings()

    def __getitem__(self, name: str) -> DataFrame:
        if name == "price_lines" and self.settings.converted_prices:
            return read_table(self.spark, self.settings.converted_prices, name)
        if self.settings.from_files and name in _FILE_READERS:
            return _FILE_READERS[name](self.spark, self.folder)
        return read_table(self.spark, self.folder, name)

    def stream(self, name: str) -> DataFrame:
        if self.settings.from_files:
            raise UsageError("streams read Parquet tables, not raw or hand-over files")
        return stream_table(self.spark, self.folder, name)

    @cached_property
    def output(self) -> str:
        if not self.settings.output and not self.settings.scratch_output:
            raise UsageError("this query writes files, so it needs an output folder")
        return self.settings.output or new_scratch_path(self.spark, "output")

    @cached_property
    def raw(self) -> RawInputs:
        if not self.settings.from_files:
            return RawInputs(
                self["series_lines"],
                self["price_lines"],
                self["vendor_codes"],
                self["product_map"],
            )
        raw_inputs = raw.read_delivery(self.spark, self.folder, self.settings.delivery)
        return (
            replace(raw_inputs, price_lines=self["price_lines"])
            if self.settings.converted_prices
            else raw_inputs
        )

    @cached_property
    def closes(self) -> DataFrame:
        return closes(self["closing_prices"], self.settings.valuation)

    @cached_property
    def returns(self) -> DataFrame:
        return returns(self.closes)

    @cached_property
    def quotes(self) -> DataFrame:
        return quotes(self["instruments"], self.closes, self.settings.valuation)

    @cached_property
    def book(self) -> Book:
        if self.settings.from_files:
            return Book.from_files(self.spark, self.folder, self.settings.valuation)
        return Book(
            self["deals"],
            self["instruments"],
            self["closing_prices"],
            self.settings.valuation,
        )
