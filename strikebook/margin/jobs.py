"""Idempotent jobs that write margin results under `output_dir`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from strikebook.book.checks import has_required_handover_fields
from strikebook.functions.numeric import zero_if_null
from strikebook.margin import breakdowns, controls, revisions
from strikebook.margin.calls import (
    Book,
    format_report,
    compared_margins,
    standard_margins,
)
from strikebook.results import JobResult, count_by_label, finish_job
from strikebook.sources import handover
from strikebook.sources.schemas import TICKET
from strikebook.sources.tables import write_table
from strikebook.sources.versioned import VersionedTable
from strikebook.workspace import materialize


def _publish(
    book: Book,
    margin_fn: Callable[[Book], DataFrame],
    layout: handover.CsvLayout,
    output_dir: str,
    method: str,
    **extra_cols: str,
) -> JobResult:
    book = book.watched()
    margins = materialize(margin_fn(book))
    report = format_report(
        margins.filter(col(method).isNotNull()), margin_call=method, **extra_cols
    )
    layout.write_one_file(report, output_dir, order="counterpart")
    excluded_leg_count = margins.agg(zero_if_null(F.sum(f"{method}_left_out"))).first()[
        0
    ]
    malformed_counts = book.malformed_counts()
    metrics = {
        "deals_left_out": excluded_leg_count // 2
        + malformed_counts.get(handover.DEALS_LAYOUT.name, 0)
    }
    if book.files:
        metrics["malformed_lines"] = malformed_counts
    return finish_job(f"call {method} margin", report, **metrics)


def write_margin_calls(book: Book, output_dir: str) -> JobResult:
    """Write the main end-of-day report, with one signed margin call per counterparty.

    The `deals_left_out` metric counts both deals that cannot be valued and malformed lines in the deal file.
    """
    return _publish(
        book, standard_margins, handover.MARGIN_REPORT_LAYOUT, output_dir, "standard"
    )


def write_corrected_margin_calls(book: Book, output_dir: str) -> JobResult:
    """Write the report using the corrected method, including each counterparty's standard call for comparison."""
    return _publish(
        book,
        compared_margins,
        handover.CORRECTED_REPORT_LAYOUT,
        output_dir,
        "corrected",
        original_call="standard",
    )


def export_book(book: Book, output_dir: str) -> Book:
    """Export complete deals, instruments and closes (one directory per equity), and read them back as a book."""
    spark = book.deals.sparkSession
    handover.DEALS_LAYOUT.write(
        book.deals.filter(has_required_handover_fields()), output_dir
    )
    handover.INSTRUMENTS_LAYOUT.write(book.instruments, output_dir)
    handover.PRICES_LAYOUT.write_named(
        book.closes, output_dir, "equity", newest_by="price_date"
    )
    return Book.from_files(spark, output_dir, book.valuation)


def explain_deal_file(book: Book) -> JobResult:
    """Annotate each deal file row with its position change or exclusion reason, and count malformed lines."""
    book = book.stored([*TICKET, "lot_size"])
    validated_df = controls.validate_deals(
        book.deals, controls.compute_instrument_states(book), book.instruments
    )
    result_df = validated_df.select(*TICKET, "lot_size", "position_change", "reason")
    return finish_job(
        "explain deal file", result_df, malformed_lines=book.malformed_counts()
    )


def quarantine_deals(book: Book, output_dir: str) -> JobResult:
    """Write the deals excluded from the margin call to the `unvalued_deals` table."""
    unvalued_df = write_table(
        controls.unvalued_deals(book), output_dir, "unvalued_deals"
    )
    return finish_job(
        "quarantine deals", unvalued_df, left_out=count_by_label(unvalued_df, "reason")
    )


def write_statements(book: Book, output_dir: str) -> JobResult:
    """Write each counterparty's statement to the `margin_statements` table."""
    return finish_job(
        "write statements",
        write_table(breakdowns.build_statements(book), output_dir, "margin_statements"),
    )


def amended_margin(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned margin table maintained by `upsert_amended_margin`."""
    schema = {
        "cpty_id": "bigint",
        "margin_before": "double",
        "margin_after": "double",
        "adjustment": "double",
    }
    return VersionedTable(spark, f"{output_dir}/amended_margin", schema, ["cpty_id"])


def upsert_amended_margin(book: Book, events: DataFrame, output_dir: str) -> JobResult:
    """Upsert each counterparty's margin after the change feed. Amounts are overwritten, so reruns are idempotent."""
    table = amended_margin(events.sparkSession, output_dir)
    # Include existing keys so a counterparty is deleted if all its deals came from an earlier feed and are now cancelled.
    updates_df = revisions.compute_amended_margin(book, events).join(
        table.read().select("cpty_id"), "cpty_id", "full"
    )
    table.upsert(updates_df, table.version + 1, delete_if=isnull("adjustment"))
    return finish_job("upsert amended margin", table.read())
