"""Idempotent jobs that write a deal book, or a summary of one, under `output_dir`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strikebook.book import amendments, checks, compression, flow, ledger
from strikebook.book.positions import compute_position_differences
from strikebook.book.sampling import generate_random_deals
from strikebook.functions.numeric import is_not_true
from strikebook.margin.calls import Book
from strikebook.results import JobResult, count_by_label, finish_job
from strikebook.settings import Sampling
from strikebook.sources import handover
from strikebook.sources.schemas import TICKET
from strikebook.sources.tables import write_table
from strikebook.sources.versioned import VersionedTable
from strikebook.workspace import materialize


def sample_deals(
    instruments: DataFrame, output_dir: str, sampling: Sampling = Sampling()
) -> JobResult:
    """Generate random deals on `instruments` and write the deal file. This is the second end-of-day job."""
    deals = generate_random_deals(instruments, sampling)
    handover.DEALS_LAYOUT.write(deals, output_dir)
    return finish_job("sample deals", deals, seed=sampling.seed)


def export_deals(deals: DataFrame, output_dir: str) -> JobResult:
    """Write valid deals to the deal file and invalid deals to the `rejected_deals` table.

    Reads the file back and returns its control totals. Fails if the row count doesn't reconcile with the input.
    """
    handover.DEALS_LAYOUT.write(
        deals.filter(checks.has_required_handover_fields()), output_dir
    )
    invalid_deals = deals.filter(~checks.has_required_handover_fields()).select(
        "deal_id", *handover.DEALS_LAYOUT.columns
    )
    rejected_count = write_table(invalid_deals, output_dir, "rejected_deals").count()

    exported_deals = handover.DEALS_LAYOUT.read(deals.sparkSession, output_dir)
    totals = write_table(
        checks.control_totals(exported_deals), output_dir, "control_totals"
    )
    written_count = totals.selectExpr("coalesce(sum(deal_count), 0)").first()[0]
    expected_count = deals.count() - rejected_count
    if written_count != expected_count:
        raise RuntimeError(
            f"the deal file holds {written_count} deals instead of {expected_count}"
        )
    return finish_job(
        "hand over deals", totals, written=written_count, rejected=rejected_count
    )


def amended_book(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned table maintained by `apply_deal_events`. Rows with outcome 'cancelled' are tombstones."""
    schema = {
        "deal_id": "bigint",
        **TICKET,
        "outcome": "string",
        "last_event_id": "bigint",
        "event_at": "timestamp",
    }
    return VersionedTable(spark, f"{output_dir}/amended_book", schema, ["deal_id"])


def apply_deal_events(
    initial_deals: DataFrame, events: DataFrame, output_dir: str
) -> JobResult:
    """Merge events from this and all previous runs into `initial_deals`, store the book and return active deals.

    Arrival order doesn't affect the result. This run's events of unknown type go to the `rejected_events` table.
    """
    rejected = write_table(
        events.filter(is_not_true(amendments.is_known_event_type())).distinct(),
        output_dir,
        "rejected_events",
    )
    book_table = amended_book(initial_deals.sparkSession, output_dir)
    prior_events = amendments.extract_applied_events(book_table.read())
    merged_deals = book_table.replace(
        amendments.apply_events(
            initial_deals,
            events.select(*prior_events.columns).unionByName(prior_events),
        )
    )
    active_deals = merged_deals.filter(
        merged_deals["outcome"] != amendments.CANCELLED
    ).drop("event_at")
    return finish_job(
        "apply deal events",
        active_deals,
        outcomes=count_by_label(merged_deals, "outcome"),
        rejected_events=rejected.count(),
    )


def compress_deals(deals: DataFrame, output_dir: str) -> JobResult:
    """Write the `compressed_deals` table after verifying that all net positions are unchanged."""
    compressed_deals = materialize(compression.compress(deals))
    mismatch_count = compute_position_differences(deals, compressed_deals).count()
    if mismatch_count:
        raise RuntimeError(
            f"compression would change a position, {mismatch_count} in all"
        )
    written_deals = write_table(compressed_deals, output_dir, "compressed_deals")
    return finish_job(
        "compress deals", written_deals, deals_after=written_deals.count()
    )


def summarise_breadth(deals: DataFrame, output_dir: str) -> JobResult:
    """Write sketches to the `weekly_breadth` table and build the report from that table alone."""
    sketches = write_table(
        flow.build_weekly_breadth_sketches(deals), output_dir, "weekly_breadth"
    )
    return finish_job("summarise breadth", flow.build_breadth_report(sketches))


def write_ledger(book: Book, output_dir: str, days: Sequence[date]) -> JobResult:
    """Write each counterparty's account balances for each date in `days` to the `profit_ledger` table."""
    return finish_job(
        "write ledger",
        write_table(
            ledger.compute_daily_accounts(book, days), output_dir, "profit_ledger"
        ),
    )
