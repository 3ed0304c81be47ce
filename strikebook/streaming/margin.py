"""Incrementally update each counterparty's net margin from a stream of deals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strikebook.margin.calls import Book, build_margin_legs
from strikebook.margin.controls import compute_instrument_states, validate_deals
from strikebook.sources.journal import Journal
from strikebook.sources.schemas import TICKET
from strikebook.sources.versioned import VersionedTable
from strikebook.streaming.runner import start_query
from strikebook.workspace import spill


def table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of cumulative, unrounded net margin per counterparty."""
    schema = {
        "cpty_id": "bigint",
        "leg_count": "bigint",
        "net_margin": "double",
        "last_booked_at": "timestamp",
    }
    return VersionedTable(spark, f"{output}/live_margin", schema, ["cpty_id"])


def quarantine(spark: SparkSession, output: str) -> Journal:
    """Return the journal of deals excluded from the totals, with their rejection reasons."""
    return Journal(
        spark,
        f"{output}/live_margin_quarantine",
        {"deal_id": "bigint", **TICKET, "reason": "string"},
    )


def start(book: Book, output: str, every: str | None = None) -> list[StreamingQuery]:
    """Start the margin query on the `book.deals` stream. Instruments are valued once, at startup.

    Totals are stored in the table rather than in streaming state. This keeps adaptive query execution (AQE)
    enabled, which the join needs to handle skew from heavily traded instruments.
    """
    spark = book.deals.sparkSession
    totals = table(spark, output)
    quarantine_journal = quarantine(spark, output)
    instrument_states = spill(compute_instrument_states(book))
    instrument_count = instrument_states.count()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_deals(
            batch_df, instrument_states, instrument_count
        ).select(*quarantine_journal.columns, "position_change", "booked_at")
        validated.persist()
        try:
            quarantine_journal.append(
                validated.filter("position_change IS NULL"), batch_id
            )
            margin_deltas = build_margin_legs(
                validated.filter("position_change IS NOT NULL")
            ).selectExpr(
                "cpty_id",
                "1L AS leg_count",
                "amount AS net_margin",
                "booked_at AS last_booked_at",
            )
            totals.accumulate(
                margin_deltas,
                batch_id,
                leg_count=F.sum,
                net_margin=F.sum,
                last_booked_at=F.max,
            )
        finally:
            validated.unpersist()

    # Select the required columns up front, since Spark does not prune columns through foreachBatch.
    deals = book.deals.select("deal_id", *TICKET, "lot_size", "booked_at")
    return [
        start_query(
            spark,
            deals.writeStream.foreachBatch(process_batch),
            output,
            "live_margin",
            every,
        )
    ]
