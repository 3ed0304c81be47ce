"""Update net positions from new, amended and cancelled deals, handling late, duplicate and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from strikebook.book.amendments import EVENT_ORDER, get_latest_events
from strikebook.book.positions import (
    compute_open_positions,
    compute_position_differences,
)
from strikebook.operators.joins import lookup_join, build_range_filter
from strikebook.sources.schemas import DEAL_EVENTS, TICKET
from strikebook.sources.versioned import VersionedTable, key_bucket
from strikebook.streaming.runner import start_query
from strikebook.workspace import materialize


def table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the open positions table, keyed by counterparty and instrument."""
    schema = {"cpty_id": "bigint", "instrument_id": "bigint", "net_volume": "bigint"}
    key_columns = ["cpty_id", "instrument_id"]
    return VersionedTable(
        spark,
        f"{output}/live_positions",
        schema,
        key_columns,
        key_bucket(spark, *key_columns),
    )


def _open_applied_events_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = {
        name: DEAL_EVENTS[name]
        for name in ["deal_id", *EVENT_ORDER, "event_kind", *TICKET]
    }
    return VersionedTable(
        spark,
        f"{output}/live_positions_events",
        schema,
        ["deal_id"],
        key_bucket(spark, "deal_id"),
    )


def start(
    opening_book: DataFrame, events: DataFrame, output: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start the positions stream.

    An event newer than the last one applied to its deal retracts the old ticket and adds the new one, if any.
    """
    spark = events.sparkSession
    positions = table(spark, output)
    applied_events = _open_applied_events_table(spark, output)
    positions.upsert(compute_open_positions(opening_book), version=0)
    booked_tickets = opening_book.select("deal_id", struct(*TICKET).alias("booked"))
    event_order = struct(*EVENT_ORDER)
    ticket = when(col("event_kind") != "CANCEL", struct(*TICKET))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        deal_ids = batch_df.select("deal_id")
        event_count, range_filter = build_range_filter(deal_ids, "deal_id")
        original_tickets = lookup_join(
            booked_tickets.filter(range_filter),
            deal_ids.distinct(),
            "deal_id",
            "left_semi",
            event_count,
        )
        previous_events = applied_events.read(before=version, matching=deal_ids).select(
            "deal_id", event_order.alias("last_made"), ticket.alias("last_ticket")
        )
        newer_events = materialize(
            get_latest_events(batch_df)
            .join(previous_events, "deal_id", "left")
            .filter(col("last_made").isNull() | (event_order > col("last_made")))
            .join(original_tickets, "deal_id", "left")
            .withColumns(
                {
                    "old": expr("IF(last_made IS NULL, booked, last_ticket)"),
                    "new": ticket,
                }
            )
        )
        applied_events.upsert(newer_events, version)
        position_deltas = compute_position_differences(
            newer_events.select("new.*"), newer_events.select("old.*")
        )
        positions.accumulate(
            position_deltas, version, delete_if=col("net_volume") == 0, net_volume=F.sum
        )

    writer = events.select(*applied_events.columns).writeStream.foreachBatch(
        process_batch
    )
    return [start_query(spark, writer, output, "live_positions", every)]
