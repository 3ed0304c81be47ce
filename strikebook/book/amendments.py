"""Change data capture (CDC) for new, amended and cancelled deals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct

from strikebook.operators.ranking import get_latest_per_group
from strikebook.sources.schemas import TICKET

EVENT_ORDER = ["event_at", "event_id"]
CANCELLED = "cancelled"


def is_known_event_type() -> Column:
    """Return whether `event_kind` is exactly NEW, AMEND or CANCEL."""
    return col("event_kind").isin("NEW", "AMEND", "CANCEL")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest valid event per deal. Each event is a full snapshot that supersedes earlier ones."""
    valid_events = events.filter(is_known_event_type()).select(
        "deal_id", *EVENT_ORDER, "event_kind", *TICKET
    )
    return get_latest_per_group(valid_events, ["deal_id"], EVENT_ORDER)


def apply_events(deals: DataFrame, events: DataFrame) -> DataFrame:
    """Merge change events into `deals`, recording each deal's `outcome` and last applied event.

    Cancelled deals are kept as tombstones so that a late-arriving older event cannot restore them.
    """
    ticket = struct(*TICKET)
    changes = get_latest_events(events).select(
        "deal_id", *EVENT_ORDER, "event_kind", ticket.alias("new")
    )
    outcome_expr = f"""CASE
        WHEN new IS NULL THEN 'kept' WHEN event_kind = 'CANCEL' THEN '{CANCELLED}'
        WHEN old IS NULL THEN 'inserted' ELSE 'updated'
    END AS outcome"""
    return (
        deals.select("deal_id", ticket.alias("old"))
        .join(changes, "deal_id", "full")
        .withColumn("ticket", coalesce("new", "old"))
        .selectExpr(
            "deal_id", "ticket.*", outcome_expr, "event_id AS last_event_id", "event_at"
        )
    )


def extract_applied_events(merged_deals: DataFrame) -> DataFrame:
    """Reconstruct the applied events from the output of `apply_events`, using the change feed schema."""
    event_kind_expr = f"IF(outcome = '{CANCELLED}', 'CANCEL', 'AMEND') AS event_kind"
    changed_deals = merged_deals.filter("outcome != 'kept'")
    return changed_deals.selectExpr(
        "deal_id", "event_at", "last_event_id AS event_id", event_kind_expr, *TICKET
    )
