"""Joins the deal stream with the change feed to detect deals that are cancelled within minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from strikebook.functions.dates import seconds_between, utc_date
from strikebook.operators.joins import lookup_join
from strikebook.sources.journal import Journal
from strikebook.sources.versioned import VersionedTable, day_and_bucket
from strikebook.streaming.runner import start_query

_DEAL_SCHEMA = {"deal_id": "bigint", "instrument_id": "bigint", "volume": "int"}
_MATCH_SCHEMA = {"event_id": "bigint", **_DEAL_SCHEMA, "seconds_after": "bigint"}
_TRADE_SCHEMA = {**_DEAL_SCHEMA, "traded_at": "timestamp", "day": "date"}
_CANCEL_SCHEMA = {
    "event_id": "bigint",
    "deal_id": "bigint",
    "event_at": "timestamp",
    "day": "date",
}


def table(spark: SparkSession, output_dir: str) -> Journal:
    """Return the output table, which has one row per matched cancellation."""
    return Journal(spark, f"{output_dir}/quick_cancels", _MATCH_SCHEMA)


def start(
    deals_df: DataFrame,
    events_df: DataFrame,
    output_dir: str,
    minutes: int = 15,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start a query that appends each cancellation made within `minutes` after its trade, exactly once.

    Either side may arrive first or arbitrarily late. Streaming state would be unbounded, so both sides are buffered
    in tables partitioned by day and deal ID bucket. A match is emitted by the micro-batch in which its second side
    arrives, which reads only the partitions that could contain the other side.
    """
    spark = deals_df.sparkSession
    max_delay = expr(f"INTERVAL {minutes} MINUTES")
    partition_expr = day_and_bucket(spark, "day", "deal_id")
    trades_table = VersionedTable(
        spark, f"{output_dir}/quick_cancels_trades", _TRADE_SCHEMA, (), partition_expr
    )
    cancels_table = VersionedTable(
        spark, f"{output_dir}/quick_cancels_events", _CANCEL_SCHEMA, (), partition_expr
    )
    traded_at = col("traded_at")
    event_at = col("event_at")
    lookback_days = explode(sequence(utc_date(event_at - max_delay), "day")).alias(
        "day"
    )
    lookahead_days = explode(sequence("day", utc_date(traded_at + max_delay))).alias(
        "day"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trades_table.upsert(batch_df.filter("event_id IS NULL"), batch_id)
        batch_cancels_df = batch_df.filter("event_id IS NOT NULL").select(
            *_CANCEL_SCHEMA
        )
        existing_cancels_df = cancels_table.read(
            before=batch_id, beside=batch_cancels_df
        )
        cancels_table.upsert(
            batch_cancels_df.distinct().join(
                existing_cancels_df, "event_id", "left_anti"
            ),
            batch_id,
        )

        new_trades_df = trades_table.changed_in(batch_id)
        new_cancels_df = cancels_table.changed_in(batch_id)
        candidate_trades_df = trades_table.read(
            matching=new_cancels_df.select("deal_id", lookback_days)
        )
        buffered_cancels_df = cancels_table.read(
            before=batch_id, beside=new_trades_df.select("deal_id", lookahead_days)
        )
        joined_df = lookup_join(
            new_cancels_df.drop("day"), candidate_trades_df, "deal_id"
        ).unionByName(
            lookup_join(buffered_cancels_df.drop("day"), new_trades_df, "deal_id")
        )
        matches_df = joined_df.filter(
            event_at.between(traded_at, traded_at + max_delay)
        )
        table(spark, output_dir).append(
            matches_df.withColumn(
                "seconds_after", seconds_between(traded_at, event_at)
            ),
            batch_id,
        )

    combined_df = deals_df.select(*_DEAL_SCHEMA, "traded_at").unionByName(
        events_df.filter("event_kind = 'CANCEL'").select(
            "event_id", "deal_id", "event_at"
        ),
        allowMissingColumns=True,
    )
    with_day_df = combined_df.withColumn("day", utc_date(coalesce(traded_at, event_at)))
    return [
        start_query(
            spark,
            with_day_df.writeStream.foreachBatch(process_batch),
            output_dir,
            "quick_cancels",
            every,
        )
    ]
