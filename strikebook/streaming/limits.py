"""Alerts for counterparties that exceed their daily contract volume limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from strikebook.book.positions import BUYS, explode_legs
from strikebook.functions.dates import utc_date
from strikebook.operators.joins import lookup_join
from strikebook.operators.ordering import GroupAggregator, apply_per_group
from strikebook.sources.versioned import VersionedTable, day_and_bucket
from strikebook.streaming.runner import start_query

_DAY_KEYS = ["cpty_id", "trade_date"]
_DAILY_TOTAL_SCHEMA = {
    "cpty_id": "bigint",
    "trade_date": "date",
    "daily_limit": "bigint",
    "day_volume": "bigint",
}
_ALERT_SCHEMA = {
    **_DAILY_TOTAL_SCHEMA,
    "breach_deal_id": "bigint",
    "breached_at": "timestamp",
}
_LEG_SCHEMA = {
    "cpty_id": "bigint",
    "trade_date": "date",
    "traded_at": "timestamp",
    "deal_id": "bigint",
    "contracts": "bigint",
}


def table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the alerts table, keyed by counterparty and trade date."""
    return VersionedTable(
        spark, f"{output}/limit_breaches", _ALERT_SCHEMA, _DAY_KEYS, "trade_date"
    )


def start(
    deals: DataFrame, counterparties: DataFrame, output: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start the alert stream. Each alert identifies the first deal to breach the limit in event-time order.

    Each micro-batch updates its counterparties' daily totals. Only when a total exceeds the limit are that day's deals
    read from the journal and sorted, and only up to any known breach, since a late deal can never move a breach later.
    All three tables are partitioned by trade date, so a late deal touches only the partitions for its own date.
    """
    spark = deals.sparkSession
    alerts = table(spark, output)
    totals = VersionedTable(
        spark,
        f"{output}/limit_breaches_totals",
        _DAILY_TOTAL_SCHEMA,
        _DAY_KEYS,
        "trade_date",
    )
    partitioning = day_and_bucket(spark, "trade_date", "cpty_id")
    journal = VersionedTable(
        spark, f"{output}/limit_breaches_journal", _LEG_SCHEMA, (), partitioning
    )
    limits = counterparties.filter("daily_limit IS NOT NULL").select(
        "cpty_id", "daily_limit"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal.upsert(batch_df, batch_id)
        batch_totals = (
            journal.changed_in(batch_id)
            .groupBy(*_DAY_KEYS)
            .agg(F.sum("contracts").alias("day_volume"))
        )
        totals.accumulate(
            batch_totals.join(limits, "cpty_id"),
            batch_id,
            daily_limit=F.max,
            day_volume=F.sum,
        )

        over_limit = totals.changed_in(batch_id).filter("day_volume > daily_limit")
        known_breaches = alerts.read(before=batch_id, beside=over_limit).select(
            *_DAY_KEYS, "breached_at"
        )
        candidates = lookup_join(
            journal.read(beside=over_limit),
            over_limit.join(known_breaches, _DAY_KEYS, "left"),
            _DAY_KEYS,
            bound=over_limit,
        )
        candidates = candidates.filter(
            "breached_at IS NULL OR traded_at <= breached_at"
        )
        alerts.upsert(
            apply_per_group(candidates, _DAY_KEYS, _find_first_breaches), batch_id
        )

    trades = deals.filter("volume IS NOT NULL").withColumn(
        "trade_date", utc_date("traded_at")
    )
    return [
        start_query(
            spark,
            _to_party_legs(trades).writeStream.foreachBatch(process_batch),
            output,
            "limit_breaches",
            every,
        )
    ]


def _to_party_legs(trades: DataFrame) -> DataFrame:
    """Return one row per deal and counterparty with the absolute volume as `contracts`. Self-trades count once."""
    legs = explode_legs(trades).filter(
        f"cpty_id IS NOT NULL AND (side = {BUYS} OR buyer_id IS DISTINCT FROM seller_id)"
    )
    return legs.selectExpr(
        *_DAY_KEYS, "traded_at", "deal_id", "abs(bigint(volume)) AS contracts"
    )


def _find_first_breaches(candidates: DataFrame, days: GroupAggregator) -> DataFrame:
    """Return the first deal per counterparty and day whose running total exceeds the limit. Limits may be negative."""
    return (
        days.running_sum(
            candidates,
            ["traded_at", "deal_id"],
            so_far="contracts",
            deals_so_far=lit(1),
        )
        .filter(
            "so_far > daily_limit AND (so_far - contracts <= daily_limit OR deals_so_far = 1)"
        )
        .selectExpr(
            *_DAILY_TOTAL_SCHEMA,
            "deal_id AS breach_deal_id",
            "traded_at AS breached_at",
        )
    )
