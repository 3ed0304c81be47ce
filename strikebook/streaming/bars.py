"""Hourly open, high, low and close (OHLC) bars of traded premiums per instrument."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from strikebook.functions.dates import utc_hour
from strikebook.functions.numeric import is_positive
from strikebook.sources.versioned import VersionedTable
from strikebook.streaming.runner import start_query

_TRADE_STRUCT = "struct<traded_at: timestamp, deal_id: bigint, premium: double>"


def table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of partial aggregates that late deals can be merged into; see `read` for the OHLC view."""
    schema = {
        "instrument_id": "bigint",
        "hour_start": "timestamp",
        "first_trade": _TRADE_STRUCT,
        "high_premium": "double",
        "low_premium": "double",
        "last_trade": _TRADE_STRUCT,
        "contracts": "bigint",
        "premium_total": "double",
    }
    trade_date = "date_from_unix_date(int(floor(unix_seconds(hour_start) / 86400)))"
    return VersionedTable(
        spark,
        f"{output_dir}/premium_bars",
        schema,
        ["instrument_id", "hour_start"],
        trade_date,
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current bars with their open, high, low, close and volume-weighted average premium."""
    return (
        table(spark, output_dir)
        .read()
        .selectExpr(
            "instrument_id",
            "hour_start",
            "first_trade.premium AS open_premium",
            "high_premium",
            "low_premium",
            "last_trade.premium AS close_premium",
            "contracts",
            "premium_total / contracts AS mean_premium",
        )
    )


def start(
    deals_df: DataFrame, output_dir: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start aggregating deals into hourly bars, accepting arbitrarily late data. A watermarked aggregation would need
    unbounded streaming state for that, so each micro-batch is merged into the affected date partitions instead.
    """
    spark = deals_df.sparkSession
    bars_table = table(spark, output_dir)
    trade = struct("traded_at", "deal_id", "premium")
    single_deal_bars_df = deals_df.filter(
        (col("volume") > 0) & is_positive("premium")
    ).select(
        "instrument_id",
        utc_hour("traded_at").alias("hour_start"),
        trade.alias("first_trade"),
        col("premium").alias("high_premium"),
        col("premium").alias("low_premium"),
        trade.alias("last_trade"),
        col("volume").alias("contracts"),
        (col("volume") * col("premium")).alias("premium_total"),
    )
    aggregations = {
        "first_trade": F.min,
        "high_premium": F.max,
        "low_premium": F.min,
        "last_trade": F.max,
        "contracts": F.sum,
        "premium_total": F.sum,
    }
    writer = single_deal_bars_df.writeStream.foreachBatch(
        partial(bars_table.accumulate, **aggregations)
    )
    return [start_query(spark, writer, output_dir, "premium_bars", every)]
