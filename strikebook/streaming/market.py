"""Incrementally update each equity's latest prices and volatility from price loads and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, inline, struct
from pyspark.sql.streaming import StreamingQuery

from strikebook.market.closes import CLOSE_KEY, get_latest_closes, filter_valid_loads
from strikebook.market.volatility import level_volatility
from strikebook.operators.ranking import get_latest_per_group
from strikebook.settings import Valuation
from strikebook.sources.versioned import VersionedTable
from strikebook.streaming.runner import start_query


def table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the live market data table, keyed by equity."""
    schema = {
        "equity": "string",
        "last_date": "date",
        "last_price": "double",
        "previous_price": "double",
        "observations": "bigint",
        "volatility": "double",
        "window": "array<struct<price_date: date, price: double, loaded_at: timestamp>>",
    }
    return VersionedTable(spark, f"{output}/live_market_data", schema, ["equity"])


def start(
    loads: DataFrame,
    output: str,
    valuation: Valuation = Valuation(),
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start the market data stream. Each equity's `window` of recent closes is the only state required:
    closes can be corrected but not deleted, so a date evicted from the window never re-enters it.
    """
    spark = loads.sparkSession
    market_table = table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_loads = filter_valid_loads(batch_df, valuation)
        stored_closes = market_table.read(
            before=batch_id, matching=valid_loads.select("equity")
        ).select("equity", inline("window"))
        closes = get_latest_per_group(
            valid_loads.select(*stored_closes.columns).unionByName(stored_closes),
            CLOSE_KEY,
            ["loaded_at", "price"],
        )
        updates = (
            get_latest_closes(closes, valuation.observations)
            .groupBy("equity")
            .agg(
                F.max("price_date").alias("last_date"),
                expr("max(IF(recency = 1, price, NULL))").alias("last_price"),
                expr("max(IF(recency = 2, price, NULL))").alias("previous_price"),
                count("*").alias("observations"),
                level_volatility().alias("volatility"),
                collect_list(struct("price_date", "price", "loaded_at")).alias(
                    "window"
                ),
            )
        )
        market_table.upsert(updates, batch_id)

    return [
        start_query(
            spark,
            loads.writeStream.foreachBatch(process_batch),
            output,
            "live_market_data",
            every,
        )
    ]
