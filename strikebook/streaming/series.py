"""Ingest the exchange's series files as they arrive and maintain the latest terms of each series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from strikebook.delivery.merges import series_sightings
from strikebook.functions.numeric import shift_decimals
from strikebook.operators.ranking import get_latest_per_group
from strikebook.sources.lines import validate_series_lines
from strikebook.sources.schemas import TEXT_LINES, to_ddl
from strikebook.sources.versioned import VersionedTable
from strikebook.streaming.runner import start_query, upsert_into
from strikebook.workspace import repartition_fixed


def table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of latest series terms, keyed by ISIN."""
    schema = {
        "isin": "string",
        "first_seen": "date",
        "last_seen": "date",
        "product": "string",
        "call_put": "string",
        "expiry": "date",
        "strike": "double",
        "lot_size": "double",
        "status": "string",
    }
    return VersionedTable(spark, f"{output}/live_series", schema, ["isin"])


def quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw lines that were quarantined as malformed."""
    return spark.read.schema(to_ddl(TEXT_LINES)).parquet(
        f"{output}/live_series_quarantine"
    )


def start(
    lines: DataFrame, output: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start the series upsert and quarantine streams.

    Records are ranked by file date, so a late-arriving older file does not overwrite newer terms.
    """
    # Repartition to parallelize parsing: a micro-batch is often a single file, read by one task.
    spark = lines.sparkSession
    lines = repartition_fixed(lines, "line_id")
    series_records = series_sightings(lines).select(
        "isin",
        col("file_date").alias("last_seen"),
        "line_id",
        "product",
        "call_put",
        "expiry",
        shift_decimals("current_strike", "strike_decimals").alias("strike"),
        col("shares_per_contract").alias("lot_size"),
        "status",
    )
    latest_series = get_latest_per_group(
        series_records,
        ["isin"],
        ["last_seen", "line_id"],
        F.min("last_seen").alias("first_seen"),
    )
    upsert_writer = latest_series.writeStream.outputMode("update").foreachBatch(
        upsert_into(table(spark, output))
    )
    malformed = (
        validate_series_lines(lines).filter("NOT well_formed").select(*TEXT_LINES)
    )
    quarantine_writer = malformed.writeStream.format("parquet").option(
        "path", f"{output}/live_series_quarantine"
    )
    return [
        start_query(spark, upsert_writer, output, "live_series", every),
        start_query(spark, quarantine_writer, output, "live_series_quarantine", every),
    ]
