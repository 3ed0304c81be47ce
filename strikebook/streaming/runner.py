"""Lifecycle helpers for streaming queries."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strikebook.session import temporary_defaults
from strikebook.sources.versioned import VersionedTable
from strikebook.workspace import task_count

# RocksDB keeps growing state on disk, and changelog checkpointing uploads only each micro-batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints under `output`.

    With a trigger `interval`, such as "1 minute", it runs until stopped; otherwise it processes the available data and ends.
    A query copies the session config at startup, so defaults for unset options are applied only while it starts.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with temporary_defaults(
        spark,
        {
            **_STATE_STORE_DEFAULTS,
            "spark.sql.shuffle.partitions": str(task_count(spark)),
        },
    ):
        return (
            writer.option("checkpointLocation", f"{output}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )


def upsert_into(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that upserts the updated rows of a streaming aggregation into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.version < batch_id:
            table.upsert(batch_df, batch_id)
        else:
            # This batch is already committed to the table, but it must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()

    return upsert_batch


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
