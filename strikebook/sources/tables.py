"""Readers and writers for Parquet tables, each stored as a file or directory named `<name>.parquet`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from strikebook.sources.schemas import TABLES, to_ddl

_STREAM_BATCH_BYTES_PER_CORE = 256 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a file stream. Any backlog is processed in micro-batches sized to the cluster."""
    batch_bytes = _STREAM_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def empty_table(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(dtype).alias(name) for name, dtype in schema.items()))
        .limit(0)
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table `name` in `folder` with `df` and return a DataFrame that reads it back."""
    path = f"{folder}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
