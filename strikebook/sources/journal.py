"""An append-only Parquet table for streaming micro-batch output."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strikebook.sources import filesystem
from strikebook.sources.schemas import to_ddl
from strikebook.sources.tables import empty_table


@dataclass(frozen=True)
class Journal:
    """A table partitioned by batch ID for idempotent writes: a batch replayed after a crash overwrites its partition."""

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        batch_df.select(*self.columns).write.mode("overwrite").parquet(
            f"{self.folder}/batch_id={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read the rows from all batches."""
        if not filesystem.exists(self.spark, self.folder):
            return empty_table(self.spark, self.columns)
        return (
            self.spark.read.schema(to_ddl(self.columns))
            .parquet(self.folder)
            .select(*self.columns)
        )
