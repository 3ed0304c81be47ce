"""Split an ordered corpus into contiguous shards of roughly equal byte size.

Rows are range-partitioned by the sort keys. Per-partition totals give each partition's starting offset, so every task
can convert its local cumulative sum to a global one. Only one row per partition and one per shard are collected.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from strikebook.llm.batches import columns_except, encode_utf8
from strikebook.workspace import materialize

_RECORD_HEADER_BYTES = 8
_ADDED_COLUMNS = ("size", "byte_offset", "shard", "slot")


def record_size() -> Column:
    """Return a document's size in bytes: the UTF-8 length of `text` (0 if null) plus the record header."""
    return octet_length(encode_utf8("text")).cast("bigint") + _RECORD_HEADER_BYTES


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add each row's `size` and its zero-based global `byte_offset`, `shard` and consecutive `slot` in that shard.

    A row is assigned to the shard containing its midpoint, so each shard deviates from the target size by less than
    the largest row. A row larger than the target size can leave a shard empty. Null or negative sizes count as 0.
    Nulls sort first in `order_by`. Tied rows, including duplicates, each get their own slot in unspecified order.
    Existing columns with these four names are replaced and all others are preserved. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    # Break ties by input partition id so that large groups of tied rows can be spread across tasks.
    sort_keys = {
        f"key{i}": col(key) if isinstance(key, str) else key
        for i, key in enumerate(order_by)
    }
    sort_keys["origin"] = spark_partition_id()
    keyed_df = df.select(
        struct(*columns_except(df, _ADDED_COLUMNS)).alias("row"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    partitioned_df = materialize(
        sorted_df.select("row", "size", spark_partition_id().alias("part"))
    )

    partition_offsets, total_bytes, total_rows = {}, 0, 0
    for part_id, part_bytes, part_rows in sorted(
        partitioned_df.groupBy("part").agg(F.sum("size"), count("*")).collect()
    ):
        partition_offsets[part_id] = (total_bytes, total_rows)
        total_bytes, total_rows = total_bytes + part_bytes, total_rows + part_rows
    doubled_boundaries = np.array(
        [
            -(-2 * max(total_bytes, 1) * shard // num_shards)
            for shard in range(1, num_shards)
        ],
        np.int64,
    )

    def assign_batch_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        next_offsets = None
        for batch in filter(len, batches):
            offset, position = (
                next_offsets or partition_offsets[batch["part"][0].as_py()]
            )
            sizes = batch["size"].to_numpy()
            ends = offset + np.cumsum(sizes)
            next_offsets = (int(ends[-1]), position + len(batch))
            shard_ids = np.searchsorted(
                doubled_boundaries, 2 * ends - sizes, side="right"
            ).astype(np.int32)
            new_columns = {
                "byte_offset": ends - sizes,
                "shard": shard_ids,
                "position": position + np.arange(len(batch)),
            }
            yield pa.record_batch(
                [*batch.columns, *map(pa.array, new_columns.values())],
                [*batch.schema.names, *new_columns],
            )

    def with_positions(input_df: DataFrame) -> DataFrame:
        new_fields = StructType.fromDDL(
            "byte_offset bigint, shard int, position bigint"
        )
        return input_df.mapInArrow(
            assign_batch_positions, StructType([*input_df.schema, *new_fields])
        )

    shard_starts_df = (
        with_positions(partitioned_df.drop("row"))
        .groupBy("shard")
        .agg(F.min("position").alias("first"))
    )
    slot = (col("position") - col("first")).alias("slot")
    return (
        with_positions(partitioned_df)
        .join(broadcast(shard_starts_df), "shard")
        .select("row.*", "size", "byte_offset", "shard", slot)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard. `path` must not already exist.

    No further shuffle is needed: a large shard is written by several tasks, with each file sorted by slot.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
