"""Detects skewed groups that are too large for one task and distributes them across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from strikebook.functions.numeric import zero_if_null
from strikebook.operators.joins import lookup_join
from strikebook.workspace import get_replica_count, task_count

MIN_SKEW_ROWS_SETTING = "spark.strikebook.smallestCrowd"
# Below this row count, sorting in one task is faster than redistributing the rows.
_DEFAULT_MIN_SKEW_ROWS = 50_000
_BUCKETS_PER_TASK = 64
_PIECES_PER_SLICE = 8


def build_skew_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching groups with more than half the average rows per task, or None if there are none.

    Rows are counted by hash bucket, a few dozen per task, to keep the shuffle small. Small groups that
    share a bucket with a skewed group also match the predicate.
    """
    spark = df.sparkSession
    num_tasks = task_count(spark)
    bucket = pmod(xxhash64(*keys), lit(num_tasks * _BUCKETS_PER_TASK))
    sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        int(spark.conf.get(MIN_SKEW_ROWS_SETTING, str(_DEFAULT_MIN_SKEW_ROWS))),
        sum(sizes.values()) / num_tasks / 2,
    )
    skewed_ids = [bucket_id for bucket_id, size in sizes.items() if size > threshold]
    return bucket.isin(skewed_ids) if skewed_ids else None


def assign_balanced_slices(
    df: DataFrame,
    key: str,
    salt_col: str,
    rows_per_slice: int,
    num_tasks: int | None = None,
) -> tuple[DataFrame, int]:
    """Add a `slice` column that partitions the rows about evenly, and return the result with the slice count.

    Rows with the same `key` stay together unless they would fill much of a slice. Such hot keys are salted
    by `salt_col`, which must differ between their rows, and flagged `is_shared`. The slice count is a multiple
    of `num_tasks`, which defaults to the session's task count.
    """
    num_rows = df.count()
    num_tasks = num_tasks or task_count(df.sparkSession)
    num_slices = num_tasks * max(1, math.ceil(num_rows / rows_per_slice / num_tasks))
    max_pieces = num_slices * _PIECES_PER_SLICE
    piece_size = num_rows // max_pieces + 1
    hot_keys = (
        df.groupBy(key)
        .agg(ceil(count("*") / piece_size).alias("_pieces"))
        .filter("_pieces > 1")
    )
    salt = zero_if_null(pmod(xxhash64(salt_col), "_pieces"))
    assigned = lookup_join(df, hot_keys, key, "left", bound=max_pieces).withColumns(
        {
            "slice": pmod(F.hash(key) + salt, lit(num_slices)).cast("int"),
            "is_shared": isnotnull("_pieces"),
        }
    )
    return assigned.drop("_pieces"), num_slices


def assign_slices_by_keys(
    df: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> tuple[DataFrame, int]:
    """Add a `slice` column by hashing the first of `keys`, and return the result with the slice count.

    A group with more than half the average rows per slice is hashed by the next key instead, and so on. The last
    key must be unique per row. Null is treated as a regular value, and groups are counted as in `build_skew_filter`.
    """
    num_rows = df.count()
    num_slices = max(
        get_replica_count(df.sparkSession), math.ceil(num_rows / rows_per_slice)
    )
    buckets = [
        pmod(xxhash64(key), lit(num_slices * _BUCKETS_PER_TASK)) for key in keys[:-1]
    ]
    sizes = (
        df.select(posexplode(array(*buckets)).alias("level", "bucket"))
        .groupBy("level", "bucket")
        .count()
    )
    skewed_buckets = sizes.filter(col("count") > num_rows / num_slices / 2).collect()
    slice_hash = xxhash64(keys[0])
    for level, bucket in enumerate(buckets):
        if skewed_ids := [
            row["bucket"] for row in skewed_buckets if row["level"] == level
        ]:
            slice_hash = when(
                bucket.isin(skewed_ids), xxhash64(keys[level + 1])
            ).otherwise(slice_hash)
    return (
        df.withColumn("slice", pmod(slice_hash, lit(num_slices)).cast("int")),
        num_slices,
    )
