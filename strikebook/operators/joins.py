"""Joins from a large, possibly skewed table to a table with few rows per key."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    count,
    last,
    lit,
    octet_length,
    struct,
)

from strikebook.functions.numeric import zero_if_null

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}
_BYTES_PER_FIELD = 8


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _variable_width_bytes(col_name: str, dtype: str) -> Column | None:
    """Return a variable-width value's size in bytes, excluding its fixed-width field, or None for unsupported types."""
    if dtype == "string":
        return octet_length(col_name)
    if dtype in (f"array<{element_type}>" for element_type in _FIXED_WIDTH_TYPES):
        return (array_size(col_name) + 1) * _BYTES_PER_FIELD
    return None


def fits_broadcast(df: DataFrame, bound: DataFrame | int) -> bool:
    """Check whether `df` is guaranteed to fit within the session's broadcast threshold, without evaluating it.

    `bound` is either an upper bound on the row count of `df`, or a table that is cheap to scan and whose rows each
    produce at most one row of `df`. String and array sizes are measured on that table's columns of the same name.
    Any other variable-width column makes the size unknown, so the check fails.
    """
    variable_sizes = {
        (name, dtype): _variable_width_bytes(name, dtype)
        for name, dtype in df.dtypes
        if dtype not in _FIXED_WIDTH_TYPES
    }
    row_bytes = _BYTES_PER_FIELD * (len(df.columns) + 1)
    threshold = _get_broadcast_threshold(df.sparkSession)
    if isinstance(bound, int):
        return not variable_sizes and bound * row_bytes <= threshold
    if threshold < 0 or any(
        size is None or field not in bound.dtypes
        for field, size in variable_sizes.items()
    ):
        return False
    num_rows, *variable_bytes = bound.agg(
        count("*"), *(zero_if_null(F.sum(size)) for size in variable_sizes.values())
    ).first()
    return num_rows * row_bytes + sum(variable_bytes) <= threshold


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    bound: DataFrame | int | None = None,
) -> DataFrame:
    """Equi-join `facts` to `dimension` without sending a hot key's rows to one task.

    If `bound` shows the dimension is small (see `fits_broadcast`), it is broadcast and `facts` is not shuffled.
    Otherwise both sides are shuffled and adaptive query execution (AQE) splits the skewed partitions. AQE can only
    do so when no other operator relies on those shuffles, so a redundant join key is added to prevent
    upstream or downstream aggregations from sharing the join's partitioning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if bound is not None and fits_broadcast(dimension, bound):
        return facts.join(broadcast(dimension), join_keys, how)
    key_hash = F.hash(*join_keys).alias("_route")
    return (
        facts.select("*", key_hash)
        .join(dimension.select("*", key_hash), [*join_keys, "_route"], how)
        .drop("_route")
    )


def build_range_filter(df: DataFrame, col_name: str) -> tuple[int, Column]:
    """Return the row count of `df` and a predicate that `col_name` is between its minimum and maximum in `df`.

    Applying the predicate to the other side of a join lets its scan skip files that cannot match.
    """
    # Collect the bounds as strings, since Python dates before the year 1583 don't round-trip.
    num_rows, *bounds = df.selectExpr(
        "count(*)", f"string(min({col_name}))", f"string(max({col_name}))"
    ).first()
    return num_rows, col(col_name).between(
        *(lit(bound).cast(df.schema[col_name].dataType) for bound in bounds)
    )


def as_of_join(
    facts: DataFrame, history: DataFrame, key: str, date_col: str, valid_from: str
) -> DataFrame:
    """Join each fact to the latest `history` row for its key dated on or before the fact's `date_col`.

    `history` has one row per key and `valid_from` date; unmatched facts get nulls. Only the distinct
    (key, date) pairs are sorted with the history, so window partition size is bounded by the number of dates.
    """
    payload = struct(*(name for name in history.columns if name != key))
    versions = history.select(
        key,
        col(valid_from).alias(date_col),
        payload.alias("_row"),
        lit(False).alias("_asked"),
    )
    lookup_keys = facts.select(key, date_col).distinct().withColumn("_asked", lit(True))
    running_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        versions.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_row", last("_row", ignorenulls=True).over(running_window))
        .filter("_asked")
        .select(key, date_col, "_row.*")
    )
    return lookup_join(facts, matches, [key, date_col], "left")
