"""Selects the latest or top N rows per group. Each task prunes its rows map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def get_latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row by `order_by` for each group of `keys`, with any `extra_aggs` appended as columns.

    This is a plain aggregation, so it also works on streaming DataFrames.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest"), *extra_aggs
    )
    columns = [name if name in keys else f"_latest.{name}" for name in df.columns]
    return grouped.select(*columns, *grouped.columns[len(keys) + 1 :])


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, numbered from 1 in the column named by `rank`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)
