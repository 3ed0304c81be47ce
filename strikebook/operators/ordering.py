"""Row numbers and running totals over groups of any size.

A window function sorts each group in one task, which is fastest unless a group is skewed. Skewed groups are
instead range-partitioned into evenly sized slices: each slice is aggregated independently and then merged
with the aggregate of the preceding slices. Only one summary per slice is shared, so the broadcast size
grows with the number of tasks rather than with the data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from strikebook.functions.numeric import zero_if_null
from strikebook.operators.joins import lookup_join
from strikebook.operators.skew import build_skew_filter
from strikebook.workspace import materialize

# `monotonically_increasing_id` stores the row index in its lower bits and the partition ID in its upper bits.
_ROW_BITS = 33

_Aggregate = Callable[[Column | str], Column]
_Merge = Callable[[str, str], Column]


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % 2**_ROW_BITS


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Number all rows consecutively from `start`, sorted by `order_by`, which must uniquely identify each row."""
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_slice": spark_partition_id(), output_col: row_index_in_partition()}
        )
    )
    slice_sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
        initial=start,
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
    return partitioned.withColumn(output_col, col(output_col) + offset).drop("_slice")


@dataclass(frozen=True)
class GroupAggregator:
    """Computes running aggregates grouped by `keys`, processing each group in a single task.

    The keys must not be null, and `order_by` must uniquely identify each row within a group.
    """

    keys: Sequence[str]

    def running_sum(
        self, df: DataFrame, order_by: Sequence[str], **values: Column | str
    ) -> DataFrame:
        """Add a column for each entry in `values` with its group's cumulative sum, including the current row."""
        return self._running(
            df,
            order_by,
            values,
            F.sum,
            lambda local, prefix: zero_if_null(local) + zero_if_null(prefix),
        )

    def running_max(
        self, df: DataFrame, order_by: Sequence[str], **values: Column | str
    ) -> DataFrame:
        """Like `running_sum`, but compute the cumulative maximum, ignoring nulls."""
        return self._running(df, order_by, values, F.max, greatest)

    def total(self, df: DataFrame, **values: Column | str) -> DataFrame:
        """Add a column for each entry in `values` with its sum over the whole group."""
        group_window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: F.sum(value).over(group_window) for name, value in values.items()}
        )

    def _running(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        values: Mapping,
        aggregate: _Aggregate,
        merge: _Merge,
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {
                name: aggregate(value).over(running_window)
                for name, value in values.items()
            }
        )


class SlicedGroupAggregator(GroupAggregator):
    """A `GroupAggregator` for skewed groups that are too large for one task."""

    def total(self, df: DataFrame, **values: Column | str) -> DataFrame:
        totals = df.groupBy(*self.keys).agg(
            *(F.sum(value).alias(name) for name, value in values.items())
        )
        return lookup_join(df, totals, self.keys)

    def _running(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        values: Mapping,
        aggregate: _Aggregate,
        merge: _Merge,
    ) -> DataFrame:
        keys = self.keys
        partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
        partials = materialize(
            GroupAggregator(["_slice", *keys])._running(
                partitioned, order_by, values, aggregate, merge
            )
        )

        # Only a slice's last group can continue into later slices, and only its first can start in an earlier one.
        head = F.min(struct(*keys))
        tail = F.max(struct(*keys, *order_by, *values))
        boundaries = materialize(
            partials.groupBy("_slice").agg(head.alias("head"), tail.alias("tail"))
        )
        heads = boundaries.select("_slice", "head.*", lit(True).alias("_is_head"))
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = (
            heads.unionByName(
                boundaries.select("_slice", "tail.*"), allowMissingColumns=True
            )
            .withColumn(
                "_carried",
                struct(
                    *(
                        aggregate(name).over(preceding_window).alias(name)
                        for name in values
                    )
                ),
            )
            .filter("_is_head")
            .select("_slice", *keys, "_carried")
        )
        merged_cols = (merge(name, f"_carried.{name}").alias(name) for name in values)
        return partials.join(broadcast(prefix_aggs), ["_slice", *keys], "left").select(
            *df.columns, *merged_cols
        )


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupAggregator], DataFrame],
) -> DataFrame:
    """Apply `transform`, which must process each group of `keys` independently using the supplied aggregator.

    It is called once for the non-skewed groups and once more for the skewed groups, if there are any.
    """
    is_skewed = build_skew_filter(df, keys)
    if is_skewed is None:
        return transform(df, GroupAggregator(keys))
    non_skewed_result = transform(df.filter(~is_skewed), GroupAggregator(keys))
    return non_skewed_result.unionByName(
        transform(df.filter(is_skewed), SlicedGroupAggregator(keys))
    )
