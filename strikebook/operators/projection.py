"""Projections for expressions that are expensive to evaluate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns, blocking predicate pushdown so that downstream filters don't recompute them.

    Spark pushes a filter below `withColumns` by inlining the column's expression at every reference in
    the filter. It cannot push one below a generator, and a single-row generator has negligible overhead.
    """
    row = struct(*(expression.alias(name) for name, expression in columns.items()))
    return df.select("*", inline(array(row)))
