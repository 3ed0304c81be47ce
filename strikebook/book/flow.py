"""Approximate distinct counts and heavy hitters in the deal flow, computed with bounded-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
)

from strikebook.book.positions import BUYS, explode_legs
from strikebook.functions.dates import utc_date

# 2^13 registers take about 4 KB and give a standard error of 1.1%.
_HLL_LG_CONFIG_K = 13

_ROLE_COLUMNS = {
    "buyer": "buyer_id",
    "seller": "seller_id",
    "instrument": "instrument_id",
}
_SKETCHES_PER_MERGE = 256


def build_weekly_breadth_sketches(deals: DataFrame) -> DataFrame:
    """Return the deal count and a HyperLogLog sketch of counterparties per underlying and UTC week."""
    return (
        explode_legs(deals.filter("underlying IS NOT NULL"))
        .groupBy("underlying", trunc(utc_date("traded_at"), "week").alias("week_start"))
        .agg(
            count_if(col("side") == BUYS).alias("deal_count"),
            hll_sketch_agg("cpty_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_total_breadth(sketches: DataFrame) -> DataFrame:
    """Merge weekly `sketches` into a deal count and an approximate distinct counterparty count per underlying."""
    return sketches.groupBy("underlying").agg(
        F.sum("deal_count").alias("deal_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("counterpart_estimate"),
    )


def build_breadth_report(sketches: DataFrame) -> DataFrame:
    """Return one row per underlying and week, plus a rollup row labelled 'all' per underlying."""
    weekly_estimates = sketches.selectExpr(
        "underlying",
        "string(week_start) AS week_label",
        "deal_count",
        "hll_sketch_estimate(sketch) AS counterpart_estimate",
    )
    return weekly_estimates.unionByName(
        estimate_total_breadth(sketches).withColumn("week_label", lit("all"))
    )


def find_heavy_hitters(deals: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the buyers, sellers and instruments with at least `min_share` of all deals, in a single pass.

    A frequent-items sketch that tracks k ids overcounts by less than 3.5 / k of the total and never
    undercounts. It is sized for an error of `min_share` / 5, so no id below 80% of `min_share` is reported.
    """
    max_items_tracked = math.ceil(3.5 * 5 / min_share)
    top_k = math.ceil(1.25 / min_share)
    stack_args = ", ".join(
        f"'{role}', {column}" for role, column in _ROLE_COLUMNS.items()
    )
    # Merge sketches in two stages so that no single task receives a sketch from every upstream task.
    sketches = (
        deals.selectExpr(
            f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS batch",
            *_ROLE_COLUMNS.values(),
        )
        .selectExpr(
            "batch", f"stack({len(_ROLE_COLUMNS)}, {stack_args}) AS (id_role, heavy_id)"
        )
        .filter("heavy_id IS NOT NULL")
        .groupBy("id_role", "batch")
        .agg(
            expr(f"approx_top_k_accumulate(heavy_id, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("role_total"),
        )
        .groupBy("id_role")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("role_total").alias("role_total"),
        )
    )
    return sketches.selectExpr(
        "id_role",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (heavy_id, deal_estimate)",
        "role_total",
    ).filter(f"deal_estimate >= role_total * {min_share}BD")
