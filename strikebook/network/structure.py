"""Counterparty grouping by ownership hierarchy or by connected components of the deal graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from strikebook.operators.graphs import connected_components, find_roots


def with_group_id(accounts: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Add `group_id`, the ultimate parent of `cpty_id`, to a DataFrame with one row per account.

    An ownership cycle resolves to its smallest id, and an account missing from `counterparties` is its own root.
    """
    roots = find_roots(
        counterparties.selectExpr("cpty_id AS node", "parent_id AS parent")
    )
    accounts_with_roots = accounts.join(
        roots.withColumnRenamed("node", "cpty_id"), "cpty_id", "left"
    )
    return accounts_with_roots.withColumn("group_id", coalesce("root", "cpty_id")).drop(
        "root"
    )


def compute_group_margin(
    net_margins: DataFrame, counterparties: DataFrame
) -> DataFrame:
    """Aggregate net margins by ultimate parent. Gross minus absolute net margin is the group's netting benefit."""
    return (
        with_group_id(net_margins, counterparties)
        .groupBy("group_id")
        .agg(
            count("*").alias("member_count"),
            F.sum("net_margin").alias("net_margin"),
            F.sum(F.abs("net_margin")).alias("gross_margin"),
        )
    )


def find_netting_circles(deals: DataFrame) -> DataFrame:
    """Find the connected components of each instrument's deal graph, labelled by their smallest counterparty id."""
    edges = deals.filter("buyer_id != seller_id AND volume != 0").selectExpr(
        "instrument_id AS graph", "buyer_id AS a", "seller_id AS b"
    )
    return connected_components(edges).selectExpr(
        "graph AS instrument_id",
        "node AS cpty_id",
        "component AS circle_id",
        "size AS circle_size",
    )
