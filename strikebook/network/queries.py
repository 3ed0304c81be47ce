"""Queries on the counterparty network."""

from pyspark.sql import DataFrame, SparkSession

from strikebook.margin.queries import bilateral_margin, net_margin
from strikebook.network import contagion, structure
from strikebook.run import QueryContext
from strikebook.settings import Settings


def group_margin(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return net and gross margin per ultimate parent."""
    counterparties = QueryContext(spark, folder, settings)["counterparts"]
    return structure.compute_group_margin(
        net_margin(spark, folder, settings), counterparties
    )


def netting_circles(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the groups of counterparties connected by deals in each instrument."""
    return structure.find_netting_circles(
        QueryContext(spark, folder, settings)["deals"]
    )


def clearing_payments(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the bilateral margin each counterparty can pay after shortfalls propagate through the network."""
    counterparties = QueryContext(spark, folder, settings)["counterparts"]
    return contagion.compute_clearing_payments(
        bilateral_margin(spark, folder, settings), counterparties
    )


def counterpart_centrality(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each counterparty's PageRank centrality in the bilateral margin network."""
    return contagion.compute_centrality(bilateral_margin(spark, folder, settings))
