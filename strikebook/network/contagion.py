"""Default contagion and centrality in the network of bilateral debts (payer_id, receiver_id, amount)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, lit

from strikebook.functions.numeric import zero_if_null
from strikebook.margin.controls import usable_collateral
from strikebook.operators.fixed_point import Tolerance, solve_capped, solve_linear
from strikebook.operators.joins import lookup_join
from strikebook.workspace import spill


def _compute_balances(debts: DataFrame) -> DataFrame:
    """Compute each counterparty's total payables (`owed`), number of `creditors` and total receivables (`due`)."""
    entries = debts.selectExpr(
        "stack(2, payer_id, amount, 0D, receiver_id, 0D, amount) AS (cpty_id, owed, due)"
    )
    return entries.groupBy("cpty_id").agg(
        F.sum("owed").alias("owed"),
        count_if(col("owed") > 0).alias("creditors"),
        F.sum("due").alias("due"),
    )


def compute_clearing_payments(debts: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Compute each counterparty's maximum payment from collateral and receipts, allocating shortfalls pro rata.

    This is the clearing vector of Eisenberg and Noe (2001). Fully collateralised counterparties always pay in
    full, so the iteration only includes debts between undercollateralised ones.
    """
    debts = spill(debts)
    balances = spill(
        _compute_balances(debts)
        .join(counterparties.select("cpty_id", "collateral"), "cpty_id", "left")
        .withColumn("collateral", usable_collateral())
    )
    at_risk = balances.filter("collateral < owed")
    at_risk_debts = lookup_join(
        debts, at_risk.selectExpr("cpty_id AS payer_id", "owed"), "payer_id"
    ).selectExpr(
        "payer_id AS source",
        "receiver_id AS target",
        "amount / owed AS weight",
        "amount",
    )
    edges = spill(
        lookup_join(
            at_risk_debts,
            at_risk.selectExpr("cpty_id AS target"),
            "target",
            "left_semi",
        )
    )
    at_risk_receivables = edges.groupBy(col("target").alias("cpty_id")).agg(
        F.sum("amount").alias("in_doubt")
    )
    nodes = at_risk.join(at_risk_receivables, "cpty_id", "left").selectExpr(
        "cpty_id AS node",
        "collateral + greatest(due - coalesce(in_doubt, 0), 0) AS base",
        "owed AS cap",
    )
    payments = solve_capped(
        edges, spill(nodes), Tolerance(absolute=1e-7, relative=1e-13)
    )

    losses = (
        lookup_join(
            at_risk_debts, payments.withColumnRenamed("node", "source"), "source"
        )
        .groupBy(col("target").alias("cpty_id"))
        .agg(expr("sum(amount - weight * value)").alias("lost"))
    )
    paid = coalesce("value", "owed")
    return (
        balances.join(payments.withColumnRenamed("node", "cpty_id"), "cpty_id", "left")
        .join(losses, "cpty_id", "left")
        .select(
            "cpty_id",
            "owed",
            greatest(col("due") - zero_if_null("lost"), lit(0.0)).alias("received"),
            paid.alias("paid"),
            (col("owed") - paid).alias("unpaid"),
        )
    )


def compute_centrality(debts: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over creditor-to-debtor edges, so owing central creditors raises a counterparty's score.

    Dangling nodes (counterparties with no receivables) distribute their score uniformly, like the teleport term.
    Both only scale the solution, so they are omitted from the iteration and restored by normalising the scores
    to sum to one.
    """
    debts = spill(debts)
    balances = spill(_compute_balances(debts))
    edges = lookup_join(
        debts, balances.selectExpr("cpty_id AS receiver_id", "due"), "receiver_id"
    ).selectExpr(
        "receiver_id AS source",
        "payer_id AS target",
        f"{damping}D * amount / due AS weight",
    )
    nodes = balances.selectExpr(
        "cpty_id AS node", f"{1 - damping}D AS base", "1D AS value"
    )
    # Damping leaves few slowly decaying error modes, so a short solver history converges nearly as fast
    # at a much lower cost per iteration.
    ranks = solve_linear(
        edges, nodes, Tolerance(absolute=1e-12, relative=1e-9), memory=4
    )
    total = ranks.agg(F.sum("value")).scalar()
    return balances.join(ranks.withColumnRenamed("node", "cpty_id"), "cpty_id").select(
        "cpty_id", (col("value") / total).alias("score"), "creditors"
    )
