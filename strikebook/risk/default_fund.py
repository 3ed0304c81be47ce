"""Sizing of the mutualized default fund, which covers losses in excess of defaulters' collateral."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    desc,
    greatest,
    lit,
    posexplode,
    transform,
)

from strikebook.margin.calls import Book
from strikebook.margin.controls import usable_collateral
from strikebook.network.structure import with_group_id
from strikebook.operators.ranking import get_top_n_per_group
from strikebook.results import JobResult, finish_job
from strikebook.risk.scenarios import MARGIN_SCENARIOS, stress_portfolios
from strikebook.sources.tables import write_table
from strikebook.workspace import materialize


def size_default_fund(
    book: Book,
    counterparties: DataFrame,
    output_folder: str,
    scenarios: Sequence[tuple[float, float]] = MARGIN_SCENARIOS,
    num_defaults: int = 2,
) -> JobResult:
    """Write the `default_fund` table with each counterparty's contribution, pro rata to its initial margin.

    The fund must cover the default of any `num_defaults` ownership groups under any single scenario. Members of a
    group default together, but one member's gain or excess collateral cannot offset another's loss.
    """
    member_losses = materialize(
        _compute_uncovered_losses(stress_portfolios(book, scenarios), counterparties)
    )
    fund_size = _compute_worst_default_loss(member_losses, num_defaults)
    total_margin = member_losses.agg(F.sum("initial_margin")).first()[0]
    contributions = member_losses.select(
        "cpty_id",
        "group_id",
        "initial_margin",
        array_max("uncovered").alias("uncovered_loss"),
        (
            col("initial_margin") * (fund_size / total_margin if fund_size else 0.0)
        ).alias("contribution"),
    )
    return finish_job(
        "size default fund",
        write_table(contributions, output_folder, "default_fund"),
        fund=fund_size,
    )


def _compute_uncovered_losses(
    portfolios: DataFrame, counterparties: DataFrame
) -> DataFrame:
    uncovered = transform(
        "losses", lambda loss: greatest(loss - usable_collateral(), lit(0.0))
    )
    return (
        with_group_id(portfolios, counterparties)
        .join(counterparties.select("cpty_id", "collateral"), "cpty_id", "left")
        .select("cpty_id", "group_id", "initial_margin", uncovered.alias("uncovered"))
    )


def _compute_worst_default_loss(member_losses: DataFrame, num_defaults: int) -> float:
    group_losses = (
        member_losses.select(
            "group_id", posexplode("uncovered").alias("scenario", "loss")
        )
        .groupBy("scenario", "group_id")
        .agg(F.sum("loss").alias("loss"))
    )
    scenario_losses = (
        get_top_n_per_group(group_losses, ["scenario"], [desc("loss")], num_defaults)
        .groupBy("scenario")
        .agg(F.sum("loss").alias("cost"))
    )
    return scenario_losses.agg(F.max("cost")).first()[0] or 0.0
