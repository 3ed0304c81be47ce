"""Solves `value = base + sum(weight * value of source)` for every node of a large network.

`links` has the columns source, target and weight, and `nodes` has node and base. A step is one exchange of
values between `tiles`. Several steps run as one query, whose result is then checkpointed.
"""

import math
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from strikebook.operators.blocks import find_blocks, solve_blocks
from strikebook.operators.joins import lookup_join
from strikebook.operators.tiles import stepper
from strikebook.workspace import materialize, spill

_STEPS_PER_QUERY = 10
_LAST_STEP_COLUMN = f"x{_STEPS_PER_QUERY}"
_MIN_RESIDUAL_REDUCTION = 4
_MAX_QUERIES = 500
# A cycle has no root to stop at, but this many pointer-doubling passes traverse any cycle many times.
_MAX_DOUBLINGS = 36
_NEGLIGIBLE_WEIGHT = 1e-18


class Tolerance(NamedTuple):
    """Values have converged when a step changes none by more than `absolute + relative * |value|`."""

    absolute: float
    relative: float

    def sql(self, value: str) -> str:
        return f"({self.absolute}D + {self.relative}D * abs({value}))"


def solve_linear(
    links: DataFrame,
    nodes: DataFrame,
    tolerance: Tolerance,
    memory: int = _STEPS_PER_QUERY,
) -> DataFrame:
    """Return (node, value) for a linear system with a unique solution, using the nodes' `value` as the initial guess.

    After each query, reduced-rank extrapolation (Eddy, 1979) combines its last `memory` iterates to initialize the
    next. This removes slowly decaying error components, such as an amount circulating in a nearly closed cycle.
    """
    with stepper(
        links,
        nodes.withColumn("cap", lit(None).cast("double")),
        _STEPS_PER_QUERY,
        memory,
    ) as run_steps:
        values = nodes
        for _ in range(_MAX_QUERIES):
            steps = run_steps(values)
            if _unrest(steps, tolerance) <= 1:
                return steps.selectExpr("node", f"{_LAST_STEP_COLUMN} AS value")
            values = steps.selectExpr(
                "node", f"{_build_extrapolation_sql(steps, tolerance, memory)} AS value"
            )
    raise RuntimeError(f"no fixed point within {_MAX_QUERIES * _STEPS_PER_QUERY} steps")


def solve_capped(links: DataFrame, nodes: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return the greatest (node, value) solution with each value bounded by its `cap`. Weights must be positive.

    Values start at their caps and decrease monotonically. When convergence stalls, each block is solved in a single
    task. Alternate stalls handle components too large for a block: the first compresses long chains, and later ones
    solve the nodes below their caps as a linear system with the others held fixed (Eisenberg and Noe, 2001).
    """
    values = nodes.selectExpr("node", "cap AS value")
    network = links, nodes
    for attempt in range(_MAX_QUERIES):
        values, residual = _iterate_capped(*network, values, tolerance)
        if residual <= 1:
            return values
        if attempt == 0:
            blocks = find_blocks(links)
        if attempt % 2 == 0:
            values = solve_blocks(links, nodes.join(values, "node"), blocks, tolerance)
        elif attempt == 1:
            network = _compress_chains(links, nodes)
        else:
            values = _solve_uncapped_nodes(
                network[0], network[1].join(values, "node"), tolerance
            )
    raise RuntimeError(f"no fixed point within {_MAX_QUERIES * _STEPS_PER_QUERY} steps")


def _iterate_capped(
    links: DataFrame, nodes: DataFrame, values: DataFrame, tolerance: Tolerance
) -> tuple[DataFrame, float]:
    """Iterate until the values converge or progress stalls, and return them with their residual."""
    prev_residual = residual = math.inf
    with stepper(links, nodes, _STEPS_PER_QUERY, memory=1) as run_steps:
        while 1 < residual <= prev_residual / _MIN_RESIDUAL_REDUCTION:
            steps = run_steps(values)
            values = steps.selectExpr("node", f"{_LAST_STEP_COLUMN} AS value")
            prev_residual, residual = residual, _unrest(steps, tolerance)
    return values, residual


def _solve_uncapped_nodes(
    links: DataFrame, nodes: DataFrame, tolerance: Tolerance
) -> DataFrame:
    nodes = materialize(
        nodes.selectExpr("*", f"cap - value > {tolerance.sql('cap')} AS free")
    )
    free_links = lookup_join(
        links, nodes.filter("free").selectExpr("node AS target"), "target", "left_semi"
    )
    return solve_linear(
        free_links, nodes.withColumn("base", expr("IF(free, base, cap)")), tolerance
    )


def _compress_chains(links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an equivalent network in which each single-source node depends directly on the root of its chain.

    Such a node's value is `min(cap, base + weight * source)`. Substituting one such equation into another preserves
    that form, so each pass doubles the number of hops a link spans (pointer doubling).
    """
    links = links.select("source", "target", "weight")
    sources = links.groupBy(col("target").alias("node")).agg(
        count("*").alias("count"),
        F.max("source").alias("source"),
        F.max("weight").alias("weight"),
    )
    chain_nodes = spill(
        nodes.join(sources.filter("count = 1"), "node").select(
            "node", "source", "weight", "base", "cap"
        )
    )
    for _ in range(_MAX_DOUBLINGS):
        upstream = chain_nodes.selectExpr(
            "node AS source", "struct(source, weight, base, cap) AS up"
        )
        chain_nodes = spill(
            lookup_join(chain_nodes, upstream, "source", "left").selectExpr(
                "node",
                "coalesce(up.source, source) AS source",
                "weight * coalesce(up.weight, 1) AS weight",
                "base + weight * coalesce(up.base, 0) AS base",
                "least(cap, base + weight * up.cap) AS cap",
                f"weight * up.weight > {_NEGLIGIBLE_WEIGHT}D AS moved",
            )
        )
        if chain_nodes.filter("moved").isEmpty():
            break
    other_links = lookup_join(
        links, chain_nodes.selectExpr("node AS target"), "target", "left_anti"
    )
    other_nodes = nodes.select("node", "base", "cap").join(
        chain_nodes, "node", "left_anti"
    )
    return (
        spill(
            other_links.unionByName(
                chain_nodes.selectExpr("source", "node AS target", "weight")
            )
        ),
        spill(other_nodes.unionByName(chain_nodes.select(*other_nodes.columns))),
    )


def _unrest(steps: DataFrame, tolerance: Tolerance) -> float:
    """Return the scaled residual: the largest change in the last step, as a multiple of the tolerance."""
    (residual,) = steps.selectExpr(
        f"coalesce(max(abs({_LAST_STEP_COLUMN} - x{_STEPS_PER_QUERY - 1}) / {tolerance.sql(_LAST_STEP_COLUMN)}), 0)"
    ).first()
    if not math.isfinite(residual):
        raise ValueError("the network holds amounts that are not finite")
    return residual


def _build_extrapolation_sql(
    steps: DataFrame, tolerance: Tolerance, memory: int
) -> str:
    """Build SQL for the combination of recent iterates that minimizes the residual, with weights summing to one."""
    recent_steps = range(_STEPS_PER_QUERY - memory + 1, _STEPS_PER_QUERY + 1)
    deltas = [
        f"(x{step} - x{step - 1}) / {tolerance.sql(_LAST_STEP_COLUMN)} AS d{i}"
        for i, step in enumerate(recent_steps)
    ]
    index_pairs = list(combinations_with_replacement(range(memory), 2))
    dot_products = (
        steps.selectExpr(*deltas)
        .selectExpr(*(f"sum(d{i} * d{j})" for i, j in index_pairs))
        .first()
    )
    gram = np.zeros((memory, memory))
    for (i, j), dot_product in zip(index_pairs, dot_products):
        gram[i, j] = gram[j, i] = dot_product
    scale = 1 / np.sqrt(np.diag(gram))
    weights = scale * np.linalg.solve(
        gram * np.outer(scale, scale) + 1e-14 * np.eye(memory), scale
    )
    terms = (
        f"{float(weight)!r}D * (x{step} - {_LAST_STEP_COLUMN})"
        for step, weight in zip(recent_steps, weights / weights.sum())
    )
    return " + ".join([_LAST_STEP_COLUMN, *terms])
