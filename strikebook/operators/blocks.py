"""Solves each block of a system of capped equations in a single task, regardless of its dependency depth.

The equations are those of `fixed_point.solve_capped`. A block holds connected components of bounded size. Oversized
components are split by excluding their highest-degree nodes, which are left to the distributed iteration.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64

from strikebook.functions.vectorized import to_numpy
from strikebook.operators.graphs import connected_components
from strikebook.operators.joins import lookup_join
from strikebook.workspace import spill, task_count

_LINKS_PER_BLOCK = 250_000
_DEGREE_LIMITS = (math.inf, 64, 8)
_MAX_DENSE_SCC_SIZE = 2_000
_STEPS_PER_ATTEMPT = 100
_MAX_ATTEMPTS = 50


def find_blocks(links: DataFrame) -> DataFrame:
    """Return the `block` of each `node` that can be assigned one. Small connected components share a block."""
    edges = links.filter("source != target").selectExpr(
        "0L AS graph", "source AS a", "target AS b"
    )
    degrees = spill(
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    num_blocks = max(
        task_count(links.sparkSession), math.ceil(links.count() / _LINKS_PER_BLOCK)
    )
    unassigned, assignments = degrees, []
    for max_degree in _DEGREE_LIMITS:
        eligible_nodes = unassigned.filter(col("count") <= max_degree)
        subgraph = edges
        for endpoint in ("a", "b"):
            subgraph = lookup_join(
                subgraph,
                eligible_nodes.select(col("node").alias(endpoint)),
                endpoint,
                "left_semi",
            )
        members = spill(connected_components(subgraph).join(eligible_nodes, "node"))
        component_sizes = members.groupBy("component").agg(
            (F.sum("count") / 2).alias("links")
        )
        small_components = component_sizes.filter(col("links") <= _LINKS_PER_BLOCK)
        block = pmod(xxhash64("component"), lit(num_blocks)).alias("block")
        assignments.append(
            spill(
                lookup_join(members, small_components, "component", "left_semi").select(
                    "node", block
                )
            )
        )
        unassigned = unassigned.join(assignments[-1], "node", "left_anti")
        if unassigned.isEmpty():
            break
    return reduce(DataFrame.unionByName, assignments)


def solve_blocks(
    links: DataFrame,
    nodes: DataFrame,
    blocks: DataFrame,
    tolerance: tuple[float, float],
) -> DataFrame:
    """Lower the `value` of the nodes in `blocks` to their block's fixed point, holding all other values constant."""
    nodes = spill(nodes.join(blocks, "node", "left"))
    members = nodes.filter("block IS NOT NULL")
    incoming = lookup_join(
        links, members.selectExpr("node AS target", "block"), "target"
    )
    incoming = lookup_join(
        incoming, nodes.selectExpr("node AS source", "value"), "source"
    )
    incoming = incoming.select("block", "source", "target", "weight", "value")
    rows = members.unionByName(incoming, allowMissingColumns=True)
    solved = rows.groupBy("block").applyInArrow(
        lambda block: _solve_block(block, *tolerance), "node bigint, value double"
    )
    return spill(
        solved.unionByName(nodes.filter("block IS NULL").select("node", "value"))
    )


def _solve_block(rows: pa.Table, absolute: float, relative: float) -> pa.Table:
    """Solve a block's strongly connected components (SCCs) in topological order. A single-node SCC is updated once."""
    members = rows.select(["node", "base", "cap", "value"]).drop_null().sort_by("node")
    nodes, base, cap, value = to_numpy(*members.columns)
    links = (
        rows.select(["source", "target", "weight", "value"])
        .drop_null()
        .sort_by("target")
    )
    source, target, weight, source_value = to_numpy(*links.columns)
    in_block = np.isin(source, nodes)
    target = np.searchsorted(nodes, target)
    base = base + np.bincount(
        target[~in_block], (weight * source_value)[~in_block], len(nodes)
    )
    source = np.searchsorted(nodes, source[in_block])
    target = target[in_block]
    weight = weight[in_block]
    offsets = np.searchsorted(target, np.arange(len(nodes) + 1))
    value = value.copy()

    for scc in _find_sccs(source.tolist(), offsets.tolist()):
        incoming = np.concatenate(
            [np.arange(offsets[node], offsets[node + 1]) for node in scc]
        )
        if len(scc) == 1:
            value[scc] = np.minimum(
                value[scc], base[scc] + weight[incoming] @ value[source[incoming]]
            )
            continue
        in_scc = np.isin(source[incoming], scc)
        endpoints = np.searchsorted(scc, [source[incoming], target[incoming]])
        scc_base = base[scc] + np.bincount(
            endpoints[1], weight[incoming] * value[source[incoming]] * ~in_scc, len(scc)
        )
        tolerance = absolute + relative * cap[scc]
        value[scc] = _solve_scc(
            *endpoints[:, in_scc],
            weight[incoming[in_scc]],
            scc_base,
            cap[scc],
            value[scc],
            tolerance,
        )
    return pa.table({"node": nodes, "value": value})


def _solve_scc(
    source: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    base: np.ndarray,
    cap: np.ndarray,
    value: np.ndarray,
    tolerance: np.ndarray,
) -> np.ndarray:
    """Run fixed-point iteration, solving directly for the nodes below their caps when convergence is slow.

    The values never overshoot the solution, so the caller can keep iterating on an unconverged result.
    """
    for _ in range(_MAX_ATTEMPTS):
        for _ in range(_STEPS_PER_ATTEMPT):
            prev_value = value
            value = np.minimum(
                value, base + np.bincount(target, weight * value[source], len(value))
            )
            if (prev_value - value <= tolerance / _STEPS_PER_ATTEMPT).all():
                return value
        if len(value) <= _MAX_DENSE_SCC_SIZE:
            below_cap = cap - value > tolerance
            matrix = np.eye(len(value))
            np.subtract.at(matrix, (target, source), weight * below_cap[target])
            value = np.minimum(
                value, np.linalg.solve(matrix, np.where(below_cap, base, value))
            )
    return value


def _find_sccs(sources: list[int], offsets: list[int]) -> Iterator[list[int]]:
    """Yield strongly connected components in topological order, using the path-based algorithm of Gabow (2000)."""
    stack_index = [-1] * (len(offsets) - 1)
    done_marker = len(offsets)
    node_stack, roots = [], []
    call_stack = [(-1, iter(range(len(stack_index))))]
    while call_stack:
        node, predecessors = call_stack[-1]
        predecessor = next(predecessors, None)
        if predecessor is None:
            call_stack.pop()
            if call_stack and roots[-1] == stack_index[node]:
                scc, node_stack[stack_index[node] :] = node_stack[roots.pop() :], []
                for member in scc:
                    stack_index[member] = done_marker
                yield sorted(scc)
        elif stack_index[predecessor] < 0:
            stack_index[predecessor] = len(node_stack)
            roots.append(len(node_stack))
            node_stack.append(predecessor)
            call_stack.append(
                (
                    predecessor,
                    iter(sources[offsets[predecessor] : offsets[predecessor + 1]]),
                )
            )
        else:
            while roots and stack_index[predecessor] < roots[-1]:
                roots.pop()
