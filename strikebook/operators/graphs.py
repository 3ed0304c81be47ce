"""Graph algorithms whose number of passes is logarithmic, rather than linear, in the length of the longest path."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod, xxhash64

from strikebook.functions.numeric import zero_if_null
from strikebook.operators.joins import lookup_join
from strikebook.workspace import spill, task_count

_COMPONENTS_SCHEMA = "graph bigint, node bigint, component bigint, size bigint"


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the `root` of each (node, parent) row by pointer doubling.

    A root is a node whose parent is null or unknown; for a path that ends in a cycle, it is the cycle's
    smallest node. Each pass doubles the length of the path traversed. A node is resolved once the ancestor it
    has reached is resolved, or once both halves of its path have the same smallest node: a path can only visit
    a node twice by traversing a full cycle.
    """
    known_parents = parents.selectExpr("node AS parent", "true AS has_parent")
    state = spill(
        lookup_join(parents, known_parents, "parent", "left").selectExpr(
            "node",
            "parent AS reached",
            "node AS smallest",
            "IF(has_parent, NULL, node) AS root",
        )
    )
    while not (unresolved := state.filter("root IS NULL")).isEmpty():
        ancestors = state.selectExpr(
            "node AS reached", "struct(reached, smallest, root) AS onward"
        )
        updated = lookup_join(unresolved, ancestors, "reached").selectExpr(
            "node",
            "onward.reached",
            "least(smallest, onward.smallest) AS smallest",
            "IF(smallest = onward.smallest, smallest, onward.root) AS root",
        )
        state = spill(state.filter("root IS NOT NULL").unionByName(updated))
    return state.select("node", "root")


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Label the nodes of many undirected graphs with their component's smallest node and its size.

    `edges` has the bigint columns graph, a and b, with no self-loops. Graphs of at most
    `edges_per_task` distinct edges are solved in memory, several per task; larger ones use distributed joins.
    """
    edges = spill(
        edges.selectExpr(
            "graph", "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    graph_sizes = edges.groupBy("graph").count()
    is_large = col("count") > edges_per_task
    num_edges, num_large_graphs = graph_sizes.agg(
        zero_if_null(F.sum("count")), count_if(is_large)
    ).first()
    num_buckets = max(
        task_count(edges.sparkSession), math.ceil(num_edges / edges_per_task)
    )

    def label_in_memory(small_graph_edges: DataFrame) -> DataFrame:
        by_bucket = small_graph_edges.withColumn(
            "bucket", pmod(xxhash64("graph"), lit(num_buckets))
        ).groupBy("bucket")
        return by_bucket.applyInArrow(_label_components, _COMPONENTS_SCHEMA)

    if not num_large_graphs:
        return label_in_memory(edges)
    large_graphs = spill(graph_sizes.filter(is_large).select("graph"))
    return label_in_memory(
        lookup_join(edges, large_graphs, "graph", "left_anti", bound=num_large_graphs)
    ).unionByName(
        contract_to_stars(
            lookup_join(
                edges, large_graphs, "graph", "left_semi", bound=num_large_graphs
            )
        )
    )


def find_min_reachable_nodes(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index reachable from each node. `endpoints` has two rows and one column per edge."""
    labels = np.arange(num_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        endpoints = labels[endpoints]
    return labels


def _label_components(edges: pa.Table) -> pa.Table:
    graphs = np.tile(edges["graph"].to_numpy(), 2)
    nodes = np.concatenate([edges["high"].to_numpy(), edges["low"].to_numpy()])
    order = np.lexsort((nodes, graphs))
    graphs, nodes = graphs[order], nodes[order]
    is_first = np.r_[True, (graphs[1:] != graphs[:-1]) | (nodes[1:] != nodes[:-1])]
    endpoints = np.empty_like(order)
    endpoints[order] = np.cumsum(is_first) - 1
    endpoints = endpoints.reshape(2, -1)
    graphs = graphs[is_first]
    nodes = nodes[is_first]

    labels = find_min_reachable_nodes(endpoints, len(nodes))
    return pa.table(
        {
            "graph": graphs,
            "node": nodes,
            "component": nodes[labels],
            "size": np.bincount(labels)[labels],
        }
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Compute `connected_components` using only joins, for distinct edges (graph, high, low) with high > low.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until no edge changes.
    """

    def get_min_neighbours(current_edges: DataFrame, join_key: str) -> DataFrame:
        return current_edges.groupBy("graph", col("high").alias(join_key)).agg(
            F.min("low").alias("lowest")
        )

    while True:
        large_star_edges = lookup_join(
            edges, get_min_neighbours(edges, "low"), ["graph", "low"], "left"
        ).selectExpr(
            "graph",
            "high",
            "coalesce(lowest, low) AS low",
            "lowest IS NOT NULL AS moved",
        )
        edges = spill(
            lookup_join(
                large_star_edges,
                get_min_neighbours(large_star_edges, "high"),
                ["graph", "high"],
            )
            .groupBy(
                "graph",
                expr("IF(low = lowest, high, low)").alias("high"),
                col("lowest").alias("low"),
            )
            .agg(expr("bool_or(moved OR low != lowest)").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            break
    centres = edges.groupBy("graph", col("low").alias("component")).agg(
        (count("*") + 1).alias("size")
    )
    leaves = lookup_join(
        edges.selectExpr("graph", "high AS node", "low AS component"),
        centres,
        ["graph", "component"],
    )
    return leaves.unionByName(centres.withColumn("node", col("component")))
