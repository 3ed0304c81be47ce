"""Iterates `value = min(cap, base + sum(weight * value of source))` without reshuffling the links.

Nodes are hash-partitioned into tiles, each holding its nodes' incoming links. In each step, a tile sends every
other tile an array of only the values that tile reads, in a precomputed order. No node IDs are sent, so a step
shuffles eight bytes per (node, reading tile) pair, regardless of the number of links between them.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strikebook.functions.vectorized import to_numpy
from strikebook.workspace import get_replica_count, materialize

_MIN_LINKS_PER_TILE = 50_000
_MAX_LINKS_PER_TILE = 2_000_000
# Sentinel used as the peer of a tile's own links, and as the sender of the history that a tile passes to itself.
_SELF_PEER_ID = -1
_TILE_SCHEMA = "tile int, peer int, arrays array<binary>"
_MESSAGE_SCHEMA = "receiver int, sender int, values binary"


class _Tile(NamedTuple):
    """Sorted `nodes` and their incoming links. `source` indexes the received values and `target` indexes `nodes`."""

    nodes: np.ndarray
    base: np.ndarray
    cap: np.ndarray
    source: np.ndarray
    target: np.ndarray
    weight: np.ndarray


_TILE_DTYPES = _Tile(np.int64, np.float64, np.float64, np.int32, np.int32, np.float64)


@contextmanager
def stepper(
    links: DataFrame, nodes: DataFrame, steps: int, memory: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that computes x1, x2, ... from `value` (x0) and returns the last `memory` + 1 iterates.

    Both endpoints of every link must be in `nodes`. A null `cap` means no upper bound.
    """
    num_links = links.count()
    parallelism = min(
        get_replica_count(links.sparkSession), num_links // _MIN_LINKS_PER_TILE
    )
    num_tiles = max(2, parallelism, math.ceil(num_links / _MAX_LINKS_PER_TILE))
    output_cols = [f"x{step}" for step in range(steps - memory, steps + 1)]

    def build_tile_id_sql(node_col: str, alias: str) -> str:
        return f"pmod(hash(bigint({node_col})), {num_tiles}) AS {alias}"

    members = nodes.selectExpr("node", "base", "cap", build_tile_id_sql("node", "tile"))
    incoming = links.selectExpr(
        "source",
        "target",
        "weight",
        build_tile_id_sql("target", "tile"),
        build_tile_id_sql("source", "peer"),
    )
    rows = members.unionByName(incoming, allowMissingColumns=True).repartitionById(
        num_tiles, "tile"
    )
    tiles = (
        rows.groupBy("tile")
        .applyInArrow(_serialize_tile, _TILE_SCHEMA)
        .repartitionById(num_tiles, "tile")
    )

    def dispatch(
        messages: DataFrame,
        handler: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        by_receiver = messages.repartitionById(num_tiles, "receiver").groupBy(
            "receiver"
        )
        return tiles.groupBy("tile").cogroup(by_receiver).applyInArrow(handler, schema)

    def send_initial_values(serialized: pa.Table, values: pa.Table) -> pa.Table:
        node_ids, value = to_numpy(
            *values.sort_by("node").select(["node", "value"]).columns
        )
        return _send_messages(
            serialized,
            lambda tile: value[None, np.searchsorted(node_ids, tile.nodes)],
            keep="x0" in output_cols,
        )

    def make_step_handler(step_col: str) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return lambda serialized, messages: _send_messages(
            serialized,
            lambda tile: _run_step(tile, messages),
            keep=step_col in output_cols,
        )

    def run_last_step(serialized: pa.Table, messages: pa.Table) -> pa.Table:
        tile, _ = _deserialize_tile(serialized)
        return pa.table(
            [tile.nodes, *_run_step(tile, messages)], ["node", *output_cols]
        )

    def run_steps(values: DataFrame) -> DataFrame:
        messages = dispatch(
            values.selectExpr(
                "node", "double(value) AS value", build_tile_id_sql("node", "receiver")
            ),
            send_initial_values,
        )
        for step in range(1, steps):
            messages = dispatch(messages, make_step_handler(f"x{step}"))
        return materialize(
            dispatch(
                messages,
                run_last_step,
                ", ".join(["node bigint", *(f"{name} double" for name in output_cols)]),
            )
        )

    tiles.persist().count()
    try:
        yield run_steps
    finally:
        tiles.unpersist()


def _serialize_tile(rows: pa.Table) -> pa.Table:
    """Serialize a tile as one row of its arrays, plus one row per source tile listing the nodes requested from it."""
    tile_id = rows["tile"][0].as_py()
    members = rows.filter(rows["node"].is_valid()).sort_by("node")
    nodes, base, cap = to_numpy(*members.select(["node", "base", "cap"]).columns)
    links = rows.select(["peer", "source", "target", "weight"]).drop_null()
    peer, source, target, weight = to_numpy(
        *links.sort_by([("peer", "ascending"), ("source", "ascending")]).columns
    )
    is_first = np.r_[True, source[1:] != source[:-1]][: len(source)]
    tile = _Tile(
        nodes,
        base,
        cap,
        np.cumsum(is_first) - 1,
        np.searchsorted(nodes, target),
        weight,
    )
    peers, offsets = np.unique(peer[is_first], return_index=True)
    requests = (
        [node_ids.astype(np.int64).tobytes()]
        for node_ids in np.split(source[is_first], offsets)[1:]
    )
    return pa.table(
        {
            "tile": pa.array([tile_id, *peers], pa.int32()),
            "peer": pa.array([_SELF_PEER_ID, *[tile_id] * len(peers)], pa.int32()),
            "arrays": [
                [
                    array.astype(dtype).tobytes()
                    for array, dtype in zip(tile, _TILE_DTYPES)
                ],
                *requests,
            ],
        }
    )


def _deserialize_tile(serialized: pa.Table) -> tuple[_Tile, dict[int, np.ndarray]]:
    """Return a tile and its routing table, which maps each receiving tile to the node IDs it requested."""
    arrays = dict(zip(serialized["peer"].to_pylist(), serialized["arrays"].to_pylist()))
    tile = _Tile(*map(np.frombuffer, arrays.pop(_SELF_PEER_ID), _TILE_DTYPES))
    return tile, {
        receiver: np.frombuffer(node_ids, np.int64)
        for receiver, (node_ids,) in arrays.items()
    }


def _run_step(tile: _Tile, messages: pa.Table) -> np.ndarray:
    """Run one step and return a row for each retained earlier iterate, followed by a row of the new values."""
    history, *received = messages.sort_by("sender")["values"].to_pylist()
    weighted_sum = np.bincount(
        tile.target,
        tile.weight * np.frombuffer(b"".join(received))[tile.source],
        len(tile.nodes),
    )
    return np.vstack(
        [
            np.frombuffer(history).reshape(-1, len(tile.nodes)),
            np.fmin(tile.cap, tile.base + weighted_sum),
        ]
    )


def _send_messages(
    serialized: pa.Table, compute: Callable[[_Tile], np.ndarray], keep: bool
) -> pa.Table:
    """Send the last iterate from `compute` to the tiles that read it. If `keep` is set, retain the full history."""
    tile_id, (tile, routing_table) = serialized["tile"][0].as_py(), _deserialize_tile(
        serialized
    )
    history = compute(tile)
    payloads = (
        history[-1][np.searchsorted(tile.nodes, node_ids)].tobytes()
        for node_ids in routing_table.values()
    )
    return pa.table(
        {
            "receiver": pa.array([tile_id, *routing_table], pa.int32()),
            "sender": pa.array(
                [_SELF_PEER_ID, *[tile_id] * len(routing_table)], pa.int32()
            ),
            "values": pa.array(
                [history.tobytes() if keep else b"", *payloads], pa.binary()
            ),
        }
    )
