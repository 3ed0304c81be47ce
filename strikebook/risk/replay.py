"""Portfolio revaluation under historical returns, on one or more valuation dates.

A portfolio has a hundred scenario losses per date, all derived from one return history per underlying. The histories
are therefore replicated to a few large slices of unsplit counterparties, and each task emits only the tail losses.

The few counterparties too large for one slice are range-partitioned evenly by underlying and instrument. Each history
is then sent to one task and each instrument is valued in one task, unless they span a slice boundary. Each of these
slices produces a partial loss array per counterparty and date, and the arrays are summed in sorted order.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from strikebook.functions.vectorized import to_lists, to_matrix
from strikebook.operators.ordering import row_index_in_partition
from strikebook.operators.skew import assign_balanced_slices
from strikebook.risk.contracts import (
    Layout,
    Markets,
    Slice,
    map_portfolios,
    with_markets,
    with_terms,
)
from strikebook.workspace import get_replica_count, spill, task_count

_POSITIONS_PER_TASK = 1_500_000
_POSITIONS_PER_SLICE = 100_000
_LOSSES_SCHEMA = "cpty_id bigint, day int, position_count bigint, losses array<double>"
_TAIL_LOSSES_SCHEMA = (
    "cpty_id bigint, position_count bigint, worst array<double>, realised double"
)


class Replay(NamedTuple):
    """A historical simulation: the valuation `day`, the return dates to apply and the number of tail losses to keep."""

    day: date
    outcome: date
    scenarios: Sequence[date]
    tail: int


def slice_by_instrument(positions: DataFrame) -> DataFrame:
    """Add a `slice` ID by range-partitioning positions and splitting each partition into slices of bounded size."""
    num_partitions = task_count(positions.sparkSession)
    sort_keys = ["underlying", "instrument_id", "cpty_id"]
    partitioned = positions.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    slice_id = spark_partition_id() + num_partitions * floor(
        row_index_in_partition() / _POSITIONS_PER_SLICE
    )
    return spill(partitioned.withColumn("slice", slice_id.cast("int")))


def compute_replay_losses(
    holdings: DataFrame,
    instruments: DataFrame,
    snapshots: DataFrame,
    returns: DataFrame,
    replays: Sequence[Replay],
    rate: float,
) -> DataFrame:
    """Return one row of losses per counterparty and replay in which it holds a live option.

    `holdings` has cpty_id, instrument_id and `volumes`, the net contracts held on each replay's valuation date.
    `snapshots` has the market data for those dates. The result contains `position_count`, the `worst` scenario
    losses in descending order, and the `realised` loss under the returns of the replay's outcome date.
    """
    days = sorted({replay.day for replay in replays})
    layout = Layout(
        days,
        sorted(
            {
                return_date
                for replay in replays
                for return_date in (replay.outcome, *replay.scenarios)
            }
        ),
    )
    markets = spill(layout.markets(snapshots, returns))
    positions = spill(with_terms(holdings, instruments, days[0]))
    assigned, slices = assign_balanced_slices(
        positions,
        "cpty_id",
        "instrument_id",
        _POSITIONS_PER_TASK,
        get_replica_count(positions.sparkSession),
    )
    width = 1 + max(len(replay.scenarios) for replay in replays)

    def compute_tail_losses(position_slice: Slice) -> Iterator[pa.RecordBatch]:
        for replay, batch in zip(
            replays, _compute_slice_losses(position_slice, replays, rate, width)
        ):
            yield _select_tail_losses(
                batch["cpty_id"].to_numpy(),
                _stack_counts_and_losses(batch, width),
                replay,
            )

    single_slice_losses = map_portfolios(
        with_markets(assigned.filter("NOT is_shared"), markets),
        slices,
        layout,
        compute_tail_losses,
        _TAIL_LOSSES_SCHEMA,
    )
    split_positions = with_markets(
        slice_by_instrument(assigned.filter("is_shared").select(*positions.columns)),
        markets,
    )
    return single_slice_losses.unionByName(
        _compute_cross_slice_losses(split_positions, layout, replays, rate, width)
    )


def _compute_cross_slice_losses(
    positions: DataFrame,
    layout: Layout,
    replays: Sequence[Replay],
    rate: float,
    width: int,
) -> DataFrame:
    """Return the `compute_replay_losses` rows for counterparties whose positions span multiple slices."""

    def compute_partial_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        return _compute_slice_losses(
            Slice(table, Markets.among(table, layout)), replays, rate, width
        )

    def compute_tail_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, sums in _sum_sorted_batches(batches, width):
            for day_index in np.unique(keys[:, 0]):
                yield _select_tail_losses(
                    keys[keys[:, 0] == day_index, 1],
                    sums[keys[:, 0] == day_index],
                    replays[day_index],
                )

    num_partitions = task_count(positions.sparkSession)
    return (
        positions.repartitionById(num_partitions, "slice")
        .groupBy("slice")
        .applyInArrow(compute_partial_losses, _LOSSES_SCHEMA)
        .repartition(num_partitions, "day", "cpty_id")
        .sortWithinPartitions("day", "cpty_id")
        .mapInArrow(compute_tail_losses, _TAIL_LOSSES_SCHEMA)
    )


def _compute_slice_losses(
    position_slice: Slice, replays: Sequence[Replay], rate: float, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the slice's `losses` per replay and counterparty: outcome first, then scenarios, zero-padded to `width`."""
    volumes = to_matrix(position_slice.positions["volumes"], width=len(replays))
    for day_index, replay in enumerate(replays):
        portfolios = position_slice.portfolios(volumes[:, day_index], replay.day, rate)
        returns = position_slice.returns([replay.outcome, *replay.scenarios])
        values = portfolios.contracts.values(
            np.exp(np.pad(returns, ((0, 0), (1, width - returns.shape[1]))))
        )
        losses = to_lists(portfolios.totals(values[:, :1] - values[:, 1:]))
        day_indices = np.full(len(losses), day_index, np.int32)
        yield pa.record_batch(
            {
                "cpty_id": portfolios.holders,
                "day": day_indices,
                "position_count": portfolios.counts,
                "losses": losses,
            }
        )


def _stack_counts_and_losses(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.column_stack(
        [batch["position_count"], to_matrix(batch["losses"], width=width)]
    )


def _sum_sorted_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum position counts and losses by (day, counterparty). The batches must be sorted by that key."""
    keys = np.zeros((0, 2), np.int64)
    sums = np.zeros((0, 1 + width))
    for batch in filter(len, batches):
        keys = np.vstack([keys[-1:], np.column_stack([batch["day"], batch["cpty_id"]])])
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        keys = keys[starts]
        sums = np.add.reduceat(
            np.vstack([sums[-1:], _stack_counts_and_losses(batch, width)]), starts
        )
        # Carry over the last group, since it may continue in the next batch.
        yield keys[:-1], sums[:-1]
    yield keys[-1:], sums[-1:]


def _select_tail_losses(
    cpty_ids: np.ndarray, sums: np.ndarray, replay: Replay
) -> pa.RecordBatch:
    counts = sums[:, 0].astype(np.int64)
    realised = sums[:, 1]
    losses = sums[:, 2 : 2 + len(replay.scenarios)]
    tail_losses = to_lists(np.fliplr(np.sort(losses))[:, : replay.tail])
    return pa.record_batch(
        {
            "cpty_id": cpty_ids,
            "position_count": counts,
            "worst": tail_losses,
            "realised": realised,
        }
    )
