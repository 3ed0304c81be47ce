from datetime import date
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from strikebook.operators import blocks
from strikebook.operators.fixed_point import Tolerance, solve_capped, solve_linear
from strikebook.operators.graphs import connected_components, find_roots
from strikebook.operators.joins import (
    as_of_join,
    fits_broadcast,
    lookup_join,
    build_range_filter,
)
from strikebook.operators.ordering import (
    SlicedGroupAggregator,
    number_rows,
    apply_per_group,
)
from strikebook.operators.skew import (
    MIN_SKEW_ROWS_SETTING,
    build_skew_filter,
    assign_balanced_slices,
    assign_slices_by_keys,
)
from strikebook.workspace import spill
from tests import textbook
from tests.frames import (
    TODAY,
    UNSCALABLE_PLAN_PATTERN,
    YESTERDAY,
    PlanLog,
    configured,
    get_final_plan,
    make_df,
    collect_sorted_rows,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
EDGE_SCHEMA = "source bigint, target bigint, weight double"


def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(spark):
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    key_counts = facts.groupBy("key").agg(F.count("*").alias("size"))
    with configured(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        result = (
            lookup_join(facts, key_counts, "key")
            .groupBy("key", "size")
            .agg(F.count("*").alias("rows"), F.max("payload"))
        )
        assert "skew=true" in get_final_plan(result)
        assert result.filter("size != rows").isEmpty()


def test_plan_check_detects_global_window_and_cross_join(spark):
    df = spark.range(0, 20, 1, 4)
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_final_plan(df.selectExpr("row_number() OVER (ORDER BY -id)"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(get_final_plan(df.join(df.toDF("other"))))
    assert not UNSCALABLE_PLAN_PATTERN.search(
        get_final_plan(number_rows(df, ["id"], "number"))
    )


def test_plan_check_detects_cross_join_before_write(spark, tmp_path):
    plan_log = PlanLog(spark, tmp_path)
    df = spark.range(0, 20, 1, 4)
    with configured(spark, {PlanLog.LABEL: "hidden"}):
        assert not UNSCALABLE_PLAN_PATTERN.search(
            get_final_plan(spill(df.join(df.toDF("other"))))
        )
    assert any(map(UNSCALABLE_PLAN_PATTERN.search, plan_log.plans()["hidden"]))


def test_broadcast_requires_size_bound_within_threshold(spark):
    lookup_df = make_df(
        spark, "key bigint, name string", [(key, "x" * 100) for key in range(100)]
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "5kb"}):
        assert fits_broadcast(lookup_df.select("key"), 100)
        assert not fits_broadcast(lookup_df.select("key"), 1000)
        assert not fits_broadcast(lookup_df, 10)
        assert not fits_broadcast(lookup_df, lookup_df)
        assert fits_broadcast(lookup_df, lookup_df.limit(10))
    with configured(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_final_plan(
            lookup_join(lookup_df.select("key"), lookup_df, "key", bound=lookup_df)
        )


def test_range_filter_handles_extreme_dates_and_empty_input(spark):
    days = make_df(
        spark, "day date", zip([date.min, date(1582, 10, 10), YESTERDAY, TODAY])
    )
    count, range_filter = build_range_filter(days.filter("year(day) < 2000"), "day")
    assert count == 2 and days.filter(range_filter).count() == 2
    assert days.filter(build_range_filter(days.limit(0), "day")[1]).isEmpty()


def test_as_of_join_returns_latest_row_including_nulls(spark):
    prices = [(1, YESTERDAY, 5.0), (1, TODAY, None), (2, TODAY, 7.0)]
    history = make_df(spark, "key int, since date, price double", prices)
    facts = make_df(
        spark,
        "key int, day date",
        [(1, YESTERDAY), (1, YESTERDAY), (1, TODAY), (2, YESTERDAY), (3, None)],
    )
    assert collect_sorted_rows(as_of_join(facts, history, "key", "day", "since")) == [
        (1, YESTERDAY, YESTERDAY, 5.0),
        (1, YESTERDAY, YESTERDAY, 5.0),
        (1, TODAY, TODAY, None),
        (2, YESTERDAY, None, None),
        (3, None, None, None),
    ]


def test_rows_are_numbered_across_slices(spark):
    ids = Random(1).sample(range(-(10**12), 10**12), 500)
    with configured(spark, MANY_PARTITIONS_CONF):
        numbered_df = number_rows(
            make_df(spark, "id bigint", zip(ids)), ["id"], "number", start=10
        )
        assert collect_sorted_rows(numbered_df) == list(
            zip(sorted(ids), range(10, 510))
        )


@pytest.mark.parametrize("smallest_crowd", ["10", "1000"])
def test_running_aggregates_span_slices_of_skewed_group(spark, smallest_crowd):
    rng = Random(2)
    rows = sorted(
        (rng.choice([20, rng.randrange(40)]), step, rng.randint(-50, 50))
        for step in range(900)
    )
    groups = (
        [value for _, _, value in group]
        for _, group in groupby(rows, lambda row: row[0])
    )
    expected = [
        (*running, sum(v))
        for v in groups
        for running in zip(accumulate(v), accumulate(v, max))
    ]

    def add_aggregates(df, aggregator):
        summed_df = aggregator.running_sum(df, ["step"], so_far="value")
        return aggregator.total(
            aggregator.running_max(summed_df, ["step"], peak="value"), total="value"
        )

    with configured(
        spark, {**MANY_PARTITIONS_CONF, MIN_SKEW_ROWS_SETTING: smallest_crowd}
    ):
        unordered_df = make_df(
            spark, "key int, step int, value bigint", rng.sample(rows, len(rows))
        )
        assert [
            row[3:]
            for row in collect_sorted_rows(
                apply_per_group(unordered_df, ["key"], add_aggregates)
            )
        ] == expected
        assert [
            row[3:]
            for row in collect_sorted_rows(
                add_aggregates(unordered_df, SlicedGroupAggregator(["key"]))
            )
        ] == expected


def test_skew_filter_selects_groups_exceeding_per_task_share(spark):
    df = spark.range(300_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    is_skewed = build_skew_filter(df, ["key"])
    assert df.filter(~is_skewed).filter("key = -1").isEmpty()
    assert df.filter(is_skewed).count() < 101_000
    assert build_skew_filter(df, ["id"]) is None


def test_slices_are_balanced_and_split_only_skewed_key(spark):
    df = spark.range(60_000).selectExpr("id", "IF(id % 3 = 0, -1, id div 6) AS key")
    sliced_df, num_slices = assign_balanced_slices(df, "key", "id", rows_per_slice=3000)
    sizes = dict(collect_sorted_rows(sliced_df.groupBy("slice").count()))
    assert (
        sorted(sizes) == list(range(num_slices))
        and sum(sizes.values()) == 60_000
        and max(sizes.values()) < 4000
    )
    assert collect_sorted_rows(
        sliced_df.filter("is_shared").select("key").distinct()
    ) == [(-1,)]
    assert collect_sorted_rows(
        sliced_df.select("key", "slice")
        .distinct()
        .groupBy("key")
        .count()
        .filter("count > 1")
    ) == [(-1, num_slices)]


@pytest.mark.parametrize("hot_group", ["-1", "NULL"])
def test_slices_split_only_skewed_groups_by_next_key(spark, hot_group):
    df = spark.range(60_000).selectExpr(
        "id",
        f"IF(id < 30000, {hot_group}, id div 30) AS group",
        "IF(id < 12000, -1, id div 6) AS member",
    )
    sliced_df, num_slices = assign_slices_by_keys(
        df, ["group", "member", "id"], rows_per_slice=3000
    )
    sizes = dict(collect_sorted_rows(sliced_df.groupBy("slice").count()))
    assert (
        sorted(sizes) == list(range(num_slices))
        and sum(sizes.values()) == 60_000
        and max(sizes.values()) < 4000
    )

    # The few small groups that share a hash bucket with a skewed group are also split.
    for key in ("group", "member"):
        slice_counts = [
            count
            for _, count in collect_sorted_rows(
                sliced_df.groupBy(key).agg(count_distinct("slice"))
            )
        ]
        assert max(slice_counts) == num_slices and slice_counts.count(1) > 0.9 * len(
            slice_counts
        )


def test_find_roots_handles_deep_chains_cycles_and_orphans(spark):
    rng = Random(3)
    nodes = rng.sample(range(1000), 400)
    parents = {
        **dict(zip(nodes[:200], nodes[1:200] + [nodes[130]])),
        2000: 2000,
        2001: None,
        2002: 9999,
    }
    parents.update(
        {node: rng.choice([*nodes, 2000, 2001, 2002]) for node in nodes[200:]}
    )
    roots = find_roots(make_df(spark, "node bigint, parent bigint", parents.items()))
    assert collect_sorted_rows(roots) == sorted(
        (node, textbook.root(parents, node)) for node in parents
    )


@pytest.mark.parametrize("edges_per_task", [20, 10_000])
def test_connected_components_of_small_and_large_graphs(spark, edges_per_task):
    rng = Random(4)
    chain = rng.sample(range(-100, 500), 120)
    edges = [(0, a, b) for a, b in zip(chain, chain[1:])] + [
        (1, 7, leaf) for leaf in range(50) if leaf != 7
    ]
    edges += [
        (rng.choice([2, 2, 2, rng.randrange(3, 30)]), *rng.sample(range(200), 2))
        for _ in range(200)
    ]
    edges += [(graph, b, a) for graph, a, b in edges[::5]]
    components = connected_components(
        make_df(spark, "graph bigint, a bigint, b bigint", edges), edges_per_task
    )
    assert collect_sorted_rows(components) == textbook.find_connected_components(edges)


@pytest.mark.parametrize("smallest_crowd", ["0", "1000"])
def test_solve_linear_without_broadcast_joins(spark, smallest_crowd):
    weights = np.random.default_rng(5).random((8, 8)) / 8
    edges = make_df(
        spark, EDGE_SCHEMA, [(j, i, weights[i, j]) for i in range(8) for j in range(8)]
    )
    nodes = make_df(
        spark, "node bigint, base double, value double", [(i, i, 0) for i in range(8)]
    )
    with configured(
        spark, {**NO_BROADCAST_CONF, MIN_SKEW_ROWS_SETTING: smallest_crowd}
    ):
        solution = collect_sorted_rows(solve_linear(edges, nodes, Tolerance(1e-10, 0)))
    assert [value for _, value in solution] == pytest.approx(
        np.linalg.solve(np.eye(8) - weights, range(8)), abs=1e-8
    )


def test_solve_blocks_matches_fixed_point_iteration_on_cyclic_graph_with_fixed_hub(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "_LINKS_PER_BLOCK", 600)
    rng, num_nodes = np.random.default_rng(6), 300
    weights = rng.random((num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 1.4 / num_nodes
    )
    weights[1:, 0] = 1
    np.fill_diagonal(weights, 0)
    weights /= np.maximum(weights.sum(axis=0), 1e-9) * 1.01
    base = np.r_[9.0, rng.random(num_nodes - 1) / 20]
    cap = np.r_[9.0, 1 + rng.random(num_nodes - 1)]
    expected = cap
    for _ in range(5000):
        expected = np.minimum(cap, base + weights @ expected)

    edges = make_df(
        spark,
        EDGE_SCHEMA,
        [(j, i, weights[i, j]) for i, j in zip(*np.nonzero(weights))],
    )
    nodes = make_df(
        spark,
        "node bigint, base double, cap double, value double",
        zip(range(num_nodes), base, cap, cap),
    )
    block_assignments = blocks.find_blocks(edges)
    block_nodes = [node for node, _ in collect_sorted_rows(block_assignments)]
    assert len(block_nodes) > 250 and 0 not in block_nodes
    solution = np.array(
        collect_sorted_rows(
            blocks.solve_blocks(edges, nodes, block_assignments, Tolerance(1e-9, 0))
        )
    )
    assert solution[block_nodes, 1] == pytest.approx(expected[block_nodes], abs=1e-7)


@pytest.mark.parametrize("links_per_block", [1, 1000])
def test_solve_capped_converges_on_nearly_closed_and_closed_cycles(
    spark, monkeypatch, links_per_block
):
    monkeypatch.setattr(blocks, "_LINKS_PER_BLOCK", links_per_block)
    nearly_closed_cycle = [(0, 1, 1.0), (1, 2, 1.0), (2, 0, 0.9999), (2, 3, 0.0001)]
    edges = make_df(
        spark, EDGE_SCHEMA, [*nearly_closed_cycle, (10, 11, 1.0), (11, 10, 1.0)]
    )
    node_rows = [
        (0, 0.02, 1000),
        (1, 0, 1000),
        (2, 0, 1000),
        (3, 0, 0.05),
        (10, 0, 80),
        (11, 0, 50),
    ]
    nodes = make_df(spark, "node bigint, base double, cap double", node_rows)
    solution = solve_capped(edges, nodes, Tolerance(1e-7, 1e-13))
    assert [value for _, value in collect_sorted_rows(solution)] == pytest.approx(
        [200, 200, 200, 0.02, 50, 50], abs=0.005
    )
