import math
import statistics
from datetime import timedelta

import numpy as np
import pytest
from strikebook.risk import queries, replay, scenarios
from strikebook.risk.default_fund import size_default_fund
from strikebook.run import QueryContext
from tests.comparison import assert_same_rows, run_statement
from tests.frames import (
    TODAY,
    utc_timestamp,
    configured,
    make_df,
    measure_shuffle_bytes,
    collect_task_metrics,
    collect_sorted_rows,
    write_tables,
)
from tests.textbook import black_scholes

PRICES = [10.0, 10.3, 9.9, 10.1]
PRICE_RATIOS = [current / previous for previous, current in zip(PRICES, PRICES[1:])]
VOLATILITY = statistics.stdev(map(math.log, PRICE_RATIOS)) * math.sqrt(252)


def price_call_contract(spot_factor=1.0, volatility_factor=1.0):
    """Return the value of one contract of the call option in `small_book`."""
    return 100 * black_scholes(
        PRICES[-1] * spot_factor, 10, VOLATILITY * volatility_factor, 73 / 365, "C"
    )


@pytest.fixture
def small_book(tmp_path):
    """Write a book where counterparty 9 buys calls from four sellers, and seller 1 is the parent of seller 2."""
    days = [TODAY - timedelta(days_ago) for days_ago in reversed(range(len(PRICES)))]
    option = {
        "instrument_id": 1,
        "underlying": "A",
        "call_put": "C",
        "strike": 10.0,
        "lot_size": 100.0,
    }
    volume_by_seller = {1: 3, 2: 3, 3: 5, 4: 4}
    return write_tables(
        tmp_path / "tables",
        closing_prices=[
            ("A", day, price, utc_timestamp(day)) for day, price in zip(days, PRICES)
        ],
        instruments=[{**option, "expiry": TODAY + timedelta(73)}],
        deals=[
            {**option, "buyer_id": 9, "seller_id": seller, "volume": volume}
            for seller, volume in volume_by_seller.items()
        ],
        counterparts=[
            {"cpty_id": 1, "collateral": 10.0},
            {"cpty_id": 2, "parent_id": 1},
        ],
    )


@pytest.fixture(scope="module")
def wide_book(tmp_path_factory):
    """Write a book of 1,000 counterparties with about 20 option positions each, on 40 equities with long price histories."""
    rng = np.random.default_rng(4)
    days = [TODAY - timedelta(days_ago) for days_ago in range(130)]
    option = {
        "call_put": "C",
        "strike": 10.0,
        "lot_size": 100.0,
        "expiry": TODAY + timedelta(73),
    }
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        closing_prices=[
            (f"S{equity}", day, 10 + rng.random(), utc_timestamp(day))
            for equity in range(40)
            for day in days
        ],
        instruments=[
            {**option, "instrument_id": equity, "underlying": f"S{equity}"}
            for equity in range(40)
        ],
        deals=[
            {
                "buyer_id": buyer,
                "seller_id": seller,
                "instrument_id": equity,
                "volume": 1,
                "traded_at": utc_timestamp(days[30]),
            }
            for buyer, seller, equity in rng.integers(
                [1000, 1000, 40], size=(10_000, 3)
            ).tolist()
        ],
    )


def test_backtest_does_not_shuffle_losses_of_non_skewed_counterparties(
    spark, wide_book, tmp_path
):
    total_loss_bytes = 1000 * 10 * 101 * 8
    assert (
        measure_shuffle_bytes(
            spark, tmp_path, lambda: queries.var_backtest(spark, wide_book)
        )
        < total_loss_bytes / 2
    )


def test_historical_var_bounds_shuffle_read_per_task(spark, wide_book, tmp_path):
    tasks = collect_task_metrics(
        spark, tmp_path, lambda: queries.historical_var(spark, wide_book)
    )
    total_loss_bytes = 1000 * 101 * 8
    assert (
        max(task["Local Bytes Read"] + task["Remote Bytes Read"] for task in tasks)
        < total_loss_bytes / 2
    )


def test_historical_var_matches_manual_calculation(spark, small_book):
    var_by_cpty = dict(
        collect_sorted_rows(
            queries.historical_var(spark, small_book).select("cpty_id", "var_95")
        )
    )
    assert var_by_cpty[3] == pytest.approx(
        5 * (price_call_contract(max(PRICE_RATIOS)) - price_call_contract())
    )
    assert var_by_cpty[9] == pytest.approx(
        15 * (price_call_contract() - price_call_contract(min(PRICE_RATIOS)))
    )


def test_default_fund_covers_two_largest_exposures_by_group_not_by_member(
    spark, small_book, output
):
    context = QueryContext(spark, small_book)
    contributions, metrics = size_default_fund(
        context.book, context["counterparts"], output
    )
    expected_fund = (3 + 3 + 5) * (
        price_call_contract(1.15, 1.25) - price_call_contract()
    ) - 10
    assert metrics == pytest.approx({"fund": expected_fund})
    assert sum(
        amount
        for (amount,) in collect_sorted_rows(contributions.select("contribution"))
    ) == pytest.approx(expected_fund)


@pytest.mark.parametrize("rows_per_batch", ["10000", "3"])
def test_backtest_matches_sql_with_many_more_slices_than_tasks(
    spark, awkward_dir, monkeypatch, rows_per_batch
):
    monkeypatch.setattr(replay, "_POSITIONS_PER_SLICE", 40)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        assert_same_rows(
            queries.var_backtest(spark, awkward_dir),
            run_statement("var_backtest", awkward_dir),
        )


@pytest.mark.parametrize("positions_per_slice", [4000, 300])
def test_slicing_limits_replication_of_underlyings_and_instruments(
    spark, monkeypatch, positions_per_slice
):
    monkeypatch.setattr(replay, "_POSITIONS_PER_SLICE", positions_per_slice)
    positions = spark.range(30_000).selectExpr(
        "id AS cpty_id", "IF(id % 3 = 0, 0, id % 2000) AS instrument_id"
    )
    sliced_df = replay.slice_by_instrument(
        positions.selectExpr("*", "string(instrument_id % 200) AS underlying")
    )
    sizes = [
        size for _, size in collect_sorted_rows(sliced_df.groupBy("slice").count())
    ]
    num_slices = len(sizes)
    assert sliced_df.select("slice", "underlying").distinct().count() < 200 + num_slices
    assert (
        sliced_df.select("slice", "instrument_id").distinct().count()
        < 2000 + num_slices
    )
    assert max(sizes) <= positions_per_slice


def test_days_to_hedge_reports_reason_when_null(spark):
    greeks = make_df(
        spark,
        "cpty_id bigint, underlying string, delta double",
        [(1, name, -50.0) for name in "ABC"],
    )
    volumes = make_df(
        spark, "equity string, daily_volume double", [("A", 100.0), ("B", 0.0)]
    )
    actual = collect_sorted_rows(
        scenarios.days_to_hedge(greeks, volumes).select(
            "underlying", "days_to_hedge", "reason"
        )
    )
    assert actual == [
        ("A", 2.0, None),
        ("B", None, "no_trades"),
        ("C", None, "no_prices"),
    ]
