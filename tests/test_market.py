import math
import statistics
from datetime import timedelta
from functools import partial
from itertools import accumulate
from random import Random

import pytest

from strikebook.market.anomalies import adjust_closes_for_splits
from strikebook.market.comovement import compute_market_betas
from strikebook.market.volatility import (
    build_daily_snapshots,
    compute_ewma_volatility,
    build_market_snapshot,
    with_rolling_statistics,
)
from strikebook.run import QueryContext
from strikebook.settings import Settings, Valuation, weekday_before
from tests.comparison import assert_same_rows
from tests.frames import TODAY, make_df, records, collect_sorted_rows

CLOSE_PRICE_SCHEMA = "equity string, price_date date, price double"


def generate_random_walk(seed, length, stddev=0.015):
    rng = Random(seed)
    return [
        50 * math.exp(level)
        for level in accumulate(rng.gauss(0, stddev) for _ in range(length))
    ]


def make_price_rows(equity, values):
    return [
        (equity, TODAY - timedelta(len(values) - i), value)
        for i, value in enumerate(values)
    ]


def test_ewma_matches_recursive_formula_across_rescaling_blocks(spark):
    prices = generate_random_walk(1, 2500)
    squared_returns = [
        math.log(price / prev_price) ** 2
        for prev_price, price in zip(prices, prices[1:])
    ]
    expected = [
        math.sqrt(252 * v)
        for v in accumulate(
            squared_returns,
            lambda variance, squared_return: 0.5 * variance + 0.5 * squared_return,
        )
    ]
    rows = collect_sorted_rows(
        compute_ewma_volatility(
            make_df(spark, CLOSE_PRICE_SCHEMA, make_price_rows("A", prices)), decay=0.5
        )
    )
    assert [row[-1] for row in rows] == pytest.approx(expected, rel=1e-11)


@pytest.mark.parametrize("observations", [2, 3, 7])
def test_rolling_volatility_recovers_after_outlier_and_is_zero_for_constant_prices(
    spark, observations
):
    prices = [
        *generate_random_walk(4, 9),
        1e15,
        *generate_random_walk(5, 20),
        *[0.1] * 16,
    ]
    approx = partial(pytest.approx, rel=1e-10, abs=0)
    expected = []
    for end in range(1, len(prices) + 1):
        window = prices[:end][-observations:]
        log_returns = [
            math.log(price / prev_price)
            for prev_price, price in zip(window, window[1:])
        ]
        annual_volatility = (
            approx(statistics.stdev(log_returns) * math.sqrt(252))
            if len(log_returns) > 1
            else None
        )
        expected.append(
            (len(window), approx(statistics.pstdev(window)), annual_volatility)
        )
    rows = collect_sorted_rows(
        with_rolling_statistics(
            make_df(spark, CLOSE_PRICE_SCHEMA, make_price_rows("A", prices)),
            observations,
        )
    )
    assert [row[3:] for row in rows] == expected


def test_adjusts_for_splits_but_not_spikes_or_crashes(spark):
    true_prices = generate_random_walk(2, 120)
    scales = {
        "TWICE": [6] * 30 + [3] * 50 + [1] * 40,
        "REVERSE": [0.1] * 60 + [1] * 60,
        "SPIKE": [1] * 60 + [2] + [1] * 59,
        "TWO_SPIKES": [1] * 60 + [0.5, 1, 0.5] + [1] * 57,
        "CRASH": [1] * 60 + [0.58] * 60,
        "UNCONFIRMED": [1] * 119 + [0.5],
    }
    closes = [
        row
        for equity, scale in scales.items()
        for row in make_price_rows(equity, [p * s for p, s in zip(true_prices, scale)])
    ]
    closes += make_price_rows("FLAT", [3.0] * 10) + make_price_rows("ONCE", [1.0])
    rows = records(
        adjust_closes_for_splits(make_df(spark, CLOSE_PRICE_SCHEMA, closes)).orderBy(
            "equity", "price_date"
        )
    )

    assert len(rows) == len(closes)
    splits = [(row["equity"], row["split_ratio"]) for row in rows if row["split_ratio"]]
    assert splits == [("REVERSE", 0.1), ("TWICE", 2.0), ("TWICE", 3.0)]
    for equity in ("TWICE", "REVERSE"):
        assert [
            row["adjusted_price"] for row in rows if row["equity"] == equity
        ] == pytest.approx(true_prices)
    assert all(
        row["adjusted_price"] == row["price"]
        for row in rows
        if row["equity"] not in ("TWICE", "REVERSE")
    )


def test_betas_are_null_when_market_variance_is_zero(spark):
    log_returns = [math.log(price / 50) for price in generate_random_walk(3, 25)]
    offsetting_rows = make_price_rows("A", log_returns) + make_price_rows(
        "B", [-log_return for log_return in log_returns]
    )
    returns_df = make_df(
        spark, "equity string, price_date date, log_return double", offsetting_rows
    )
    assert collect_sorted_rows(compute_market_betas(returns_df)) == [
        ("A", 25, None, None),
        ("B", 25, None, None),
    ]


@pytest.mark.parametrize("observations", [2, 3, 10])
def test_daily_snapshots_match_single_day_snapshot(spark, awkward_dir, observations):
    monday = TODAY - timedelta(4)
    valuation = Valuation(monday, weekday_before(monday), observations)
    columns = [
        "equity",
        "volatility",
        "annual_volatility",
        "price_today",
        "price_yesterday",
    ]
    single_day_df = build_market_snapshot(
        QueryContext(spark, awkward_dir, Settings(valuation)).closes, valuation
    )
    daily_df = build_daily_snapshots(
        QueryContext(spark, awkward_dir).closes, [monday], observations
    )
    assert_same_rows(daily_df.select(*columns), single_day_df.select(*columns))
