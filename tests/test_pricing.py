import math
from collections import defaultdict

import numpy as np
import pytest

from strikebook.pricing import queries
from strikebook.pricing.implied import fit_surfaces
from tests.comparison import run_statement
from tests.frames import make_df, records
from tests.textbook import black_scholes, price_with_tree


def test_corrected_values_and_greeks_match_black_scholes(spark, awkward_dir):
    options = {
        row["instrument_id"]: row
        for row in run_statement("live_options", awkward_dir).to_pylist()
    }
    values = queries.instrument_values_corrected(spark, awkward_dir)
    rows = records(
        queries.option_greeks(spark, awkward_dir).join(values, "instrument_id")
    )
    assert len(rows) > 30
    for row in rows:
        option, bump = options[row["instrument_id"]], 1e-5

        def reprice(spot=0.0, sigma=0.0, years=0.0, rate=0.0, option=option):
            bumped_inputs = (
                option["price_today"] + spot,
                option["strike"],
                option["sigma"] + sigma,
                option["years_today"] + years,
            )
            return black_scholes(*bumped_inputs, option["call_put"], 0.01 + rate)

        assert row["value_today"] == pytest.approx(reprice(), abs=1e-11)
        finite_diffs = [
            (reprice(**{name: bump}) - reprice(**{name: -bump})) / (2 * bump)
            for name in ("spot", "sigma", "years", "rate")
        ]
        assert [row["delta"], row["vega"], -row["theta"], row["rho"]] == pytest.approx(
            finite_diffs, rel=1e-4, abs=1e-6
        )
        assert row["gamma"] == pytest.approx(
            (reprice(1e-3) - 2 * reprice() + reprice(-1e-3)) / 1e-6, rel=1e-4, abs=1e-6
        )


def test_american_values_match_reference_binomial_tree(spark, awkward_dir):
    expected = {}
    for option in run_statement("live_options", awkward_dir).to_pylist():
        if 0 < option["years_today"] <= 100 and 0.01 <= option["sigma"] <= 5:
            inputs = (
                option["price_today"],
                option["strike"],
                option["sigma"],
                option["years_today"],
                option["call_put"],
            )
            american, european = (
                price_with_tree(*inputs, early_exercise)
                for early_exercise in (True, False)
            )
            expected[option["instrument_id"]] = pytest.approx(
                (american, american - european), abs=1e-10
            )
    rows = records(queries.american_values(spark, awkward_dir))
    assert {
        row["instrument_id"]: (row["american_value"], row["early_exercise_premium"])
        for row in rows
    } == expected
    assert (
        min(row["early_exercise_premium"] for row in rows)
        == 0
        < max(row["early_exercise_premium"] for row in rows)
    )


def bisect_implied_volatility(trade):
    def pricing_error(volatility):
        model_price = black_scholes(
            trade["price"], trade["strike"], volatility, trade["t"], trade["call_put"]
        )
        return model_price - trade["premium"]

    low, high = 0.01, 5.0
    if pricing_error(low) >= -1e-6 or pricing_error(high) <= 1e-6:
        return None
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (mid, high) if pricing_error(mid) < 0 else (low, mid)
    return low


def assert_least_squares(points, surfaces):
    groups = defaultdict(list)
    for point in records(points.filter("implied_vol IS NOT NULL")):
        m = point["log_moneyness"]
        groups[point["underlying"]].append(
            [1, m, m * m, math.sqrt(point["years_left"]), point["implied_vol"]]
        )
    fits = records(surfaces)
    expected_counts = {
        name: len(group) for name, group in groups.items() if len(group) >= 30
    }
    assert {fit["underlying"]: fit["point_count"] for fit in fits} == expected_counts
    for fit in fits:
        samples = np.array(groups[fit["underlying"]])
        features = samples[:, :4]
        volatility = samples[:, 4]
        expected, _, rank, _ = np.linalg.lstsq(features, volatility, rcond=1e-10)
        actual = [fit[name] for name in ("base", "skew", "smile", "term_slope")]
        for coefficients in (expected, actual):
            assert fit["rmse"] == pytest.approx(
                np.sqrt(np.mean((features @ coefficients - volatility) ** 2)), abs=1e-7
            )
        if rank == 4:
            assert actual == pytest.approx(expected, abs=1e-7)


def test_surfaces_match_least_squares_fit(spark, tables_dir):
    assert_least_squares(
        queries.implied_volatility(spark, tables_dir),
        queries.volatility_surface(spark, tables_dir),
    )


def test_surfaces_match_least_squares_fit_for_degenerate_points(spark):
    noise = np.random.default_rng(1).random(40)
    rows = [("SAME", 0.3, 0.1, 0.2 + x) for x in noise]
    rows += [("TWO_STRIKES", 0.3, 0.1 + 0.2 * (x > 0.5), 0.2 + x) for x in noise]
    rows += [("EXACT", 0.1 + i / 50, x, 0.3 + x * x) for i, x in enumerate(noise)]
    points = make_df(
        spark,
        "underlying string, years_left double, log_moneyness double, implied_vol double",
        rows,
    )
    assert_least_squares(points, fit_surfaces(points))
