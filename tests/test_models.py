import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import expr

from strikebook.market.closes import returns
from strikebook.models import cancellations, forecast, jobs, queries, segments
from strikebook.run import QueryContext
from strikebook.settings import Settings
from tests import textbook
from tests.comparison import assert_same_rows, run_sql, run_statement
from tests.frames import make_df, records, collect_sorted_rows

END_OF_AUGUST = date(2019, 8, 30)


def load_return_histories(input_dir):
    histories = defaultdict(dict)
    for row in (
        run_statement("daily_returns", input_dir).sort_by("price_date").to_pylist()
    ):
        histories[row["equity"]][row["price_date"]] = row["log_return"]
    return histories


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, tables_dir):
    histories = {
        equity: list(history.values())
        for equity, history in load_return_histories(tables_dir).items()
    }
    fits = records(queries.garch_volatility(spark, tables_dir))
    expected_counts = {
        equity: len(history)
        for equity, history in histories.items()
        if len(history) >= 60 and any(history)
    }
    assert {fit["equity"]: fit["return_count"] for fit in fits} == expected_counts
    for fit in fits:
        history, alpha, beta = histories[fit["equity"]], fit["alpha"], fit["beta"]
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.99
        log_likelihood, variance = textbook.evaluate_garch(history, alpha, beta)
        assert [fit["log_likelihood"], fit["next_volatility"]] == pytest.approx(
            [log_likelihood, math.sqrt(252 * variance)]
        )
        grid_log_likelihoods = (
            textbook.evaluate_garch(history, a / 20, b / 20)[0]
            for a in range(20)
            for b in range(20 - a)
        )
        assert log_likelihood >= max(grid_log_likelihoods) - 1e-9


def test_forecast_beats_naive_baseline_on_held_out_returns(spark, data_dir, output):
    returns_df = QueryContext(spark, f"{data_dir}/sf0.1").returns
    forecast_df, metrics = jobs.forecast_volatility(returns_df, output, END_OF_AUGUST)
    errors_pdf = forecast_df.toPandas().eval(
        "model = abs(forecast - realised)\nplain = abs(naive - realised)"
    )
    assert metrics == pytest.approx(
        {
            "forecast_error": errors_pdf.model.mean(),
            "naive_error": errors_pdf.plain.mean(),
        }
    )
    assert metrics["forecast_error"] < 0.95 * metrics["naive_error"]
    saved_model = LinearRegressionModel.load(f"{output}/volatility_model")
    assert_same_rows(
        forecast.predict(saved_model, forecast.held_out(returns_df, END_OF_AUGUST)),
        forecast_df,
    )


def test_forecast_has_no_lookahead_bias(spark, awkward_dir, output):
    def compute_volatility(log_returns):
        return math.sqrt(252 * np.mean(np.square(log_returns)))

    expected = {}
    for equity, history in load_return_histories(awkward_dir).items():
        train_returns = [
            log_return for day, log_return in history.items() if day <= END_OF_AUGUST
        ]
        if len(train_returns) >= 60 and len(history) - len(train_returns) >= 10:
            expected[equity] = pytest.approx(
                (
                    compute_volatility(list(history.values())[len(train_returns) :]),
                    compute_volatility(train_returns[-20:]),
                )
            )
    rows = collect_sorted_rows(queries.volatility_forecast(spark, awkward_dir))
    assert {
        equity: (realised, naive) for equity, realised, naive, _ in rows
    } == expected
    assert all(0 <= row[-1] < math.inf for row in rows)

    perturbed_price = expr(
        f"IF(price_date > DATE '{END_OF_AUGUST}', price * day(price_date), price)"
    )
    perturbed_returns_df = returns(
        QueryContext(spark, awkward_dir).closes.withColumn("price", perturbed_price)
    )
    perturbed_result = jobs.forecast_volatility(
        perturbed_returns_df, output, END_OF_AUGUST
    )
    assert [row[-1] for row in collect_sorted_rows(perturbed_result.rows)] == [
        row[-1] for row in rows
    ]


def test_return_factors_match_leading_singular_vectors(spark, tables_dir, output):
    histories = load_return_histories(tables_dir)
    dates = sorted({day for history in histories.values() for day in history})[-100:]
    recent_returns = {
        equity: [history[day] for day in dates if day in history]
        for equity, history in histories.items()
    }
    equities = sorted(
        equity
        for equity, log_returns in recent_returns.items()
        if len(log_returns) >= 60 and len(set(log_returns)) > 1
    )
    matrix = np.array(
        [[histories[equity].get(day, 0) for day in dates] for equity in equities]
    )
    matrix -= matrix.mean(axis=1, keepdims=True)
    expected_factors = np.linalg.svd(matrix).Vh[:3]

    rows = collect_sorted_rows(
        queries.return_factors(spark, tables_dir, Settings(output=output))
    )
    factor_rows = collect_sorted_rows(
        spark.read.parquet(f"{output}/factor_series.parquet")
    )
    factors = np.array([row[1:] for row in factor_rows]).T
    assert [row[0] for row in factor_rows] == dates
    assert np.abs((factors * expected_factors).sum(axis=1)) == pytest.approx(
        [1, 1, 1], abs=1e-12
    )
    assert [row[:2] for row in rows] == [
        (equity, len(recent_returns[equity])) for equity in equities
    ]
    loadings = matrix @ factors.T
    explained_variance_ratio = (loadings**2).sum(axis=1) / (matrix**2).sum(axis=1)
    assert np.array([row[2:] for row in rows]) == pytest.approx(
        np.column_stack([loadings, explained_variance_ratio]), abs=1e-10
    )


def test_kmeans_segmentation_converges_and_is_deterministic(spark, tables_dir, output):
    segments_df = queries.counterpart_segments(
        spark, tables_dir, Settings(output=output)
    )
    expected_profiles = run_sql(
        """SELECT cpty_id, ln(count(*)) AS log_legs, avg(volume) AS mean_volume, avg(buys) AS buy_share,
                  count(*) FILTER (call_put = 'P') / count(*) AS put_share
           FROM (SELECT *, unnest([buyer_id, seller_id]) AS cpty_id, unnest([1, 0]) AS buys FROM deals)
           WHERE buyer_id IS NOT NULL AND seller_id IS NOT NULL AND volume > 0 GROUP BY cpty_id""",
        tables_dir,
    )
    assert_same_rows(segments_df.drop("segment"), expected_profiles)

    matrix = np.array(collect_sorted_rows(segments_df))
    features, labels = matrix[:, 1:5], matrix[:, 5].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.7 * (features**2).sum()

    saved_model = segments.Segmentation.from_table(
        spark.read.parquet(f"{output}/segmentation.parquet")
    )
    assert_same_rows(saved_model.assign(segments_df.drop("segment")), segments_df)
    assert_same_rows(
        jobs.segment_counterparts(
            QueryContext(spark, tables_dir)["deals"].repartition(7), output
        ).rows,
        segments_df,
    )


@pytest.mark.parametrize("different", [1, 3, 5])
def test_up_to_k_distinct_profiles_get_separate_segments(spark, different):
    rows = [
        (party, 1.0, 1.0 + max(0, party - 300) ** 3, 0.5, 0.5)
        for party in range(300 + different)
    ]
    profiles_df = make_df(
        spark,
        {"cpty_id": "bigint", **dict.fromkeys(segments.FEATURE_EXPRESSIONS, "double")},
        rows,
    )
    segments_df = segments.fit_segments(profiles_df).assign(profiles_df)
    assert {row["segment"] for row in records(segments_df)} == set(range(different))


def test_cancel_risk_ranks_held_out_cancellations_first(spark, sample_dir, output):
    context = QueryContext(spark, sample_dir)
    scored_df, metrics = jobs.score_cancel_risk(
        context["deals"], context["deal_events"], output, date(2019, 9, 15)
    )
    ranked_labels = (
        scored_df.toPandas()
        .sort_values(["score", "deal_id"], ascending=[False, True])
        .cancelled
    )
    top_percent_rate = ranked_labels.head(math.ceil(len(ranked_labels) / 100)).mean()
    assert metrics == pytest.approx(
        {
            "top_percent_cancel_rate": top_percent_rate,
            "overall_cancel_rate": ranked_labels.mean(),
        }
    )
    assert top_percent_rate >= 5 * ranked_labels.mean()
    saved_model = LogisticRegressionModel.load(f"{output}/cancellation_model")
    rescored_df = cancellations.score(
        saved_model, cancellations.compute_risk_indicators(context["deals"])
    ).join(scored_df, "deal_id", "left_semi")
    assert_same_rows(
        rescored_df.select("deal_id", "score"), scored_df.select("deal_id", "score")
    )


def test_cancel_risk_has_no_label_leakage(spark, awkward_dir, output):
    scored_df = queries.cancel_risk_scores(spark, awkward_dir)
    expected_labels = run_sql(
        """SELECT deal_id, deal_id IN (SELECT deal_id FROM deal_events WHERE event_kind = 'CANCEL') AS cancelled
           FROM deals WHERE epoch_us(traded_at) >= epoch_us(TIMESTAMP '2019-09-16')""",
        awkward_dir,
    )
    assert_same_rows(scored_df.drop("score"), expected_labels)
    assert all(0 <= row["score"] <= 1 for row in records(scored_df))
    context = QueryContext(spark, awkward_dir)
    train_events_df = context["deal_events"].join(scored_df, "deal_id", "left_anti")
    rescored_df = jobs.score_cancel_risk(
        context["deals"], train_events_df, output, date(2019, 9, 15)
    ).rows
    assert collect_sorted_rows(rescored_df.drop("cancelled")) == collect_sorted_rows(
        scored_df.drop("cancelled")
    )
