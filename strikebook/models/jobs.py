"""Jobs that fit a model, save it under `output_dir` for later scoring, and return its scores."""

import math
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strikebook.functions.dates import utc_date
from strikebook.market.closes import get_trading_dates
from strikebook.models import cancellations, factors, forecast, segments
from strikebook.operators.ordering import number_rows
from strikebook.results import JobResult, count_by_label, finish_job
from strikebook.sources.tables import write_table
from strikebook.workspace import materialize


def forecast_volatility(returns: DataFrame, output_dir: str, cutoff: date) -> JobResult:
    """Train `volatility_model` on returns up to `cutoff` and evaluate it on later returns."""
    returns = materialize(returns)
    examples = materialize(forecast.build_training_examples(returns, cutoff))
    holdout = forecast.held_out(returns, cutoff)
    if examples.isEmpty():
        naive_forecasts = holdout.drop("features").withColumn("forecast", col("naive"))
        return finish_job("forecast volatility", naive_forecasts, trained=False)

    model = forecast.train(examples)
    model.write().overwrite().save(f"{output_dir}/volatility_model")
    predictions = materialize(forecast.predict(model, holdout))
    errors = predictions.selectExpr(
        *(
            f"avg(abs({name} - realised)) AS {name}_error"
            for name in ("forecast", "naive")
        )
    )
    return finish_job("forecast volatility", predictions, **errors.first().asDict())


def learn_return_factors(
    returns: DataFrame, output_dir: str, num_days: int = 100
) -> JobResult:
    """Write the `factor_series` table for the last `num_days` trading dates and return each equity's loadings."""
    returns = materialize(returns)
    dates = get_trading_dates(returns)[-num_days:]
    vectors = materialize(factors.build_centred_vectors(returns, dates))
    leading_factors = factors.compute_leading_factors(vectors, len(dates))

    factor_columns = {
        f"factor_{number}": factor for number, factor in enumerate(leading_factors, 1)
    }
    factor_table = pa.table(
        {"price_date": pa.array(dates, pa.date32()), **factor_columns}
    )
    write_table(
        returns.sparkSession.createDataFrame(factor_table).coalesce(1),
        output_dir,
        "factor_series",
    )
    return finish_job(
        "learn return factors",
        factors.compute_loadings(vectors, leading_factors),
        dates=len(dates),
    )


def segment_counterparts(deals: DataFrame, output_dir: str) -> JobResult:
    """Write the scaling parameters and centroids to the `segmentation` table and return each counterparty's segment."""
    profiles = materialize(segments.build_trading_profiles(deals))
    segmentation = segments.fit_segments(profiles)
    write_table(
        segmentation.to_table(deals.sparkSession).coalesce(1),
        output_dir,
        "segmentation",
    )
    assignments = segmentation.assign(profiles)
    return finish_job(
        "segment counterparts",
        assignments,
        sizes=count_by_label(assignments, "segment"),
    )


def score_cancel_risk(
    deals: DataFrame, events: DataFrame, output_dir: str, cutoff: date
) -> JobResult:
    """Train `cancellation_model` on the deals traded up to the day `cutoff`, and score those traded after it."""
    labelled = materialize(
        cancellations.with_labels(cancellations.compute_risk_indicators(deals), events)
    )
    is_training = utc_date("traded_at") <= cutoff
    model = cancellations.train(labelled.filter(is_training))
    model.write().overwrite().save(f"{output_dir}/cancellation_model")
    scores = cancellations.score(model, labelled.filter(~is_training)).select(
        "deal_id", "cancelled", "score"
    )

    ranked = number_rows(
        scores.withColumn("safety", -col("score")), ["safety", "deal_id"], "rank"
    )
    cancel_rates = ranked.selectExpr(
        f"avg(int(cancelled)) FILTER (WHERE rank < {math.ceil(ranked.count() / 100)}) AS top_percent_cancel_rate",
        "avg(int(cancelled)) AS overall_cancel_rate",
    )
    return finish_job(
        "score cancel risk",
        ranked.select(*scores.columns),
        **cancel_rates.first().asDict(),
    )
