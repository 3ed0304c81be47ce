"""Cancellation risk model, trained on past cancellations to identify likely booking errors."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, ln, when

from strikebook.book.checks import find_duplicate_deals
from strikebook.functions.numeric import is_positive
from strikebook.operators.joins import lookup_join

# Each risk indicator is a SQL predicate on a deal. `premium_gap` is the log ratio of its premium to the geometric
# mean of the instrument's other premiums, and `premium_spread` is the standard deviation of their logarithms.
RISK_INDICATORS = {
    "repeats_a_deal": "original_id IS NOT NULL",
    "premium_high": "premium_gap > ln(5)",
    "premium_low": "premium_gap < -ln(5)",
    "premium_outlier": "abs(premium_gap) > greatest(ln(5), 4 * premium_spread)",
    "no_premium": "log_premium IS NULL",
    "no_volume": "(volume > 0) IS NOT TRUE",
    "no_two_parties": "(buyer_id != seller_id) IS NOT TRUE",
    "booked_late": "booked_at > traded_at + INTERVAL 1 HOUR",
}


def compute_risk_indicators(deals: DataFrame) -> DataFrame:
    """Return each deal's trade time and a boolean column for each of the `RISK_INDICATORS`."""
    with_log_premium = deals.withColumn(
        "log_premium", when(is_positive("premium"), ln("premium"))
    )
    premium_stats = with_log_premium.groupBy("instrument_id").agg(
        (count("log_premium") - 1).alias("others"),
        F.sum("log_premium").alias("total"),
        F.sum(F.pow("log_premium", 2)).alias("squares"),
    )
    mean = "try_divide(total - log_premium, others)"
    mean_square = "try_divide(squares - pow(log_premium, 2), others)"
    return (
        lookup_join(with_log_premium, premium_stats, "instrument_id")
        .join(
            find_duplicate_deals(deals).select("deal_id", "original_id"),
            "deal_id",
            "left",
        )
        .selectExpr(
            "*",
            f"log_premium - {mean} AS premium_gap",
            f"sqrt(greatest({mean_square} - pow({mean}, 2), 0)) AS premium_spread",
        )
        .selectExpr(
            "deal_id",
            "traded_at",
            *(
                f"({predicate}) IS TRUE AS {name}"
                for name, predicate in RISK_INDICATORS.items()
            ),
        )
    )


def with_labels(indicators: DataFrame, events: DataFrame) -> DataFrame:
    """Add the `cancelled` label, true if the deal has any cancellation event."""
    cancelled = (
        events.filter("event_kind = 'CANCEL'")
        .select("deal_id", lit(True).alias("cancelled"))
        .distinct()
    )
    return indicators.join(cancelled, "deal_id", "left").fillna({"cancelled": False})


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of `cancelled` on the risk indicators.

    The indicators are boolean, so one pass aggregates the deals to a count per combination, and the optimiser
    iterates over those few weighted rows. A pseudocount of 0.5 per class ensures both classes are present.
    """
    counts = labelled.groupBy(*RISK_INDICATORS, "cancelled").agg(
        count("*").cast("double").alias("weight")
    )
    prior = labelled.sparkSession.range(2).selectExpr(
        *(f"false AS {name}" for name in RISK_INDICATORS),
        "id = 1 AS cancelled",
        "0.5D AS weight",
    )
    combinations = labelled.sparkSession.createDataFrame(
        counts.unionByName(prior).toArrow()
    )
    features = array_to_vector(array(*RISK_INDICATORS).cast("array<double>"))
    examples = (
        combinations.coalesce(1)
        .sortWithinPartitions(*combinations.columns)
        .select(
            features.alias("features"),
            col("cancelled").cast("double").alias("label"),
            "weight",
        )
    )
    return LogisticRegression(weightCol="weight", regParam=1e-4).fit(examples)


def score(model: LogisticRegressionModel, indicators: DataFrame) -> DataFrame:
    """Add `score`, the probability that the deal will be cancelled."""
    weights = zip(RISK_INDICATORS, model.coefficients.toArray().tolist())
    terms = (when(col(name), weight).otherwise(0.0) for name, weight in weights)
    return indicators.withColumn(
        "score", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    )
