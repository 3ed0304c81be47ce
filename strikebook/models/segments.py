"""K-means segmentation of counterparties by trading behaviour."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, lit, stddev_pop, when

from strikebook.book.positions import BUYS, explode_legs
from strikebook.functions.arrays import array_of
from strikebook.functions.numeric import has_multiple_values

FEATURE_EXPRESSIONS = {
    "log_legs": "ln(count(*))",
    "mean_volume": "avg(volume)",
    "buy_share": f"avg(int(side = {BUYS}))",
    "put_share": "avg(int(call_put <=> 'P'))",
}
_PROFILES_PER_TASK = 500_000
_MIN_TASKS = 4
_KMEANS_RESTARTS = 10


def build_trading_profiles(deals: DataFrame) -> DataFrame:
    """Aggregate `FEATURE_EXPRESSIONS` per counterparty over deals with a buyer, a seller and a positive volume."""
    valid_deals = deals.filter(
        "buyer_id IS NOT NULL AND seller_id IS NOT NULL AND volume > 0"
    )
    return (
        explode_legs(valid_deals)
        .groupBy("cpty_id")
        .agg(*(F.expr(expr).alias(name) for name, expr in FEATURE_EXPRESSIONS.items()))
    )


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling parameters and centroids in standardised space, ordered from least to most active."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def standardised(self) -> list[str]:
        scaling = zip(FEATURE_EXPRESSIONS, self.means, self.deviations)
        return [
            f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for name, mean, stddev in scaling
        ]

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest centroid."""
        features = self.standardised()
        distances = (
            " + ".join(f"pow({x} - {c!r}D, 2)" for x, c in zip(features, centre))
            for centre in self.centres
        )
        nearest = F.expr("int(array_position(distances, array_min(distances)) - 1)")
        return (
            profiles.withColumn("distances", array_of(distances))
            .withColumn("segment", nearest)
            .drop("distances")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with its scaling parameters and its coordinate in each centroid."""
        columns = {
            "feature": list(FEATURE_EXPRESSIONS),
            "mean": self.means,
            "deviation": self.deviations,
        }
        return spark.createDataFrame(
            pa.table({**columns, "centres": list(zip(*self.centres))})
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Segmentation":
        rows = sorted(
            table.collect(),
            key=lambda row: list(FEATURE_EXPRESSIONS).index(row.feature),
        )
        centres = [list(centre) for centre in zip(*(row.centres for row in rows))]
        return cls([row.mean for row in rows], [row.deviation for row in rows], centres)


def fit_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 1
) -> Segmentation:
    """Standardise the profiles by mean and population standard deviation, then cluster them with k-means."""
    num_profiles, means, stddevs = profiles.agg(
        count("*"),
        array(*(coalesce(avg(name), lit(0.0)) for name in FEATURE_EXPRESSIONS)),
        array(
            *(
                when(has_multiple_values(name), stddev_pop(name)).otherwise(0.0)
                for name in FEATURE_EXPRESSIONS
            )
        ),
    ).first()
    single_segment = Segmentation(means, stddevs, [[0.0] * len(FEATURE_EXPRESSIONS)])
    if not any(stddevs):
        return single_segment

    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    features = (
        profiles.repartition(
            max(_MIN_TASKS, math.ceil(num_profiles / _PROFILES_PER_TASK)), "cpty_id"
        )
        .sortWithinPartitions("cpty_id")
        .select(
            array_to_vector(array(*map(F.expr, single_segment.standardised()))).alias(
                "features"
            )
        )
    )
    for attempt in range(_KMEANS_RESTARTS):
        model = KMeans(
            k=num_segments,
            seed=seed + attempt,
            initSteps=num_segments,
            maxIter=100,
            tol=1e-3,
        ).fit(features)
        if all(model.summary.clusterSizes):
            break
    return Segmentation(
        means, stddevs, sorted(centre.tolist() for centre in model.clusterCenters())
    )
