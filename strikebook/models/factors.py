"""Common factors of equity returns, computed as the leading singular vectors of the equities-by-dates matrix.

The matrix is tall and skinny, with one column per date. Its small Gram matrix is summed across partitions,
and only that is collected and decomposed on the driver.
"""

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, arrow_udf, col, size

from strikebook.functions.dates import date_array
from strikebook.functions.vectorized import on_dates, to_lists, to_matrix
from strikebook.market.closes import build_return_histories


def build_centred_vectors(
    returns: DataFrame, dates: Sequence[date], min_returns: int = 60
) -> DataFrame:
    """Build each equity's mean-centred return vector over `dates`, filling missing returns with 0 first.

    Equities with constant returns or fewer than `min_returns` returns on those dates are excluded.
    """

    @arrow_udf("array<double>")
    def centre_returns(histories: pa.Array) -> pa.Array:
        matrix = on_dates(histories, "log_return", dates, missing=0)
        return to_lists(matrix - matrix.mean(axis=1, keepdims=True))

    return (
        build_return_histories(
            returns.filter(array_contains(date_array(dates), col("price_date")))
        )
        .withColumn("return_count", size("history").cast("bigint"))
        .filter(
            f"return_count >= {min_returns} AND array_min(history.log_return) < array_max(history.log_return)"
        )
        .select("equity", "return_count", centre_returns("history").alias("vector"))
    )


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matrices = (to_matrix(batch["vector"]) for batch in batches if batch.num_rows)
    cells = np.ravel(sum((matrix.T @ matrix for matrix in matrices), 0.0))
    yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})


def compute_leading_factors(
    vectors: DataFrame, num_dates: int, num_factors: int = 3
) -> np.ndarray:
    """Return the top `num_factors` factors as unit rows, each signed so its largest-magnitude entry is positive."""
    gram = np.zeros((max(num_dates, num_factors),) * 2)
    partial_grams = vectors.select("vector").mapInArrow(
        _compute_partial_gram, "cell bigint, value double"
    )
    cells = partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram[np.divmod(cells["cell"].to_numpy(), max(num_dates, 1))] = cells[
        "value"
    ].to_numpy()
    factors = np.linalg.eigh(gram).eigenvectors.T[::-1][:num_factors]
    signs = np.sign(factors[np.arange(num_factors), np.abs(factors).argmax(axis=1)])
    return (factors * signs[:, None])[:, :num_dates]


def compute_loadings(vectors: DataFrame, factors: np.ndarray) -> DataFrame:
    """Compute each equity's factor loadings (`loading_1`, `loading_2`, ...) and explained variance ratio."""
    column_names = [
        *(f"loading_{index + 1}" for index in range(len(factors))),
        "explained",
    ]

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        matrix = to_matrix(batch)
        loadings = matrix @ factors.T
        explained_ratio = np.minimum(
            (loadings**2).sum(axis=1) / (matrix**2).sum(axis=1), 1
        )
        return to_lists(np.column_stack([loadings, explained_ratio]))

    return vectors.withColumn("projected", project("vector")).selectExpr(
        "equity",
        "return_count",
        *(f"projected[{index}] AS {name}" for index, name in enumerate(column_names)),
    )
