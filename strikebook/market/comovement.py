"""Market betas and pairwise correlations of equity returns."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    desc,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from strikebook.functions.numeric import has_multiple_values
from strikebook.functions.vectorized import in_blocks, on_dates
from strikebook.market.closes import build_return_histories
from strikebook.operators.ranking import get_top_n_per_group
from strikebook.workspace import materialize

# Summation order causes floating-point noise in the mean return, which must not be treated as real variation.
_MEAN_NOISE_TOLERANCE = 1e-14


def _safe_correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate that yields null where `corr` would raise a division-by-zero error."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def compute_market_betas(returns: DataFrame, min_observations: int = 20) -> DataFrame:
    """Compute each equity's beta and correlation against the equal-weighted market return."""
    market_returns = returns.groupBy("price_date").agg(
        avg("log_return").alias("market")
    )
    market_has_variance = F.max("market") - F.min("market") > _MEAN_NOISE_TOLERANCE
    slope = try_divide(covar_pop("log_return", "market"), var_pop("market"))
    return (
        # Market returns are safe to broadcast: one row per date, regardless of the number of equities.
        returns.join(broadcast(market_returns), "price_date")
        .groupBy("equity")
        .agg(
            count("*").alias("return_count"),
            when(
                market_has_variance,
                when(has_multiple_values("log_return"), slope).otherwise(0.0),
            ).alias("beta"),
            when(market_has_variance, _safe_correlation("log_return", "market")).alias(
                "correlation"
            ),
        )
        .filter(col("return_count") >= min_observations)
    )


def _compute_pairwise_correlations(own: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute the correlation and number of common dates between each row of `own` and each row of `others`.

    NaN in the input marks a missing return. The correlation is NaN if either series is constant on the common dates.
    """
    common_mask = ~np.isnan(own)[:, None] & ~np.isnan(others)
    common_days = common_mask.sum(axis=2)
    first_idx = common_mask.argmax(axis=2, keepdims=True)
    # Subtract the first common return so that a constant series becomes exactly zero.
    x, y = (
        np.where(common_mask, series - np.take_along_axis(series, first_idx, 2), 0)
        for series in (own[:, None], others[None])
    )
    sum_x, sum_y = x.sum(axis=2), y.sum(axis=2)
    xy, xx, yy = (
        np.einsum("ijk,ijk->ij", a, b) * common_days
        for a, b in ((x, y), (x, x), (y, y))
    )
    with np.errstate(all="ignore"):
        return np.stack(
            [
                (xy - sum_x * sum_y) / np.sqrt((xx - sum_x**2) * (yy - sum_y**2)),
                common_days,
            ],
            axis=2,
        )


def find_proxy_hedges(
    returns: DataFrame,
    deals: DataFrame,
    max_candidates: int = 50,
    top_n: int = 3,
    min_common_days: int = 30,
) -> DataFrame:
    """Find each equity's `top_n` proxies by return correlation among the most traded underlyings.

    Candidate returns are sent to every task as one matrix with at most `max_candidates` values per date.
    Correlations are then computed within each partition, which avoids producing a row per pair of returns.
    """
    most_traded = (
        deals.filter("underlying IS NOT NULL")
        .groupBy(col("underlying").alias("equity"))
        .count()
        .orderBy(desc("count"), "equity")
        .limit(max_candidates)
    )
    histories = materialize(build_return_histories(returns))
    proxies = histories.join(broadcast(most_traded), "equity", "left_semi").toArrow()
    proxy_names, proxy_histories = (
        proxies[name].combine_chunks() for name in ("equity", "history")
    )
    dates = proxy_histories.flatten().field("price_date").unique().sort().to_pylist()
    correlate = partial(
        _compute_pairwise_correlations,
        others=on_dates(proxy_histories, "log_return", dates),
    )

    def correlate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches if dates else ():
            pair_stats = in_blocks(
                correlate, on_dates(batch["history"], "log_return", dates), rows=4
            )
            correlation = pair_stats[..., 0]
            common_days = pair_stats[..., 1].astype(np.int64)
            equity_idx, proxy_idx = np.nonzero(
                np.isfinite(correlation) & (common_days >= min_common_days)
            )
            columns = [
                batch["equity"].take(equity_idx),
                proxy_names.take(proxy_idx),
                correlation[equity_idx, proxy_idx],
                common_days[equity_idx, proxy_idx],
            ]
            yield pa.record_batch(
                columns, names=["equity", "proxy", "correlation", "common_days"]
            )

    pairs = histories.mapInArrow(
        correlate_batches,
        "equity string, proxy string, correlation double, common_days bigint",
    )
    ranked_pairs = get_top_n_per_group(
        pairs.filter("equity != proxy"),
        ["equity"],
        [F.round("correlation", 9).desc(), "proxy"],
        top_n,
    )
    return ranked_pairs.select("equity", "place", "proxy", "correlation", "common_days")
