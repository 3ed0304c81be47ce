"""Job results: output rows and operational metrics."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

logger = logging.getLogger("strikebook")


class JobResult(NamedTuple):
    """A job's output and metrics. `rows` can be read repeatedly without rerunning the job."""

    rows: DataFrame
    figures: dict[str, object]


def finish_job(job_name: str, rows: DataFrame, **metrics: object) -> JobResult:
    """Log job completion with its metrics and return the result."""
    logger.info(
        "%s finished%s",
        job_name,
        "".join(f", {name}={value}" for name, value in metrics.items()),
    )
    return JobResult(rows, metrics)


def count_by_label(df: DataFrame, label_column: str) -> dict[str, int]:
    """Count rows per value of a low-cardinality label column."""
    return dict(sorted(df.groupBy(label_column).count().collect()))


def get_observed_metric(observation: Observation, name: str) -> object:
    """Return a metric observed during an action, or None if Spark optimized the plan to an empty relation."""
    return observation.get[name] if observation._jo.getRow().length() else None
