"""Intermediate results that outlive an executor, kept in the folder named by `spark.checkpoint.dir`."""

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from strikebook.session import temporary_defaults

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are never read again once a result is written, so Spark can delete them.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MAX_REPLICAS_PER_CORE = 3
_MOST_ROWS_PER_TASK = 500_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="strikebook-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/strikebook/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, truncating its lineage. Use for results that are read more than once."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame) -> DataFrame:
    """Materialize `df` by writing it to Parquet and reading it back.

    A checkpoint from `materialize` inherits the upstream plan's size estimate, whereas Parquet reports its actual
    size and supports column pruning. This matters for iterative joins, where size estimates multiply.
    """
    path = new_scratch_path(df.sparkSession, "spill")
    with temporary_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(spark: SparkSession, rows: int = 0) -> int:
    """Return the task count for work that is expensive relative to its input size. Pass `rows` to cap rows per task."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        spark.sparkContext.defaultParallelism,
        int(shuffle_partitions or 1),
        math.ceil(rows / _MOST_ROWS_PER_TASK),
    )


def get_replica_count(spark: SparkSession) -> int:
    """Return the task count for work that replicates much of the data to every task."""
    return min(
        task_count(spark),
        _MAX_REPLICAS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def repartition_fixed(df: DataFrame, key: str, rows: int = 0) -> DataFrame:
    """Repartition by `key` with an explicit partition count so that AQE, which only considers size, won't coalesce it."""
    return df.repartition(task_count(df.sparkSession, rows), key)
