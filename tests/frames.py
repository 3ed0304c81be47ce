"""Test helpers for building small inputs and inspecting results and query plans."""

import json
import re
import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from strikebook.operators.skew import MIN_SKEW_ROWS_SETTING
from strikebook.sources.schemas import TABLES

TODAY = date(2019, 9, 27)
YESTERDAY = date(2019, 9, 26)

# Use enough partitions that hot keys exceed the per-task skew threshold even in a small table.
LOW_SKEW_THRESHOLD_CONF = {
    MIN_SKEW_ROWS_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}
# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort .*\n(.*\n)?.*SinglePartition"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_timestamp(day: date, hours: float = 0) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(
        hours=hours
    )


def make_arrow_table(
    columns: Mapping[str, str] | str, rows: Iterable[tuple | dict]
) -> pa.Table:
    """Build an Arrow table from tuples in column order or from dicts, where missing keys become nulls."""
    if isinstance(columns, str):
        columns = dict(field.split() for field in columns.split(","))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_df(
    spark: SparkSession, columns: Mapping[str, str] | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_tables(folder: Path, **rows: Iterable[tuple | dict]) -> str:
    """Write all input tables to `folder` as Parquet. Tables missing from `rows` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def stored(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = (tuple(row.values()) for row in records(df))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class PlanLog:
    """Captures every executed plan in a Spark event log, including writes, checkpoints and streaming micro-batches."""

    LABEL = "spark.strikebook.testLabel"

    def __init__(self, spark: SparkSession, log_dir: Path):
        jvm = spark._jvm
        self._context = spark.sparkContext._jsc.sc()
        self._folder = log_dir
        conf = self._context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener_args = (
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            self._context.hadoopConfiguration(),
        )
        self._listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "plans", *listener_args
        )
        self._listener.start()
        self._context.listenerBus().addToEventLogQueue(self._listener)

    def stop(self) -> None:
        if self._listener is not None:
            self._context.listenerBus().waitUntilEmpty(120_000)
            self._context.removeSparkListener(self._listener)
            self._listener.stop()
            self._listener = None

    def plans(self) -> dict[str, list[str]]:
        """Stop logging and return each execution's final plan, grouped by the `LABEL` of the session that ran it."""
        self.stop()
        labels = {}
        final_plans = {}
        plans_by_label = defaultdict(list)
        with open(self._folder / "plans", encoding="utf-8") as log_file:
            for event in (
                json.loads(line) for line in log_file if '"sparkPlanInfo"' in line
            ):
                labels.setdefault(
                    event["executionId"],
                    event.get("modifiedConfigs", {}).get(self.LABEL),
                )
                final_plans[event["executionId"]] = _format_plan(event["sparkPlanInfo"])
        for execution_id, plan in final_plans.items():
            plans_by_label[labels[execution_id]].append(plan)
        return dict(plans_by_label)


def _format_plan(node: dict) -> str:
    return "\n".join([node["simpleString"], *map(_format_plan, node["children"])])


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, build_df: Callable[[], DataFrame]
) -> list[dict]:
    """Build and collect a DataFrame, and return per-task metrics from an event log written under `log_dir`."""
    log_dir = Path(tempfile.mkdtemp(dir=log_dir))
    log = PlanLog(spark, log_dir)
    try:
        build_df().toArrow()
    finally:
        log.stop()
    with open(log_dir / "plans", encoding="utf-8") as log_file:
        task_metrics = [
            json.loads(line).get("Task Metrics")
            for line in log_file
            if '"SparkListenerTaskEnd"' in line
        ]
    groups = ("Shuffle Read Metrics", "Shuffle Write Metrics", "Input Metrics")
    return [
        {name: value for group in groups for name, value in task[group].items()}
        for task in task_metrics
        if task
    ]


def measure_shuffle_bytes(
    spark: SparkSession, log_dir: Path, build_df: Callable[[], DataFrame]
) -> int:
    return sum(
        task["Shuffle Bytes Written"]
        for task in collect_task_metrics(spark, log_dir, build_df)
    )


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
