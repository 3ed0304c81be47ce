"""Backfills the margin history, a Parquet table partitioned by valuation date."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from strikebook.functions.arrays import DAYS_PER_BATCH
from strikebook.margin.calls import Book
from strikebook.margin.revisions import compute_daily_margin_calls
from strikebook.plans.progress import read_finished_marker, mark_finished
from strikebook.results import JobResult, finish_job, get_observed_metric
from strikebook.settings import weekday_before, weekdays
from strikebook.sources.filesystem import fingerprint


def _history_folder(output: str) -> str:
    return f"{output}/margin_history.parquet"


def _day_folder(output: str, day: date) -> str:
    return f"{_history_folder(output)}/valuation_date={day}"


def margin_history(spark: SparkSession, output: str) -> DataFrame:
    """Read the margin calls for all backfilled dates under `output`."""
    reader = spark.read.schema(
        "cpty_id bigint, margin_call double, valuation_date date"
    )
    return reader.parquet(_history_folder(output)).select(
        "valuation_date", "cpty_id", "margin_call"
    )


def backfill_margin(
    book: Book,
    output: str,
    first: date,
    last: date,
    resume: bool = True,
    days_per_pass: int = DAYS_PER_BATCH,
) -> JobResult:
    """Compute the margin calls for each weekday from `first` to `last`, and return the full history.

    With `resume`, days already completed from identical input files are skipped; all others are overwritten.
    Partitions outside the range are never modified. Each pass over the deals covers up to `days_per_pass` days.
    """
    spark = book.deals.sparkSession
    requested_days = weekdays(first, last)
    if not requested_days:
        raise ValueError(f"there is no weekday from {first} to {last}")
    book = replace(
        book,
        valuation=replace(book.valuation, today=last, yesterday=weekday_before(last)),
    )
    input_fingerprint = fingerprint(book.deals, book.instruments, book.prices)
    marker = f"observations={book.valuation.observations} rate={book.valuation.rate} input={input_fingerprint}"
    pending_days = [
        day
        for day in requested_days
        if not resume or read_finished_marker(spark, _day_folder(output, day)) != marker
    ]
    for start in range(0, len(pending_days), days_per_pass):
        batch_days = pending_days[start : start + days_per_pass]
        _overwrite_day_partitions(
            compute_daily_margin_calls(book, batch_days), batch_days, output
        )
        for day in batch_days:
            mark_finished(spark, _day_folder(output, day), marker)
    num_skipped = len(requested_days) - len(pending_days)
    return finish_job(
        "backfill margin",
        margin_history(spark, output),
        computed=len(pending_days),
        skipped=num_skipped,
    )


def _overwrite_day_partitions(
    margin_calls: DataFrame, days: Sequence[date], output: str
) -> None:
    observation = Observation()
    rebalanced = margin_calls.hint("rebalance", "valuation_date").observe(
        observation, collect_set("valuation_date").alias("days")
    )
    writer = rebalanced.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("valuation_date").parquet(_history_folder(output))
    # Dynamic overwrite only replaces partitions that receive rows, so clear stale data from the other days.
    for day in set(days) - set(get_observed_metric(observation, "days") or ()):
        margin_calls.drop("valuation_date").limit(0).write.mode("overwrite").parquet(
            _day_folder(output, day)
        )
