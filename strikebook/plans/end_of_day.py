"""End-of-day pipeline: clean market data, sample deals and compute margin calls, passing data through files."""

import hashlib
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from strikebook.book.jobs import sample_deals
from strikebook.delivery.jobs import clean_market_files
from strikebook.margin.calls import Book
from strikebook.margin.jobs import write_margin_calls
from strikebook.plans.progress import read_finished_marker, mark_finished
from strikebook.results import JobResult, finish_job
from strikebook.settings import Settings
from strikebook.sources import handover
from strikebook.sources.raw import RawInputs


class _Step(NamedTuple):
    name: str
    settings: object
    writes: Sequence[handover.CsvLayout]
    run: Callable[[], JobResult]


def run_end_of_day(
    raw: RawInputs, output: str, settings: Settings = Settings()
) -> JobResult:
    """Run the three jobs in order and return the margin report as read back from its file.

    When resuming, a job is skipped if it already completed with the same settings and the upstream job's
    current output. A raw file counts as changed if its size or modification time differs.
    """
    spark = raw.series_lines.sparkSession
    delivery = settings.delivery
    sampling = settings.sampling
    valuation = settings.valuation

    def run_clean() -> JobResult:
        return clean_market_files(raw, output, delivery)

    def run_sample() -> JobResult:
        return sample_deals(
            handover.INSTRUMENTS_LAYOUT.read(spark, output), output, sampling
        )

    def run_margin() -> JobResult:
        return write_margin_calls(Book.from_files(spark, output, valuation), output)

    steps = [
        _Step(
            "clean",
            (delivery, raw.fingerprint()),
            [handover.INSTRUMENTS_LAYOUT, handover.PRICES_LAYOUT],
            run_clean,
        ),
        _Step("sample", sampling, [handover.DEALS_LAYOUT], run_sample),
        _Step("margin", valuation, [handover.MARGIN_REPORT_LAYOUT], run_margin),
    ]
    metrics = _run_in_order(spark, steps, output, settings.resume)
    return finish_job(
        "end of day", handover.MARGIN_REPORT_LAYOUT.read(spark, output), **metrics
    )


def _run_in_order(
    spark: SparkSession, steps: Sequence[_Step], output: str, resume: bool
) -> dict[str, object]:
    """Run the steps, marking each complete with a digest of its settings and the previous marker, plus a run ID."""
    metrics, marker = {}, ""
    for step in steps:
        output_paths = [layout.path(output) for layout in step.writes]
        digest = hashlib.sha256(f"{marker} {step.settings}".encode()).hexdigest()
        marker, *other_markers = {
            read_finished_marker(spark, path) or "" for path in output_paths
        }
        if resume and marker.startswith(digest) and not other_markers:
            metrics[step.name] = "skipped"
            continue
        metrics[step.name] = step.run().figures
        marker = f"{digest} {uuid.uuid4().hex}"
        for path in output_paths:
            mark_finished(spark, path, marker)
    return metrics
