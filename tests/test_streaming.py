"""Check that streaming queries match their reference SQL when input files arrive across multiple runs."""

import re
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from strikebook.settings import Settings
from strikebook.sources.schemas import TABLES
from strikebook.streaming import queries
from tests.comparison import assert_same_rows, run_statement
from tests.frames import (
    TODAY,
    PlanLog,
    make_arrow_table,
    utc_timestamp,
    configured,
    stored,
)

NUM_BATCHES = 3


class IncrementalFeed:
    """A copy of the input tables that delivers `streaming_tables` in `NUM_BATCHES` random batches."""

    def __init__(self, source: str, folder: Path, streaming_tables: list[str]):
        self.folder, self.parts = folder, {}
        for name in TABLES:
            table = pq.read_table(f"{source}/{name}.parquet")
            (folder / f"{name}.parquet").mkdir(parents=True)
            if name in streaming_tables:
                row_indices = Random(name).sample(range(table.num_rows), table.num_rows)
                self.parts[name] = [
                    table.take(row_indices[batch::NUM_BATCHES])
                    for batch in range(NUM_BATCHES)
                ]
            else:
                pq.write_table(table, folder / f"{name}.parquet" / "all.parquet")

    def deliver(self) -> str:
        for name, batches in self.parts.items():
            pq.write_table(
                batches.pop(),
                self.folder / f"{name}.parquet" / f"part-{len(batches)}.parquet",
            )
        return str(self.folder)


@pytest.mark.parametrize(
    "name",
    [
        "stream_premium_bars",
        "stream_limit_breaches",
        "stream_quick_cancels",
        "stream_amended_positions",
    ],
)
def test_small_batch_with_late_deal_reads_only_affected_partitions(
    spark, awkward_dir, tmp_path, output, name
):
    input_dir = IncrementalFeed(awkward_dir, tmp_path / "input", []).deliver()
    query = getattr(queries, name)
    settings = Settings(output=output)
    query(spark, input_dir, settings)

    days = [TODAY, TODAY - timedelta(30)]
    base_deal = {
        "buyer_id": 1,
        "seller_id": 7,
        "volume": 500,
        "instrument_id": 0,
        "premium": 1.0,
    }
    event_kind = "NEW" if name == "stream_amended_positions" else "CANCEL"
    late_rows = [
        dict(
            base_deal,
            deal_id=key,
            traded_at=utc_timestamp(day, 9),
            event_id=key,
            event_kind=event_kind,
            event_at=utc_timestamp(day, 9.1),
        )
        for key, day in enumerate(days, 50_000)
    ]
    for table in ["deal_events"] if event_kind == "NEW" else ["deal_events", "deals"]:
        pq.write_table(
            make_arrow_table(TABLES[table], late_rows),
            f"{input_dir}/{table}.parquet/late.parquet",
        )
    plan_log = PlanLog(spark, tmp_path)
    with configured(
        spark, {PlanLog.LABEL: name, "spark.sql.maxMetadataStringLength": "100000"}
    ):
        result = query(spark, input_dir, settings)
    scanned_partitions = set(
        re.findall(r"/part=([\d-]+)", "".join(plan_log.plans()[name]))
    )
    assert (
        0 < len(scanned_partitions) <= 4
        if event_kind == "NEW"
        else scanned_partitions == set(map(str, days))
    )
    assert_same_rows(result, run_statement(name, input_dir))
