from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pytest

from strikebook.margin.calls import format_report
from strikebook.margin.queries import margin_calls
from strikebook.plans import backfill, end_of_day
from strikebook.run import QueryContext
from strikebook.settings import Sampling, Settings, Valuation
from strikebook.statements import load_statement
from tests.comparison import assert_same_rows, run_sql, run_statement
from tests.frames import (
    TODAY,
    YESTERDAY,
    utc_timestamp,
    stored,
    collect_sorted_rows,
    write_tables,
)

SMALL_SETTINGS = Settings(sampling=Sampling(deals=5_000, counterparts=50))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def skipped(result):
    return [step for step, status in result.figures.items() if status == "skipped"]


def test_end_of_day_report_matches_sql_over_output_files(spark, sample_dir, output):
    report = end_of_day.run_end_of_day(QueryContext(spark, sample_dir).raw, output).rows
    reference_sql = f"""
        WITH deals AS (SELECT 0 AS deal_id, * FROM read_csv('{output}/deals.csv/*.csv')),
            instruments AS (SELECT * FROM read_csv('{output}/instruments.csv/*.csv')),
            closing_prices AS (
                SELECT equity, date AS price_date, price, 0 AS loaded_at FROM read_csv('{output}/prices.csv/*/*.csv'))
        SELECT * FROM ({load_statement("margin_calls")})"""
    assert_same_rows(report, run_sql(reference_sql, output))
    assert [name for name, _ in collect_sorted_rows(report)] == [
        f"CPTY {number:04d}" for number in range(1000)
    ]


def test_end_of_day_does_not_resume_when_input_differs(
    spark, awkward_dir, empty_dir, output
):
    assert not end_of_day.run_end_of_day(
        QueryContext(spark, awkward_dir).raw, output, SMALL_SETTINGS
    ).rows.isEmpty()
    second_run = end_of_day.run_end_of_day(
        QueryContext(spark, empty_dir).raw, output, SMALL_SETTINGS
    )
    assert skipped(second_run) == [] and second_run.rows.isEmpty()


def test_backfill_completes_missing_days_after_crash(
    spark, awkward_dir, output, monkeypatch
):
    book = QueryContext(spark, awkward_dir).book
    monday = TODAY - timedelta(4)
    original_mark_finished = backfill.mark_finished

    def crash_before_marking_thursday(session, folder, note):
        if folder.endswith(str(YESTERDAY)):
            raise SimulatedCrash
        original_mark_finished(session, folder, note)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(backfill, "mark_finished", crash_before_marking_thursday)
        backfill.backfill_margin(book, output, monday, TODAY, days_per_pass=2)
    history, metrics = backfill.backfill_margin(book, output, monday, TODAY)
    assert metrics == {"computed": 2, "skipped": 3}
    expected = run_statement("margin_backfill", awkward_dir).filter(
        pc.field("valuation_date") >= monday
    )
    assert_same_rows(history, expected)


def test_backfill_skips_unchanged_input_but_processes_late_arriving_deal(
    spark, awkward_dir, tmp_path, output
):
    tables = {
        name: stored(awkward_dir, name)
        for name in ("deals", "instruments", "closing_prices")
    }
    late_deal = {
        **tables["instruments"][0],
        "buyer_id": 555,
        "seller_id": 7,
        "volume": 9,
        "traded_at": utc_timestamp(YESTERDAY),
    }

    def run_backfill(input_dir):
        return backfill.backfill_margin(
            QueryContext(spark, input_dir).book, output, YESTERDAY, TODAY
        )

    input_dir = write_tables(tmp_path / "tables", **tables)
    assert [run_backfill(input_dir).figures["skipped"] for _ in range(2)] == [0, 2]
    history = run_backfill(
        write_tables(
            tmp_path / "tables", **tables | {"deals": [*tables["deals"], late_deal]}
        )
    ).rows
    assert collect_sorted_rows(
        history.filter("cpty_id = 555").select("valuation_date")
    ) == [(YESTERDAY,), (TODAY,)]


def test_backfill_overwrites_only_rerun_day(spark, awkward_dir, output):
    book = QueryContext(spark, awkward_dir).book
    before = collect_sorted_rows(
        backfill.backfill_margin(book, output, YESTERDAY, TODAY).rows
    )
    empty_book = replace(book, deals=book.deals.filter("volume > 1000"))
    after = collect_sorted_rows(
        backfill.backfill_margin(empty_book, output, TODAY, TODAY, resume=False).rows
    )
    assert after == [row for row in before if row[0] == YESTERDAY] != before


def test_backfill_matches_margin_calls_for_same_day(
    spark, awkward_dir, tmp_path, output
):
    settings = Settings(Valuation(date(2019, 9, 30), TODAY, observations=30, rate=0.03))
    day = settings.valuation.today
    history = backfill.backfill_margin(
        QueryContext(spark, awkward_dir, settings).book, output, day, day
    ).rows
    assert not history.isEmpty()
    assert_same_rows(
        format_report(history, margin_call="margin_call"),
        margin_calls(spark, awkward_dir, settings),
    )
