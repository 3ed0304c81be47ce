import math
import re
from collections import Counter
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from strikebook.margin import jobs, queries, revisions, transfers
from strikebook.run import QueryContext
from strikebook.settings import Settings, weekday_before, weekdays
from strikebook.sources.schemas import DEAL_EVENTS, MARGIN_TERMS
from strikebook.statements import load_statement
from tests.comparison import assert_same_rows, run_sql, run_statement
from tests.frames import (
    LOW_SKEW_THRESHOLD_CONF,
    TODAY,
    YESTERDAY,
    PlanLog,
    utc_timestamp,
    configured,
    get_final_plan,
    make_df,
    records,
    measure_shuffle_bytes,
    collect_sorted_rows,
    write_tables,
)
from tests.textbook import black_scholes

DAYS = weekdays(Settings().range_start, TODAY)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_book_tables(shares, options):
    """Build the deals, instruments and closing prices for a book with one deal per option."""
    rng = Random(1)
    days = [weekday_before(DAYS[0]), *DAYS]
    terms = {"call_put": "C", "expiry": TODAY.replace(month=12), "lot_size": 100.0}
    instruments = [
        {
            **terms,
            "instrument_id": n,
            "underlying": f"S{n % shares}",
            "strike": 10 + rng.random(),
        }
        for n in range(options)
    ]
    deals = [
        {
            **option,
            "deal_id": n,
            "buyer_id": n % 5,
            "seller_id": 7,
            "volume": 3,
            "traded_at": utc_timestamp(rng.choice(days)),
        }
        for n, option in enumerate(instruments)
    ]
    prices = [
        (f"S{share}", day, 10 + rng.random(), utc_timestamp(day))
        for share in range(shares)
        for day in days
    ]
    return {"deals": deals, "instruments": instruments, "closing_prices": prices}


def daily_calls(spark, input_dir):
    return revisions.compute_daily_margin_calls(
        QueryContext(spark, input_dir).book, DAYS
    )


def test_explain_deal_file_scans_each_input_file_once(
    spark, awkward_dir, tmp_path, output
):
    book = jobs.export_book(QueryContext(spark, awkward_dir).book, output)
    plan_log = PlanLog(spark, tmp_path)
    try:
        jobs.explain_deal_file(book).rows.toArrow()
    finally:
        plan_log.stop()
    assert sum(plan.count("FileScan text") for plan in plan_log.plans()[None]) == 3


def test_margin_calls_match_manual_calculation(spark, tmp_path, output):
    option = {"underlying": "A", "call_put": "C", "strike": 10.0, "lot_size": 100.0}
    deal = {"buyer_id": 12345, "seller_id": 7, "volume": 30, "lot_size": 100.0}
    input_dir = write_tables(
        tmp_path,
        closing_prices=[
            ("A", YESTERDAY, 9.5, utc_timestamp(YESTERDAY)),
            ("A", TODAY, 10.0, utc_timestamp(TODAY)),
        ],
        instruments=[
            {"instrument_id": 1, "expiry": TODAY.replace(month=10), **option},
            {"instrument_id": 2, "expiry": YESTERDAY, **option},
        ],
        deals=[
            {**deal, "instrument_id": 1},
            {**deal, "instrument_id": 2},
            {**deal, "instrument_id": 1, "buyer_id": None},
        ],
    )
    time_decay = black_scholes(10, 10, 0.25, 30 / 365, "C") - black_scholes(
        10, 10, 0.25, 31 / 365, "C"
    )
    expected_margin = round(-30 * 100 * time_decay, 2)

    for _ in range(2):
        assert jobs.write_margin_calls(
            QueryContext(spark, input_dir).book, output
        ).figures == {"deals_left_out": 2}
    (report_path,) = Path(output, "margin_calls.csv").glob("*.csv")
    assert (
        report_path.read_text()
        == f"COUNTERPART;MARGIN CALL\nCPTY 0007;{expected_margin}\nCPTY 12345;{-expected_margin}\n"
    )


def test_corrected_report_is_single_file_sorted_lexicographically(
    spark, awkward_dir, output
):
    result = jobs.write_corrected_margin_calls(
        QueryContext(spark, awkward_dir).book, output
    )
    (report_path,) = Path(output, "margin_calls_corrected.csv").glob("*.csv")
    header, *lines = report_path.read_text().splitlines()
    assert header == "COUNTERPART;MARGIN CALL;ORIGINAL CALL"
    assert [line.split(";")[0] for line in lines] == sorted(
        row["counterpart"] for row in records(result.rows)
    )


def test_excluded_deal_count_matches_quarantined_deals(spark, awkward_dir, output):
    book = QueryContext(spark, awkward_dir).book
    reason_counts = Counter(
        run_statement("unvalued_deals", awkward_dir)["reason"].to_pylist()
    )
    assert len(reason_counts) == 7
    assert jobs.quarantine_deals(book, output).figures == {"left_out": reason_counts}
    assert jobs.write_margin_calls(book, output).figures == {
        "deals_left_out": reason_counts.total()
    }


def test_unrounded_margins_sum_to_zero(spark, tables_dir):
    margins = records(queries.net_margin(spark, tables_dir))
    assert sum(row["net_margin"] for row in margins) == pytest.approx(0, abs=1e-6)


def test_deals_are_scanned_once_and_never_shuffled_or_sent_to_python(spark, sample_dir):
    plan = get_final_plan(queries.net_margin(spark, sample_dir))
    deals_plan = plan.split("BroadcastQueryStage")[0]
    assert plan.count("FileScan parquet [buyer_id") == 1
    assert (
        "struct<buyer_id:bigint,seller_id:bigint,volume:int,instrument_id:bigint,lot_size:double>"
        in deals_plan
    )
    assert deals_plan.count("Exchange") == 1 and deals_plan.index(
        "Exchange"
    ) < deals_plan.index("partial_sum")
    assert "Python" not in plan


def test_upsert_amended_margin_is_idempotent(spark, awkward_dir, output):
    context = QueryContext(spark, awkward_dir)
    first_df, second_df = (
        jobs.upsert_amended_margin(context.book, context["deal_events"], output).rows
        for _ in range(2)
    )
    assert_same_rows(second_df, first_df)


def test_amended_margin_drops_counterpart_when_last_deal_is_cancelled(
    spark, awkward_dir, output
):
    book = QueryContext(spark, awkward_dir).book
    ticket = {
        "deal_id": 777_777,
        "buyer_id": 555,
        "seller_id": 7,
        "volume": 1,
        "instrument_id": -6,
    }
    new_event = {
        **ticket,
        "event_id": 1,
        "event_kind": "NEW",
        "event_at": utc_timestamp(TODAY, 9),
    }
    cancel_event = {
        **ticket,
        "event_id": 2,
        "event_kind": "CANCEL",
        "event_at": utc_timestamp(TODAY, 10),
    }
    batch_dfs = (
        make_df(spark, DEAL_EVENTS, events)
        for events in ([new_event], [new_event, cancel_event])
    )
    margin_dfs = (
        jobs.upsert_amended_margin(book, batch_df, output).rows
        for batch_df in batch_dfs
    )
    assert [margin_df.filter("cpty_id = 555").count() for margin_df in margin_dfs] == [
        1,
        0,
    ]


def test_approx_change_quantiles_are_within_rank_error(spark, tables_dir):
    exact_changes = run_sql(
        f"""SELECT underlying, list(position_change ORDER BY position_change) AS changes
            FROM ({load_statement("deal_position_changes")}) JOIN instruments USING (instrument_id) GROUP BY underlying""",
        tables_dir,
    )
    changes = {row["underlying"]: row["changes"] for row in exact_changes.to_pylist()}
    rows = records(queries.approx_change_quantiles(spark, tables_dir))
    assert {row["underlying"]: row["deal_count"] for row in rows} == {
        underlying: len(v) for underlying, v in changes.items()
    }
    for row in rows:
        values = changes[row["underlying"]]
        n = row["deal_count"]
        for column, q in {"p01": 0.01, "p50": 0.5, "p99": 0.99}.items():
            min_rank = max(1, math.floor((q - 0.002) * n))
            max_rank = min(n, math.ceil((q + 0.002) * n) + 1)
            assert (
                values[min_rank - 1] - 1e-6
                <= row[column]
                <= values[max_rank - 1] + 1e-6
            )


def test_daily_calls_do_not_shuffle_daily_instrument_changes(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "tables", **make_book_tables(shares=100, options=20_000)
    )
    total_change_bytes = 20_000 * len(DAYS) * 8
    with configured(spark, NO_BROADCAST_CONF):
        assert (
            measure_shuffle_bytes(
                spark, tmp_path, lambda: daily_calls(spark, input_dir)
            )
            < total_change_bytes
        )


@pytest.mark.parametrize("conf", [{}, {**LOW_SKEW_THRESHOLD_CONF, **NO_BROADCAST_CONF}])
def test_daily_calls_count_each_deal_once_regardless_of_denormalised_underlying(
    spark, tmp_path, conf
):
    tables = make_book_tables(shares=40, options=400)
    deals = list(tables["deals"])
    instruments = tables["instruments"]
    overrides = [
        {column: None}
        for column in (
            "underlying",
            "deal_id",
            "instrument_id",
            "buyer_id",
            "traded_at",
        )
    ]
    overrides += [
        {"underlying": "S1"},
        {"underlying": ""},
        {"instrument_id": -1},
        {"instrument_id": 3},
        {},
    ]
    tables["deals"] += [
        {**deal, **override} for override in overrides for deal in deals[:100]
    ]
    expected = run_statement(
        "margin_backfill", write_tables(tmp_path / "once", **tables)
    )

    tables["instruments"] = [
        *instruments,
        *instruments[:50],
        {**instruments[0], "instrument_id": None},
    ]
    with configured(spark, conf):
        assert_same_rows(
            daily_calls(spark, write_tables(tmp_path / "repeated", **tables)), expected
        )


def test_margin_transfers_shuffle_closing_prices_once(spark, awkward_dir, tmp_path):
    plan_log = PlanLog(spark, tmp_path)
    try:
        actual = queries.margin_transfers(spark, awkward_dir).toArrow()
    finally:
        plan_log.stop()
    price_shuffle_pattern = re.compile(
        r"Exchange hashpartitioning\(equity#\d+, price_date#"
    )
    assert (
        sum(len(price_shuffle_pattern.findall(plan)) for plan in plan_log.plans()[None])
        == 1
    )
    assert_same_rows(actual, run_statement("margin_transfers", awkward_dir))


def test_cash_transfers_respect_threshold_and_minimum_transfer_amount(spark):
    amounts = [-60.1, -49.9, -0.01, 5.0, 205.02]
    rows = [
        (TODAY + timedelta(day), party, amount)
        for day, amount in enumerate(amounts)
        for party in (1, 2)
    ]
    calls_df = make_df(
        spark, "valuation_date date, cpty_id bigint, margin_call double", rows
    )
    transfers_df = transfers.compute_cash_transfers(
        calls_df, make_df(spark, MARGIN_TERMS, [(1, 100.0, 10.0)])
    )
    with_terms, without_terms = (
        [row[-2:] for row in collect_sorted_rows(transfers_df) if row[1] == party]
        for party in (1, 2)
    )
    assert with_terms == [(0, -60.1), (0, -110), (-10.01, -100), (0, -95), (10.02, 100)]
    assert without_terms == [(amount, 0) for amount in amounts]
