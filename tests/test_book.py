import math
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from strikebook import workspace
from strikebook.book import compression, flow, jobs, queries, surveillance
from strikebook.book.sampling import generate_random_deals
from strikebook.run import QueryContext
from strikebook.settings import Sampling, Settings
from strikebook.sources import handover
from strikebook.sources.schemas import DEALS, TICKET
from tests import textbook
from tests.comparison import assert_same_rows, run_statement
from tests.frames import (
    LOW_SKEW_THRESHOLD_CONF,
    TODAY,
    YESTERDAY,
    utc_timestamp,
    configured,
    get_final_plan,
    make_df,
    records,
    stored,
    collect_task_metrics,
    collect_sorted_rows,
    write_tables,
)


def test_sampled_deals_are_uniform_and_independent(spark, awkward_dir):
    instruments_df = QueryContext(spark, awkward_dir)["instruments"]
    sampled_df = generate_random_deals(instruments_df)
    deals_pdf = sampled_df.select(
        "deal_no", "buyer_id", "seller_id", "volume", "instrument_id"
    ).toPandas()
    assert (np.sort(deals_pdf.deal_no) == np.arange(1_000_000)).all()
    assert (deals_pdf.buyer_id != deals_pdf.seller_id).all()
    allowed_values = {
        "buyer_id": range(1000),
        "seller_id": range(1000),
        "volume": range(1, 100),
        "instrument_id": [
            row["instrument_id"] for row in stored(awkward_dir, "instruments")
        ],
    }
    for column, values in allowed_values.items():
        counts = deals_pdf[column].value_counts()
        expected = len(deals_pdf) / len(values)
        assert set(counts.index) == set(values)
        assert (counts - expected).abs().max() <= 6 * math.sqrt(expected)
    assert np.abs(deals_pdf.corr().to_numpy() - np.eye(5)).max() < 0.006
    assert_same_rows(
        sampled_df.select(*instruments_df.columns).distinct(), instruments_df
    )


def test_sample_depends_on_seed_but_not_input_partitioning(spark, sample_dir, output):
    instruments_df = QueryContext(spark, sample_dir)["instruments"]
    sampling = Sampling(deals=500, counterparts=2, seed=5)
    other_seed_df = jobs.sample_deals(
        instruments_df, output, Sampling(500, 2, seed=6)
    ).rows
    sampled_df = jobs.sample_deals(instruments_df, output, sampling).rows
    assert collect_sorted_rows(sampled_df) == collect_sorted_rows(
        generate_random_deals(instruments_df.orderBy("strike").repartition(5), sampling)
    )
    assert collect_sorted_rows(sampled_df) != collect_sorted_rows(other_seed_df)
    assert_same_rows(
        handover.DEALS_LAYOUT.read(spark, output), sampled_df.drop("deal_no")
    )
    header = next(Path(output, "deals.csv").glob("part-*")).read_text().splitlines()[0]
    assert header.startswith("BUYER_ID;SELLER_ID;VOLUME;INSTRUMENT_ID;PRODUCT;")


def test_every_deal_is_exported_unchanged_or_rejected(spark, awkward_dir, output):
    deals_df = QueryContext(spark, awkward_dir)["deals"]
    metrics = jobs.export_deals(deals_df, output).figures
    assert (
        metrics["rejected"] > 0
        and metrics["written"] + metrics["rejected"] == deals_df.count()
    )
    accepted_df = deals_df.join(
        spark.read.parquet(f"{output}/rejected_deals.parquet"), "deal_id", "left_anti"
    )
    assert collect_sorted_rows(
        handover.DEALS_LAYOUT.read(spark, output)
    ) == collect_sorted_rows(accepted_df.select(*handover.DEALS_LAYOUT.columns))


def test_apply_deal_events_is_idempotent(spark, awkward_dir, output):
    context = QueryContext(spark, awkward_dir)
    for _ in range(2):
        result = jobs.apply_deal_events(
            context["deals"], context["deal_events"], output
        )
    assert_same_rows(result.rows, run_statement("apply_deal_events", awkward_dir))
    events = stored(awkward_dir, "deal_events")
    invalid_event_ids = {
        event["event_id"]
        for event in events
        if event["event_kind"] not in ("NEW", "AMEND", "CANCEL")
    }
    assert result.figures["rejected_events"] == len(invalid_event_ids)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 2)])
def test_apply_deal_events_is_independent_of_batch_order(
    spark, awkward_dir, output, order
):
    context = QueryContext(spark, awkward_dir)
    for batch in order:
        result = jobs.apply_deal_events(
            context["deals"],
            context["deal_events"].where(f"event_id % 3 = {batch}"),
            output,
        )
    assert_same_rows(result.rows, run_statement("apply_deal_events", awkward_dir))


def test_round_trip_volume_is_capped_at_purchase_volume(spark):
    tickets = [(1, 2, 10), (2, 1, 6), (2, 1, 6), (2, 1, 6)]
    deals = [
        {
            "deal_id": n,
            **dict(zip(TICKET, (buyer, seller, volume, 1))),
            "traded_at": utc_timestamp(TODAY, n / 10),
        }
        for n, (buyer, seller, volume) in enumerate(tickets)
    ]
    round_trips_df = surveillance.find_round_trips(make_df(spark, DEALS, deals))
    assert collect_sorted_rows(
        round_trips_df.select("deal_id", "earlier_id", "contracts")
    ) == [(1, 0, 6), (2, 0, 4)]


def test_profit_ledger_tracks_call_option_from_premium_to_payoff(spark, tmp_path):
    option = {
        "instrument_id": 1,
        "underlying": "A",
        "call_put": "C",
        "strike": 9.0,
        "lot_size": 100.0,
        "expiry": TODAY,
    }
    deal = {
        "instrument_id": 1,
        "buyer_id": 1,
        "seller_id": 2,
        "volume": 2,
        "premium": 1.5,
    }
    closes = {TODAY - timedelta(days_ago): 10.0 for days_ago in (1, 2, 3)} | {
        TODAY: 12.0
    }
    input_dir = write_tables(
        tmp_path,
        instruments=[option],
        closing_prices=[
            ("A", day, price, utc_timestamp(day)) for day, price in closes.items()
        ],
        # The earlier deal is excluded because the underlying had only two closing prices at the time.
        deals=[
            {**deal, "traded_at": utc_timestamp(YESTERDAY)},
            {**deal, "traded_at": utc_timestamp(TODAY - timedelta(2))},
        ],
    )
    settings = Settings(first_day=TODAY - timedelta(60))
    ledger = collect_sorted_rows(
        queries.profit_ledger(spark, input_dir, settings).where("cpty_id = 1")
    )
    position_value = 200 * (10 - 9 * math.exp(-0.01 / 365))
    assert [row[0] for row in ledger] == [YESTERDAY, TODAY]
    assert ledger[0][2:] == pytest.approx(
        (-300, 0, position_value, position_value - 300, position_value - 300)
    )
    assert ledger[1][2:] == pytest.approx((-300, 600, 0, 300, 600 - position_value))


def test_profit_ledger_limits_rows_per_task_for_large_book(
    spark, tmp_path, monkeypatch
):
    num_deals = 12_000
    days = [TODAY - timedelta(days_ago) for days_ago in range(4)]
    option = {
        "call_put": "C",
        "strike": 9.0,
        "lot_size": 100.0,
        "expiry": TODAY + timedelta(30),
    }
    deal = {
        "buyer_id": 1,
        "seller_id": 2,
        "volume": 2,
        "premium": 1.5,
        "traded_at": utc_timestamp(TODAY),
    }
    input_dir = write_tables(
        tmp_path / "tables",
        instruments=[
            {**option, "instrument_id": n, "underlying": f"S{n % 50}"}
            for n in range(num_deals)
        ],
        closing_prices=[
            (f"S{n}", day, 10.0, utc_timestamp(day)) for n in range(50) for day in days
        ],
        deals=[{**deal, "instrument_id": n} for n in range(num_deals)],
    )
    monkeypatch.setattr(workspace, "_MOST_ROWS_PER_TASK", 600, raising=False)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        task_metrics = collect_task_metrics(
            spark, tmp_path, lambda: queries.profit_ledger(spark, input_dir)
        )
    assert max(task["Total Records Read"] for task in task_metrics) <= 2 * num_deals
    assert workspace.task_count(spark, 600_000) == 1000


def test_compression_preserves_positions_with_fewer_deals_than_holders(
    spark, tables_dir
):
    compressed_df = queries.compress_deals(spark, tables_dir)
    deals = records(compressed_df)
    positions = textbook.positions(stored(tables_dir, "deals"))
    assert textbook.positions(deals) == positions
    assert len(
        {(deal["instrument_id"], deal["buyer_id"], deal["seller_id"]) for deal in deals}
    ) == len(deals)
    for deal in deals:
        buyer_position, seller_position = (
            positions[deal["instrument_id"], deal[column]]
            for column in ("buyer_id", "seller_id")
        )
        assert deal["volume"] > 0 and seller_position < 0 < buyer_position
    holder_counts = Counter(instrument for instrument, _ in positions)
    assert all(
        count < holder_counts[key]
        for key, count in Counter(deal["instrument_id"] for deal in deals).items()
    )

    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        assert_same_rows(
            compression.compress(
                QueryContext(spark, tables_dir)["deals"].repartition(7)
            ),
            compressed_df,
        )


def test_realised_profit_is_unchanged_when_skewed_positions_are_split(
    spark, awkward_dir
):
    with configured(spark, LOW_SKEW_THRESHOLD_CONF):
        result_df = queries.fifo_realised_profit(spark, awkward_dir)
        assert "_slice" in get_final_plan(result_df)
        assert_same_rows(result_df, run_statement("fifo_realised_profit", awkward_dir))


def test_invalid_compression_is_not_written(spark, awkward_dir, output, monkeypatch):
    original_compress = compression.compress
    monkeypatch.setattr(
        compression,
        "compress",
        lambda deals_df: original_compress(deals_df).where("buyer_id != 3"),
    )
    with pytest.raises(RuntimeError, match="would change a position"):
        jobs.compress_deals(QueryContext(spark, awkward_dir)["deals"], output)
    assert not Path(output).exists()


def test_approx_trading_breadth_is_close_to_exact_count(spark, tables_dir):
    deal_counts, parties = Counter(), defaultdict(set)
    for deal in stored(tables_dir, "deals"):
        day = deal["traded_at"].date()
        for period in (
            ("all", str(day - timedelta(day.weekday())))
            if deal["underlying"] is not None
            else ()
        ):
            deal_counts[deal["underlying"], period] += 1
            parties[deal["underlying"], period] |= {
                deal["buyer_id"],
                deal["seller_id"],
            } - {None}
    rows = collect_sorted_rows(queries.approx_trading_breadth(spark, tables_dir))
    assert {
        (underlying, period): count for underlying, period, count, _ in rows
    } == deal_counts
    for underlying, period, _, estimate in rows:
        assert estimate == pytest.approx(
            len(parties[underlying, period]), rel=0.05, abs=2
        )


def assert_heavy_hitters(deals_df):
    heavy_hitters = records(flow.find_heavy_hitters(deals_df))
    for role in ("buyer", "seller", "instrument"):
        counts = dict(
            collect_sorted_rows(
                deals_df.dropna(subset=f"{role}_id").groupBy(f"{role}_id").count()
            )
        )
        total = sum(counts.values())
        reported = {
            row["heavy_id"]: row for row in heavy_hitters if row["id_role"] == role
        }
        assert {key for key, count in counts.items() if count >= 0.001 * total} <= set(
            reported
        )
        for key, row in reported.items():
            assert row["role_total"] == total and counts[key] >= 0.0008 * total
            assert abs(row["deal_estimate"] - counts[key]) <= 0.0002 * total


def test_heavy_hitters_in_small_book(spark, awkward_dir):
    assert_heavy_hitters(QueryContext(spark, awkward_dir)["deals"])


def test_heavy_hitters_beyond_sketch_capacity_across_many_partitions(spark):
    assert_heavy_hitters(
        spark.range(0, 300_000, 1, 300).selectExpr(
            "IF(id % 3 = 0, 7, id) AS buyer_id",
            "IF(id < 90000, id % 300, id) AS seller_id",
            "id % 1000 AS instrument_id",
        )
    )
