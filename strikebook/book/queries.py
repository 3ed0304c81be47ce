"""Queries on the deal book."""

from pyspark.sql import DataFrame, SparkSession

from strikebook.book import checks, fifo, flow, jobs, positions, surveillance
from strikebook.run import QueryContext
from strikebook.settings import Settings, weekdays


def sample_deals(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Generate random deals on the stored instruments (default: 1,000,000 deals, 1,000 counterparties)."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.sample_deals(ctx["instruments"], ctx.output, settings.sampling).rows


def deal_file_handover(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Export the deal file and return its control totals per underlying."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.export_deals(ctx["deals"], ctx.output).rows


def deal_terms_mismatch(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find deals whose denormalized terms differ from the instrument table."""
    ctx = QueryContext(spark, input_dir, settings)
    return checks.find_mismatched_terms(ctx["deals"], ctx["instruments"])


def double_booked_deals(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find deals that duplicate an earlier deal under a different id."""
    return checks.find_duplicate_deals(
        QueryContext(spark, input_dir, settings)["deals"]
    )


def round_trip_deals(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find deals that reverse a deal between the same two counterparties within one hour."""
    return surveillance.find_round_trips(
        QueryContext(spark, input_dir, settings)["deals"]
    )


def apply_deal_events(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Apply the change feed and return the updated deal book."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.apply_deal_events(ctx["deals"], ctx["deal_events"], ctx.output).rows


def net_positions(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the net position per counterparty and instrument."""
    return positions.net_positions(QueryContext(spark, input_dir, settings)["deals"])


def open_interest_history(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute daily traded volume and open interest per instrument."""
    return positions.open_interest(QueryContext(spark, input_dir, settings)["deals"])


def position_concentration(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute option writer concentration per underlying."""
    ctx = QueryContext(spark, input_dir, settings)
    return positions.compute_writer_concentration(
        ctx["deals"], ctx["instruments"], settings.valuation
    )


def expiry_settlement(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the cash settlement of positions in expired options."""
    ctx = QueryContext(spark, input_dir, settings)
    return positions.compute_expiry_settlement(
        ctx["deals"], ctx["instruments"], ctx.closes, settings.valuation
    )


def fifo_realised_profit(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute FIFO realised profit per counterparty and instrument."""
    ctx = QueryContext(spark, input_dir, settings)
    return fifo.realised_profit(ctx["deals"], ctx["instruments"])


def profit_ledger(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute premiums, payoffs, open value and profit per counterparty and weekday (default range: six weeks)."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.write_ledger(
        ctx.book, ctx.output, weekdays(settings.range_start, settings.valuation.today)
    ).rows


def compress_deals(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compress the book into fewer deals with the same net positions."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.compress_deals(ctx["deals"], ctx.output).rows


def approx_trading_breadth(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Estimate the number of distinct counterparties trading each underlying, per week and overall."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.summarise_breadth(ctx["deals"], ctx.output).rows


def heavy_traders(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Find the most frequent buyers, sellers and instruments in the deal flow."""
    return flow.find_heavy_hitters(QueryContext(spark, input_dir, settings)["deals"])
