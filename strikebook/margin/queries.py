"""Daily margin queries."""

from pyspark.sql import DataFrame, SparkSession

from strikebook.margin import breakdowns, calls, controls, jobs, revisions, transfers
from strikebook.run import QueryContext
from strikebook.settings import Settings, weekdays


def margin_calls(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return one signed margin call per counterparty, rounded to cents."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.write_margin_calls(ctx.book, ctx.output).rows


def margin_calls_corrected(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the true mark-to-market margin calls alongside the standard calls."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.write_corrected_margin_calls(ctx.book, ctx.output).rows


def deal_position_changes(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each deal's daily change in value from the buyer's perspective."""
    book = QueryContext(spark, input_dir, settings).book
    return calls.compute_position_changes(book).select(
        *book.deal_names, "position_change"
    )


def value_deal_file(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each deal file row with its position change or exclusion reason. Table inputs are exported first."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.explain_deal_file(
        ctx.book if settings.from_files else jobs.export_book(ctx.book, ctx.output)
    ).rows


def net_margin(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the unrounded net margin per counterparty ID without writing a report."""
    return calls.net_margin(
        calls.compute_position_changes(QueryContext(spark, input_dir, settings).book)
    )


def margin_by_side(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each counterparty's margin as buyer and as seller."""
    return breakdowns.compute_margin_by_side(
        calls.compute_position_changes(QueryContext(spark, input_dir, settings).book)
    )


def bilateral_margin(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return one net payment per pair of counterparties."""
    return breakdowns.compute_bilateral_payments(
        calls.compute_position_changes(QueryContext(spark, input_dir, settings).book)
    )


def margin_statement(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each counterparty's margin by underlying and expiry, with subtotals."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.write_statements(ctx.book, ctx.output).rows


def top_margin_drivers(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the five instruments that contribute most to each counterparty's call."""
    return breakdowns.find_largest_contributions(
        calls.compute_position_changes(QueryContext(spark, input_dir, settings).book)
    )


def margin_attribution(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Decompose each counterparty's corrected margin into a price effect and time decay."""
    return breakdowns.compute_attribution(QueryContext(spark, input_dir, settings).book)


def greek_attribution(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the part of each counterparty's corrected margin explained by the prior day's delta, gamma and theta."""
    return breakdowns.compute_greek_attribution(
        QueryContext(spark, input_dir, settings).book
    )


def approx_change_quantiles(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the approximate median and tail quantiles of position changes per underlying."""
    return breakdowns.estimate_change_quantiles(
        QueryContext(spark, input_dir, settings).book
    )


def unvalued_deals(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the deals that cannot be valued, with the reason for each."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.quarantine_deals(ctx.book, ctx.output).rows


def margin_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return how many of each counterparty's legs are covered by its margin call."""
    return controls.compute_coverage(QueryContext(spark, input_dir, settings).book)


def unpriced_equities(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the equities missing market data, with counts of the affected instruments and deals."""
    return controls.find_unpriced_equities(
        QueryContext(spark, input_dir, settings).book
    )


def collateral_shortfalls(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return the counterparties whose collateral does not cover their daily loss."""
    counterparties = QueryContext(spark, input_dir, settings)["counterparts"]
    return controls.find_collateral_shortfalls(
        net_margin(spark, input_dir, settings), counterparties
    )


def margin_restatement(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each counterparty's adjustment for deals and prices that arrived after the end-of-day run."""
    return revisions.compute_restatement(QueryContext(spark, input_dir, settings).book)


def margin_after_amendments(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each counterparty's margin before and after applying the change feed."""
    ctx = QueryContext(spark, input_dir, settings)
    return jobs.upsert_amended_margin(ctx.book, ctx["deal_events"], ctx.output).rows


def margin_transfers(
    spark: SparkSession, input_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return daily cash transfers after applying thresholds and minimum transfer amounts to the calls."""
    ctx = QueryContext(spark, input_dir, settings)
    daily_calls = revisions.compute_daily_margin_calls(
        ctx.book, weekdays(settings.range_start, settings.valuation.today)
    )
    return transfers.compute_cash_transfers(daily_calls, ctx["margin_terms"])
