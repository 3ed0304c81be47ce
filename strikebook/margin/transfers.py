"""Convert daily margin calls into cash transfers under each counterparty's payment terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    posexplode,
    sort_array,
    struct,
    when,
)

from strikebook.functions.formats import round_to_cents_sql
from strikebook.functions.numeric import is_positive

_TERM_COLUMNS = ["threshold", "minimum_transfer"]


def _to_whole_cents_sql(amount_sql: str) -> str:
    """Build SQL converting an amount to whole cents, as a double that adds and compares exactly without overflow."""
    return f"rint({round_to_cents_sql(amount_sql)} * 100)"


def compute_cash_transfers(calls: DataFrame, terms: DataFrame) -> DataFrame:
    """Add `running_call`, `transfer` and the `carried` balance to each (valuation_date, cpty_id, margin_call) row.

    The running call may remain unpaid up to `threshold`. The excess, net of earlier transfers, is transferred once
    it exceeds `minimum_transfer`. Terms that are missing or not a positive amount default to 0.

    Each transfer depends on the previous ones, so each counterparty's days are collected and folded in date order.
    The array size is bounded by the number of dates, regardless of the number of deals.
    """
    term_cols = (
        when(is_positive(name), expr(_to_whole_cents_sql(name))).alias(name)
        for name in _TERM_COLUMNS
    )
    terms_in_cents = terms.select("cpty_id", *term_cols)
    running_window = Window.partitionBy("cpty_id").orderBy("valuation_date")
    target_sql = "sign(day.running) * greatest(abs(day.running) - threshold, 0)"
    paid_sql = "element_at(totals, -1)"
    next_total_sql = f"IF(abs({target_sql} - {paid_sql}) > minimum_transfer, {target_sql}, {paid_sql})"
    return (
        calls.withColumn(
            "running",
            F.sum(expr(_to_whole_cents_sql("margin_call"))).over(running_window),
        )
        .groupBy("cpty_id")
        .agg(
            sort_array(
                collect_list(struct("valuation_date", "margin_call", "running"))
            ).alias("days")
        )
        .join(terms_in_cents, "cpty_id", "left")
        .fillna(0.0, _TERM_COLUMNS)
        .withColumn(
            "paid",
            expr(
                f"aggregate(days, array(0D), (totals, day) -> concat(totals, array({next_total_sql})))"
            ),
        )
        .select("cpty_id", "paid", posexplode("days").alias("before", "day"))
        .selectExpr(
            "day.valuation_date",
            "cpty_id",
            "day.margin_call",
            "day.running / 100 AS running_call",
            "(paid[before + 1] - paid[before]) / 100 AS transfer",
            "(day.running - paid[before + 1]) / 100 AS carried",
        )
    )
