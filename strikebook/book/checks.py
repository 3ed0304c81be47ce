"""Data quality checks for deals: stale denormalized terms, duplicate bookings and missing handover fields."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnotnull,
    struct,
    when,
    xxhash64,
)

from strikebook.functions.dates import seconds_between
from strikebook.functions.numeric import is_finite
from strikebook.operators.joins import lookup_join
from strikebook.sources import handover
from strikebook.sources.schemas import TERMS, TICKET
from strikebook.workspace import materialize


def find_mismatched_terms(deals: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return deals whose denormalized terms differ from the instrument table, with the mismatched column names."""
    listed_terms = instruments.select("instrument_id", *TERMS).withColumnsRenamed(
        {name: f"listed_{name}" for name in TERMS}
    )
    mismatch_exprs = {name: f"{name} IS DISTINCT FROM listed_{name}" for name in TERMS}
    return (
        lookup_join(deals, listed_terms, "instrument_id", bound=listed_terms)
        .filter(" OR ".join(mismatch_exprs.values()))
        .select(
            "deal_id",
            "instrument_id",
            concat_ws(
                ",",
                *(when(F.expr(expr), name) for name, expr in mismatch_exprs.items()),
            ).alias("differing"),
            F.expr(
                " + ".join(f"int({expr})" for expr in mismatch_exprs.values())
            ).alias("difference_count"),
        )
    )


def find_duplicate_deals(deals: DataFrame) -> DataFrame:
    """Return deals that duplicate an earlier booking on parties, volume, instrument, premium and trade time.

    Duplicates are rare, so hashes are counted first and only deals that share a hash are compared on the full key.
    """
    # Inside a struct, null equals null and NaN equals NaN.
    dedup_key = struct(*TICKET, "premium", "traded_at")
    hashed = deals.select(
        dedup_key.alias("looks"),
        xxhash64(dedup_key).alias("hash"),
        "booked_at",
        "deal_id",
    )
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = materialize(lookup_join(hashed, duplicate_hashes, "hash", "left_semi"))
    duplicate_groups = (
        candidates.groupBy("looks")
        .agg(
            F.min(struct("booked_at", "deal_id")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        lookup_join(candidates, duplicate_groups, "looks")
        .filter("deal_id != original.deal_id")
        .select(
            "deal_id",
            col("original.deal_id").alias("original_id"),
            "copies",
            seconds_between("original.booked_at", "booked_at").alias("delay_seconds"),
        )
    )


def has_required_handover_fields() -> Column:
    """Return whether all handover columns are non-null, with non-empty strings and finite doubles. Never null."""
    validators = {"string": lambda name: col(name) != "", "double": is_finite}
    conditions = (
        validators.get(dtype, isnotnull)(name)
        for name, dtype in handover.DEALS_LAYOUT.columns.items()
    )
    return reduce(and_, conditions).eqNullSafe(True)


def control_totals(deals: DataFrame) -> DataFrame:
    """Compute control totals per underlying so that consumers of a deal file can detect data loss or corruption."""
    return deals.groupBy("underlying").agg(
        count("*").alias("deal_count"),
        F.sum("volume").alias("contracts"),
        F.expr("sum(volume * lot_size * strike)").alias("strike_value"),
        F.min("expiry").alias("first_expiry"),
        F.max("expiry").alias("last_expiry"),
    )
