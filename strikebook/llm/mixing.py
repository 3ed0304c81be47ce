"""Mixes sources to target weights by hash-threshold sampling, using only DataFrame operations.

Each source is repeated in full as many times as fits its target. The remainder is filled with the documents whose
hash is at or below a threshold, which is found from histograms of word counts per hash bucket without sorting the
documents. All budgets use the same hashes, so the mix for a smaller budget is a subset of the mix for a larger one.

A null source is treated as a regular source, and a null text has zero words. Rows with the same `doc_id` are counted
separately but sampled together. Sources with no positive weight or no words are excluded. Empty input produces empty
output.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from strikebook.llm.batches import columns_except
from strikebook.operators.joins import lookup_join
from strikebook.operators.ordering import number_rows
from strikebook.workspace import spill

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 10
_ADDED_COLUMNS = ("source_size", "target", "copies")


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts by code point, with the null source last."""
    return coalesce(concat(lit("+"), "source"), lit("-")).alias("source_key")


def _sampling_hash(seed: Column) -> Column:
    return shiftrightunsigned(
        xxhash64(seed.cast("bigint"), "doc_id"), 64 - _SAMPLING_HASH_BITS
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size` in words, materialised to avoid recounting."""
    word_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    return spill(
        docs.select(
            "doc_id",
            "source",
            coalesce(word_count, lit(0)).cast("bigint").alias("size"),
        )
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources sorted by code point and null last."""
    numbered = number_rows(
        sizes.select("source", _source_key()).distinct(), ["source_key"], "place"
    )
    weights = array(*(lit(float(weight)) for weight in pattern))
    return numbered.select(
        "source", weights[(col("place") % len(pattern)).cast("int")].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the sampling plan for `with_copies`, with one row per source and `budget`.

    `sizes` comes from `compute_document_sizes`, and `weights` has a `weight` per `source`. A budget is a fraction of
    the total word count and is allocated by weight. Each `target` is capped at `max_repeats` times its `source_size`,
    and the excess is redistributed to the other sources. The sampled word count differs from the target by at most
    half of one document.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "a mix needs budgets that aren't negative, and must allow at least one copy"
        )
    totals = sizes.groupBy(_source_key()).agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = spill(
        totals.join(source_weights, "source_key", "left")
        .fillna(0.0, "weight")
        .withColumn("most", (col("source_size") * max_repeats).cast("double"))
    )
    targets = reduce(
        DataFrame.unionByName,
        (_allocate_source_targets(sources, budget) for budget in sorted(set(budgets))),
    )
    targets = targets.withColumn(
        "passes", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    remainders = targets.selectExpr(
        "source_key", "budget", "target - passes * source_size AS wanted"
    ).filter("wanted > 0")
    hashed_docs = sizes.filter("size > 0").select(
        _source_key(), "size", _sampling_hash(lit(seed)).alias("draw")
    )
    plan = targets.join(
        _find_hash_thresholds(hashed_docs, remainders), ["source_key", "budget"], "left"
    )
    return spill(plan.fillna(-1, "threshold").withColumn("seed", lit(seed)))


def _allocate_source_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Allocate `budget` by water-filling: raise the words per unit weight until uncapped sources absorb the remainder."""
    words_per_weight = 0.0
    while True:
        is_capped = col("most") <= col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * budget - F.sum(
            when(is_capped, col("most")).otherwise(0)
        )
        (next_level,) = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_level is None or next_level <= words_per_weight:
            target = least("most", col("weight") * words_per_weight).alias("target")
            return sources.select(
                "source_key", lit(float(budget)).alias("budget"), "source_size", target
            )
        words_per_weight = next_level


def _find_hash_thresholds(hashed_docs: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the hash threshold per source and budget at which the cumulative word count is closest to `wanted`.

    Each pass builds a histogram of word counts over the next bits of the hash, restricted to the bucket where the
    previous pass exhausted the budget. The search stops at a bucket with a single document.
    """
    cumulative_window = Window.partitionBy("source_key", "budget").orderBy("bucket")
    pending = remainders.withColumn("prefix", lit(0).cast("bigint"))
    resolved = []
    for shift in range(_SAMPLING_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        prefixed = hashed_docs.withColumn(
            "prefix", shiftright("draw", shift + _BUCKET_BITS)
        )
        boundaries = spill(
            lookup_join(prefixed, pending, ["source_key", "prefix"], bound=pending)
            .groupBy(
                "source_key",
                "budget",
                "wanted",
                shiftright("draw", shift).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn(
                "wanted",
                col("wanted") - (F.sum("words").over(cumulative_window) - col("words")),
            )
            .filter("wanted > 0 AND wanted <= words")
        )
        threshold = "IF(2 * wanted >= words, low, low - 1) AS threshold"
        resolved.append(
            boundaries.filter("low = high").selectExpr(
                "source_key", "budget", threshold
            )
        )
        pending = boundaries.filter("low < high").selectExpr(
            "source_key", "budget", "wanted", "bucket AS prefix"
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved)


def with_copies(docs: DataFrame, plan: DataFrame, budget: float = 1.0) -> DataFrame:
    """Add each document's `source_size`, its source's `target` and its number of `copies` in the mix.

    `budget` must be one of the budgets in `plan`. Existing columns with those three names are replaced, and all
    others are preserved.
    """
    rows = docs.select(
        struct(*columns_except(docs, _ADDED_COLUMNS)).alias("row"),
        "doc_id",
        _source_key(),
    )
    budget_plan = plan.filter(col("budget") == budget)
    copies = col("passes") + (_sampling_hash(col("seed")) <= col("threshold")).cast(
        "int"
    )
    return lookup_join(
        rows, budget_plan, "source_key", "left", bound=budget_plan
    ).select(
        "row.*",
        "source_size",
        "target",
        coalesce(copies, lit(0)).cast("int").alias("copies"),
    )


def resample_documents(
    docs: DataFrame, plan: DataFrame, budget: float = 1.0
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `plan` specifies."""
    rows = docs.select(struct("*").alias("document"), "doc_id", "source")
    repeats = explode(array_repeat(lit(True), "copies"))
    return (
        with_copies(rows, plan, budget).select("document", repeats).select("document.*")
    )
