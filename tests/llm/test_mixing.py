import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from strikebook.llm import mixing, queries
from tests.frames import make_df, records, stored, collect_sorted_rows
from tests.llm.corpus import TextGenerator

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def build_mix_plan(docs, weights=(5, 2, 1), **options):
    sizes = mixing.compute_document_sizes(docs)
    return sizes, mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, weights), **options
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # "B" is allocated 38 of the 100 words but is capped at 3. Redistribution raises "a" from 15.4 to 24.25, capped at 18.
    word_counts = {"B": 1, "a": 6, "é": 63, None: 30}
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(count, "w " * count, source) for source, count in word_counts.items()],
    )
    sizes, plan = build_mix_plan(docs)
    targets = dict(
        collect_sorted_rows(mixing.with_copies(sizes, plan).select("source", "target"))
    )
    assert targets == pytest.approx({"B": 3, "a": 18, "é": 79 / 6, None: 79 * 5 / 6})


def test_thresholds_match_hash_order_sampling_and_samples_nest_across_budgets(spark):
    rng = TextGenerator().random
    budgets = (0.2, 0.7, 1.6)
    rows = [
        (doc_id, "w " * rng.randint(0, 30), "hot" if doc_id % 3 else f"s{doc_id % 4}")
        for doc_id in range(9000)
    ]
    sizes, plan = build_mix_plan(
        make_df(spark, DOCS_SCHEMA, rows), budgets=budgets, seed=3
    )
    sizes = sizes.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(3).cast("bigint"), "doc_id"), 4)
    )

    mixes = [
        records(mixing.with_copies(sizes, plan, budget).orderBy("draw"))
        for budget in budgets
    ]
    for mix in mixes:
        cumulative_sizes = Counter()
        for row in (row for row in mix if row["size"]):
            full_epochs, remainder = divmod(row["target"], row["source_size"])
            assert row["copies"] == full_epochs + (
                cumulative_sizes[row["source"]] + row["size"] / 2 <= remainder
            )
            cumulative_sizes[row["source"]] += row["size"]
    assert all(
        small["copies"] <= medium["copies"] <= large["copies"] <= 3
        for small, medium, large in zip(*mixes)
    )


def test_resampling_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, "a b", "x", 7)] * 2 + [
        (2, None, "silent", 8),
        (None, "c\td", "x", 9),
        (4, "e f", "unweighted", 6),
    ]
    docs = make_df(spark, DOCS_SCHEMA + ", copies int", rows).withColumn(
        "row", lit("own")
    )
    weights = make_df(
        spark,
        "source string, weight double",
        [("x", 1.0), ("silent", 1.0), ("unweighted", None)],
    )
    mix = mixing.resample_documents(
        docs,
        mixing.plan_mix(mixing.compute_document_sizes(docs), weights, budgets=[1.5]),
        1.5,
    )
    assert mix.columns == docs.columns
    assert Counter(collect_sorted_rows(mix)) == {
        (*rows[0], "own"): 4,
        (*rows[3], "own"): 2,
    }


def test_empty_input_returns_empty_mix(spark):
    docs = make_df(spark, DOCS_SCHEMA, [])
    assert mixing.resample_documents(docs, build_mix_plan(docs)[1]).isEmpty()


def test_sample_source_sizes_are_within_half_a_document_of_target(spark, sample_dir):
    rows = records(queries.source_mix(spark, sample_dir))
    word_counts = {
        row["doc_id"]: len(re.findall(r"[^ \t-\r]+", row["text"]))
        for row in stored(sample_dir, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
