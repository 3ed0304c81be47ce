import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from strikebook.llm import queries
from strikebook.llm.sharding import assign_shards, record_size, write_shards
from tests.frames import (
    LOW_SKEW_THRESHOLD_CONF,
    configured,
    make_df,
    records,
    stored,
    collect_sorted_rows,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents

SMALL_ARROW_BATCH_CONF = {
    **LOW_SKEW_THRESHOLD_CONF,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def test_shards_match_global_prefix_sum_and_round_trip_through_parquet(spark, output):
    generator = TextGenerator()
    texts = [
        *EDGE_CASE_TEXTS,
        *(generator.prose(generator.random.randint(1, 80)) for _ in range(600)),
        "long " * 20_000,
        "end",
    ]
    sizes = [len((text or "").encode()) + 8 for text in texts]
    expected, rows_per_shard = [], Counter()
    for doc_id, (size, end) in enumerate(zip(sizes, accumulate(sizes))):
        shard = (2 * end - size) * 9 // (2 * sum(sizes))
        expected.append(
            (doc_id, texts[doc_id], size, end - size, shard, rows_per_shard[shard])
        )
        rows_per_shard[shard] += 1

    with configured(spark, SMALL_ARROW_BATCH_CONF):
        sharded = assign_shards(
            documents(spark, texts).repartition(5), 9, record_size()
        )
        assert collect_sorted_rows(sharded) == expected
        write_shards(sharded, output)
    files = sorted(Path(output).glob("shard=*/*.parquet"))
    assert [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ] == texts


def test_duplicate_rows_and_null_ids_get_unique_slots_and_conflicting_columns_are_replaced(
    spark,
):
    rows = [(None, None, -1, "own")] * 4 + [(5, "", -1, "own")] * 56
    docs = make_df(
        spark, "doc_id bigint, text string, SHARD int, part string", rows
    ).repartition(4)
    with configured(spark, SMALL_ARROW_BATCH_CONF):
        sharded = assign_shards(docs, 3, record_size())
    assert collect_sorted_rows(sharded.select("shard", "slot", "part")) == [
        (i // 20, i % 20, "own") for i in range(60)
    ]


def test_handles_empty_input_and_null_sizes(spark):
    assert assign_shards(documents(spark, []), 3, record_size()).isEmpty()
    sharded = assign_shards(documents(spark, "ab"), 3, lit(None))
    assert collect_sorted_rows(sharded.select("doc_id", "size", "shard", "slot")) == [
        (0, 0, 0, 0),
        (1, 0, 0, 1),
    ]


def test_sample_shards_are_balanced(spark, sample_dir):
    rows = records(queries.balanced_shards(spark, sample_dir))
    texts = {
        row["doc_id"]: row["text"].encode() for row in stored(sample_dir, "documents")
    }
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    sizes = [row["size"] for row in rows]
    for shard in range(24):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - sum(sizes) / 24) <= max(
            sizes
        )
