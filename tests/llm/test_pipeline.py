from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from strikebook.llm.tables import SCHEMAS
from strikebook.workspace import spill
from tests.frames import make_arrow_table, make_df, records, collect_sorted_rows
from tests.llm.corpus import TextGenerator


def write_corpus(data_dir, **rows_by_table):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    generator = TextGenerator()
    item = generator.prose(40)
    texts = {doc_id: generator.prose(150) for doc_id in range(90)} | {
        90: None,
        91: "",
        92: generator.prose(40_000),
    }
    # The low-quality texts are deliberately corrupted for this test.
    low_quality = {
        doc_id: " ### ".join(generator.words(80)) for doc_id in range(100, 130)
    }
    duplicates = {200: texts[0], 201: texts[1].upper().lower(), 202: texts[92] + " ka"}
    contaminated = {300: f"{generator.prose(90)} {item} {generator.prose(30)}"}
    all_texts = texts | low_quality | duplicates | contaminated
    labels = [
        (doc_id, int(doc_id not in low_quality)) for doc_id in all_texts if doc_id % 2
    ]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, item, None)])

    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in all_texts.items()
    ]
    conflicting_columns = dict.fromkeys(
        "score row fingerprint component_id terms copies document shard".split(),
        lit("own"),
    )
    docs = input_docs = make_df(
        spark, SCHEMAS["documents"], rows + rows[:1]
    ).withColumns(conflicting_columns)
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spill(stage(spark, docs, data_dir))
        assert docs.columns == input_docs.columns and set(
            collect_sorted_rows(docs)
        ) <= set(collect_sorted_rows(input_docs))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id")))
        )

    assert id_counts_by_stage[0] == Counter([0, *texts, *duplicates, *contaminated])
    assert id_counts_by_stage[1] == Counter({*texts, *contaminated} - {91})
    assert id_counts_by_stage[2] == Counter(set(texts) - {91})
    assert {
        id_counts_by_stage[3][doc_id] for doc_id in range(90) if doc_id % 3 < 2
    } == {3} and set(id_counts_by_stage[3]) < set(id_counts_by_stage[2])
    sharded = records(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    assert Counter(row["doc_id"] for row in sharded) == id_counts_by_stage[3]
    assert len({(row["shard"], row["slot"]) for row in sharded}) == len(sharded)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
