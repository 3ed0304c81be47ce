"""Build training shards from raw documents: filter by quality, drop near duplicates, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the directory of the corpus tables. All stages except
the last preserve the input schema, including any extra columns, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from strikebook.llm import mixing, queries, sharding
from strikebook.llm.decontamination import drop_contaminated
from strikebook.llm.quality import score_quality, train_quality_model
from strikebook.llm.simhash import drop_near_duplicates
from strikebook.llm.tables import read_corpus_table
from strikebook.session import build_session
from strikebook.workspace import spill


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null texts are scored as empty; without labels, all documents are kept."""
    weights = train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~queries.held_out())
    )
    scored = score_quality(docs.select("text", struct("*").alias("row")), weights)
    return scored.filter(col("score") >= queries.MIN_QUALITY).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Null and blank texts form a single group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, reaches its target share of the word count."""
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, queries.SOURCE_WEIGHTS)
    return mixing.resample_documents(
        docs, mixing.plan_mix(sizes, weights, max_repeats=queries.MAX_REPEATS)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `byte_offset`, `shard` and `slot` in id order. Each copy of a document gets its own slot."""
    return sharding.assign_shards(docs, queries.NUM_SHARDS, sharding.record_size())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on the `--input` directory and write one output directory per shard."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session(), args.input), args.output)


if __name__ == "__main__":
    main()
