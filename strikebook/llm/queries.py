"""Queries that apply each corpus operator to its full table with the production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from strikebook.llm import licenses, mixing, sharding, simhash, vector_search
from strikebook.llm.batches import encode_utf8
from strikebook.llm.decontamination import find_benchmark_items
from strikebook.llm.language import identify_languages, train_language_model
from strikebook.llm.main_text import extract_main_text
from strikebook.llm.quality import score_quality, train_quality_model
from strikebook.llm.repeats import remove_repeats
from strikebook.llm.tables import read_corpus_table

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
NUM_SHARDS = 24
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
MIN_QUALITY = 0.3
MIN_REPEAT_BYTES = 100


def held_out() -> Column:
    """Flag the 20% of document ids that are held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted source mix the size of the corpus."""
    sizes = mixing.compute_document_sizes(read_corpus_table(spark, folder, "documents"))
    plan = mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        max_repeats=MAX_REPEATS,
    )
    return mixing.with_copies(sizes, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every fiftieth embedding, excluding self-matches."""
    vectors = vector_search.quantize(read_corpus_table(spark, folder, "embeddings"))
    query_vectors = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return vector_search.search_forest(
        vector_search.build_forest(vectors), query_vectors, NUM_NEIGHBOURS
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, folder, "documents")
    model = train_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = read_corpus_table(spark, folder, "documents")
    weights = train_quality_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out())
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, weights).select("doc_id", held_out(), "score", predicted)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and the best match."""
    docs = read_corpus_table(spark, folder, "documents")
    best_match = F.max(struct("overlap", "has_answer", "cosine", "item_id")).alias(
        "best"
    )
    matches = find_benchmark_items(docs, read_corpus_table(spark, folder, "benchmark"))
    leaks = matches.groupBy("doc_id").agg(
        count_distinct("item_id").alias("n_items"), best_match
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr("doc_id", "best IS NOT NULL AS contaminated", "n_items", "best.*")
        .fillna({"n_items": 0, "overlap": 0.0, "has_answer": False})
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document, the word positions of the common ones, and the resulting terms."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, folder, "documents"))
    common_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*licenses.COMMON_NAMES)
    )
    return scanned.withColumn("common", common_notices).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(common)) AS n_base",
        "array_min(common.word) AS first_word",
        "array_max(common.word) AS last_word",
        "array_join(array_sort(array_distinct(common.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "confidence AS score",
        "expression",
        "terms",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and keeping identical texts adjacent."""
    digests = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(
        digests, NUM_SHARDS, col("size"), ["text_crc32", "size", "doc_id"]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "byte_offset",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(
        read_corpus_table(spark, folder, "documents"),
        SHINGLE_WORDS,
        MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the deduplicated text."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, MIN_REPEAT_BYTES).select(
        "doc_id",
        length(encode_utf8("text")).cast("bigint").alias("n_bytes"),
        (length(encode_utf8("text")) - length("kept"))
        .cast("bigint")
        .alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
