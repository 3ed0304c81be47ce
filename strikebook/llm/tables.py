"""Schemas and reader for the corpus tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": "bigint", "text": "string", "answer": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
_OPTIONAL_COLUMNS = {"lang", "source", "n_chars", "answer", "url"}


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a table and cast it to its schema, dropping extra columns and filling missing optional ones with null."""
    df = spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")
    df = df.withColumns(dict.fromkeys(_OPTIONAL_COLUMNS - set(df.columns), lit(None)))
    return df.select(
        *(col(column).cast(dtype) for column, dtype in SCHEMAS[table_name].items())
    )
