"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned by id into trees of bounded size, so clusters and duplicates cannot cause task skew.
Each task searches a group of trees for a block of queries, using the best scores so far to prune the next tree. Only
the top k hits per query and tree group are shuffled for the final ranking. Blocks are searched and materialized
sequentially, so shuffle size stays within a small multiple of the forest size regardless of the number of queries.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from strikebook.llm.metric_tree import (
    TreeEntries,
    TopKResults,
    search_best_first,
    bulk_load,
)
from strikebook.operators.projection import with_columns_no_pushdown
from strikebook.operators.ranking import get_top_n_per_group
from strikebook.workspace import spill, task_count

_ENTRY_SCHEMA = "tree int, vec_id bigint, vector array<bigint>, page bigint, parent_distance double, radius double, child bigint"
_HIT_COLUMNS = ("query_id", "vec_id", "score")
# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
_MAX_SQUARED_NORM = 9.2e18
_BYTES_PER_ELEMENT = 8
_QUERIES_PER_BATCH = 2_048


def quantize(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector`, computed by multiplying `embedding` by `scale` and rounding down.

    Rows with a null id, a null vector, or a null or non-finite component are dropped, as are vectors whose norm could
    overflow a score. Duplicate ids are resolved by keeping the lexicographically largest vector. Extra columns are
    ignored.
    """
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    scaled_df = with_columns_no_pushdown(
        embeddings_df.select(col("vec_id").cast("bigint"), "embedding"), scaled=scaled
    )
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.filter(
        col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return spill(
        valid_df.groupBy("vec_id").agg(
            F.max(transform("scaled", lambda x: floor(x))).alias("vector")
        )
    )


def build_forest(
    vectors_df: DataFrame, tree_bytes: int = 2**24, page_size: int = 128
) -> DataFrame:
    """Build M-trees over the output of `quantize` and return their entries as a table that can be saved and reused.

    Each tree holds about `tree_bytes` of vectors, regardless of dimension, in pages of at most `page_size` entries.
    """
    if page_size < 2:
        raise ValueError("a page must hold at least two entries")
    num_trees = max(
        task_count(vectors_df.sparkSession),
        math.ceil(_estimate_matrix_bytes(vectors_df) / tree_bytes),
    )

    def build_tree(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        entries = bulk_load(_to_padded_matrix(rows, _width(rows)), page_size)._asdict()
        entry_rows = rows.take(entries.pop("row"))
        return pa.table(
            {**dict(zip(entry_rows.column_names, entry_rows.columns)), **entries}
        )

    partitioned_df = vectors_df.select(
        _share(num_trees).alias("tree"), "vec_id", "vector"
    ).repartitionById(num_trees, "tree")
    return spill(partitioned_df.groupBy("tree").applyInArrow(build_tree, _ENTRY_SCHEMA))


def search_forest(
    forest_df: DataFrame, queries_df: DataFrame, k: int, block_bytes: int = 2**25
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top `k` matches by inner product of each quantized query.

    A query never matches its own id. Ties go to the smaller id, and all candidates are returned if there are fewer
    than `k`. Shorter vectors are zero-padded. The result is empty if there are no queries or no candidates. Each task
    holds about `block_bytes` of queries and `block_bytes` of trees, or a single tree if that is larger.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_trees = 1 + (forest_df.agg(F.max("tree")).first()[0] or 0)
    num_groups = min(
        num_trees,
        max(
            task_count(forest_df.sparkSession),
            math.ceil(_estimate_matrix_bytes(forest_df) / block_bytes),
        ),
    )
    num_blocks = max(
        1,
        math.ceil(
            _estimate_matrix_bytes(queries_df, extra_columns=2 * k) / block_bytes
        ),
    )

    def partition_and_group(df: DataFrame, group_id: Column) -> GroupedData:
        return (
            df.withColumn("grove", group_id)
            .repartitionById(num_groups, "grove")
            .groupBy("grove")
        )

    def search_group(entries: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_tree_group(entries, queries, k)

    def search_block(block_id: int) -> DataFrame:
        block_df = queries_df.select("vec_id", "vector").filter(
            _share(num_blocks) == block_id
        )
        all_group_ids = explode(sequence(lit(0), lit(num_groups - 1)))
        cogrouped = partition_and_group(forest_df, col("tree") % num_groups).cogroup(
            partition_and_group(block_df, all_group_ids)
        )
        hits_df = cogrouped.applyInArrow(
            search_group, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        )
        return spill(
            get_top_n_per_group(
                hits_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
            )
        )

    return reduce(DataFrame.unionByName, map(search_block, range(num_blocks))).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_tree_group(entries: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(entries) or not len(queries):
        return pa.table(dict.fromkeys(_HIT_COLUMNS, np.zeros(0, np.int64)))
    dim = max(_width(entries), _width(queries))
    query_batches = (
        queries.slice(start, _QUERIES_PER_BATCH)
        for start in range(0, len(queries), _QUERIES_PER_BATCH)
    )
    batch_results = [
        TopKResults(_to_padded_matrix(batch, dim), batch["vec_id"].to_numpy(), k)
        for batch in query_batches
    ]
    for tree_id in pc.unique(entries["tree"]):
        tree_rows = entries.filter(pc.equal(entries["tree"], tree_id)).sort_by("page")
        fields = {
            name: tree_rows[name].to_numpy()
            for name in TreeEntries._fields
            if name != "row"
        }
        tree = TreeEntries(row=np.arange(len(tree_rows)), **fields)
        vectors = _to_padded_matrix(tree_rows, dim)
        ids = tree_rows["vec_id"].to_numpy()
        for top_k in batch_results:
            search_best_first(tree, vectors, ids, top_k)
    return pa.concat_tables(
        pa.table(list(top_k.hits()), _HIT_COLUMNS) for top_k in batch_results
    )


def _share(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _estimate_matrix_bytes(vectors_df: DataFrame, extra_columns: int = 0) -> int:
    """Estimate the in-memory size of the ids and vectors after padding to the largest dimension."""
    num_rows, dim = vectors_df.agg(count("*"), F.max(array_size("vector"))).first()
    return num_rows * (1 + (dim or 0) + extra_columns) * _BYTES_PER_ELEMENT


def _width(rows: pa.Table) -> int:
    return pc.max(pc.list_value_length(rows["vector"])).as_py()


def _to_padded_matrix(rows: pa.Table, dim: int) -> np.ndarray:
    matrix = np.zeros((len(rows), dim), np.int64)
    has_value = (
        np.arange(dim) < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(rows["vector"]).to_numpy()
    return matrix
