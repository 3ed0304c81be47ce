"""Apply NumPy kernels to text columns in cache-sized chunks, without splitting individual texts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHUNK_BYTES = 2**17
# Added to each row's text size to bound the number of rows per chunk, even when texts are empty.
_ROW_OVERHEAD_BYTES = 512
_SUM_BLOCK_SIZE = 2**13


def encode_utf8(col_name: str) -> Column:
    """Encode a text column as UTF-8, mapping null to empty bytes."""
    return coalesce(col(col_name).cast("binary"), lit(b""))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each at most `chunk_bytes` in size, excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
        if end > start
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` that are not in `names`, ignoring case."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_batch_columns(
    df: DataFrame,
    kernel: Callable[..., Iterable[Sequence]],
    schema: str,
    *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` to `df` using an Arrow UDF, replacing existing columns with the same names.

    `kernel` takes one list of values per input column and returns one sequence per output column. The first input
    must be binary. Only `inputs` are serialized to Python, and downstream filters do not re-evaluate the kernel.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_chunk(columns: Sequence[pa.Array], row_slice: slice) -> pa.Array:
        results = kernel(*(column[row_slice].to_pylist() for column in columns))
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(results, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(output_schema)
    def apply_kernel(*columns: pa.Array) -> pa.Array:
        chunks = [
            process_chunk(columns, row_slice)
            for row_slice in iter_chunk_slices(columns[0])
        ]
        return pa.concat_arrays(chunks) if chunks else pa.array([], pa.struct(fields))

    return df.select(
        *columns_except(df, output_schema.names), inline(array(apply_kernel(*inputs)))
    )


def make_rowwise_kernel(
    row_func: Callable[..., tuple],
) -> Callable[..., Iterable[Sequence]]:
    """Build a `with_batch_columns` kernel from a function that maps one row's inputs to its output values."""
    return lambda *columns: zip(*map(row_func, *columns))


def sum_over_batches(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `batch_func` to each record batch of `df` and sum the resulting arrays of the given `shape`.

    Each task computes a partial sum. These are shuffled and merged by block, so the driver collects only one array.
    """
    size = int(np.prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.ravel(sum(map(batch_func, batches), np.zeros(shape)))
        blocks = {
            start: partial_sum[start : start + _SUM_BLOCK_SIZE]
            for start in range(0, size, _SUM_BLOCK_SIZE)
        }
        yield _blocks_to_record_batch(
            {start: block for start, block in blocks.items() if block.any()}
        )

    schema = "start bigint, block binary"
    total = np.zeros(size)
    for start, block in (
        df.mapInArrow(sum_partition, schema)
        .repartition("start")
        .mapInArrow(_add, schema)
        .collect()
    ):
        total[start : start + _SUM_BLOCK_SIZE] = np.frombuffer(block)
    return total.reshape(shape)


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, block in zip(batch["start"].to_pylist(), batch["block"]):
            blocks[start] = blocks.get(start, 0) + np.frombuffer(block.as_py())
    yield _blocks_to_record_batch(blocks)


def _blocks_to_record_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    serialized_blocks = pa.array(
        [block.tobytes() for block in blocks.values()], pa.binary()
    )
    return pa.record_batch(
        {"start": pa.array(list(blocks), pa.int64()), "block": serialized_blocks}
    )
