"""Exact substring deduplication of long passages, using a suffix array partitioned by anchor.

Each task splits its texts into pieces (`suffix_pieces`) and shuffles them to their anchor's bucket (`parcels`). Each
bucket builds its partition of the suffix array and scans it for maximal repeats (`suffix_array`). Two measures limit
bucket skew from heavily duplicated passages: identical pieces are deduplicated during the shuffle, and substrings
that are frequent in a sample are avoided as anchors. Neither changes what is removed.

Texts are compared as UTF-8 bytes, null is treated as empty, and matches never cross document boundaries. Rows with the
same `doc_id` are treated as one document, so they must be duplicates. Rows with a null id are excluded from matching.
Empty input produces empty output.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    sequence,
    struct,
    xxhash64,
)

from strikebook.llm.batches import (
    with_batch_columns,
    iter_chunk_slices,
    columns_except,
    make_rowwise_kernel,
    encode_utf8,
)
from strikebook.llm.parcels import (
    PARCEL_SCHEMA,
    Bucket,
    merge_spans,
    pack_parcels,
    train_dictionary,
)
from strikebook.llm.suffix_array import find_maximal_repeats
from strikebook.llm.suffix_pieces import (
    MAX_WINDOW_BYTES,
    PieceSplitter,
    Pieces,
    choose_anchor_length,
)
from strikebook.operators.joins import lookup_join
from strikebook.session import temporary_defaults
from strikebook.workspace import spill, task_count

# With this many windows sampled per full bucket, an anchor that would fill a quarter of one appears about 16 times.
_SAMPLED_WINDOWS = 25
_MIN_COMMON_HASH_FREQUENCY = 8
_MAX_COMMON_HASHES = 2**20
_SAMPLE_BYTES = 2**10
_DICTIONARY_SAMPLES = 2_000
# Keep batches small: each is held in both the JVM and the Python worker, along with the pieces split from it.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_Batches = Iterator[pa.RecordBatch]


def remove_repeats(
    docs: DataFrame, min_length: int = 100, bucket_bytes: int = 2**22
) -> DataFrame:
    """Add `removed`, the merged and sorted spans from `find_repeated_spans`, and `kept`, the remaining bytes.

    A span may end inside a multi-byte character, so `kept` is binary. Existing columns with those two names are
    replaced, and all others are preserved.
    """
    spans = find_repeated_spans(docs, min_length, bucket_bytes)
    with temporary_defaults(docs.sparkSession, _SMALL_BATCH_CONF):
        spans_by_doc = spill(
            spans.groupBy("doc_id").agg(
                flatten(collect_list(array("start", "end"))).alias("spans")
            )
        )
    rows = docs.select(
        "doc_id", struct(*columns_except(docs, ("removed", "kept"))).alias("row")
    )
    schema = "removed array<struct<start: bigint, end: bigint>>, kept binary"
    joined = lookup_join(rows, spans_by_doc, "doc_id", "left")
    deduplicated = with_batch_columns(
        joined,
        make_rowwise_kernel(_remove_spans),
        schema,
        encode_utf8("row.text"),
        coalesce("spans", array()),
    )
    return deduplicated.select("row.*", "removed", "kept")


def find_repeated_spans(
    docs: DataFrame, min_length: int = 100, bucket_bytes: int = 2**22
) -> DataFrame:
    """Return the (doc_id, start, end) spans of substrings of at least `min_length` bytes that also occur earlier.

    An earlier occurrence is in a document with a smaller id, or starts at a lower offset in the same document. The
    spans cover every occurrence of each maximal repeat except the first, and may overlap. Each bucket receives the
    pieces from about `bucket_bytes` of text.
    """

    def find_later_occurrences(bucket: Bucket, parcels: _Batches) -> _Batches:
        yield from map(_spans_to_record_batch, bucket.receive(parcels))
        spans = [np.zeros((0, 3), np.int64)]
        for repeats in find_maximal_repeats(bucket.pieces, min_length):
            earliest = np.minimum.reduceat(
                repeats.pieces, np.cumsum(repeats.counts) - repeats.counts
            )
            is_later = repeats.pieces != np.repeat(earliest, repeats.counts)
            locations = bucket.pieces.places[repeats.pieces[is_later]]
            lengths = np.repeat(repeats.lengths, repeats.counts)
            starts = locations["start"] + repeats.offsets[is_later]
            spans.append(
                merge_spans(locations["doc_id"], starts, starts + lengths[is_later])
            )
        yield _spans_to_record_batch(merge_spans(*np.concatenate(spans).T))

    partitioning = _SuffixPartitioning(docs, min_length, bucket_bytes)
    return partitioning.scan(
        find_later_occurrences, "doc_id bigint, start bigint, end bigint"
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = 100, bucket_bytes: int = 2**22
) -> DataFrame:
    """Return a (repeat_id, length, doc_id, start) row per occurrence of each maximal repeat of at least `min_length`.

    Each bucket finds the repeats that are maximal within its pieces. Repeats that are contiguous in all their
    occurrences are then merged, so a duplicated passage of any length is a single repeat. It is split only where
    additional documents share part of it. `repeat_id` identifies the first occurrence as `doc_id:start:length`.
    """

    def find_repeat_members(bucket: Bucket, parcels: _Batches) -> _Batches:
        for _ in bucket.receive(parcels):
            continue
        contents = bucket.pieces.contents.to_pylist()
        for lengths, counts, piece_indices, offsets in find_maximal_repeats(
            bucket.pieces, min_length
        ):
            members = set(
                zip(
                    np.repeat(lengths, counts).tolist(),
                    (contents[i] for i in piece_indices),
                    offsets.tolist(),
                )
            )
            rows = (
                (
                    _compute_digest(piece[offset : offset + length]),
                    length,
                    _compute_digest(piece),
                    offset,
                )
                for length, piece, offset in members
            )
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["repeat_id", "length", "piece", "offset"]
            )

    def locate_pieces(batches: _Batches) -> _Batches:
        for (locations, contents), _ in _split_batches(splitter, batches):
            digests = list(map(_compute_digest, contents.to_pylist()))
            yield pa.record_batch(
                {
                    "piece": digests,
                    "doc_id": locations["doc_id"],
                    "start": locations["start"],
                }
            )

    partitioning = _SuffixPartitioning(docs, min_length, bucket_bytes)
    splitter = partitioning.cutter
    groups = partitioning.scan(
        find_repeat_members,
        "repeat_id string, length bigint, piece string, offset bigint",
    )
    piece_locations = partitioning.texts.mapInArrow(
        locate_pieces, "piece string, doc_id bigint, start int"
    )
    occurrences = lookup_join(piece_locations, groups, "piece").selectExpr(
        "repeat_id", "length", "doc_id", "start + offset AS start"
    )
    return _merge_overlapping_repeats(spill(occurrences.distinct()))


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge repeats whose first occurrences overlap and whose other occurrences have the same relative offsets."""
    first_occurrences = occurrences.groupBy("repeat_id").agg(
        F.min(struct("doc_id", "start")).alias("first")
    )
    patterns = (
        lookup_join(occurrences, first_occurrences, "repeat_id")
        .groupBy(
            "repeat_id",
            "length",
            col("first.doc_id").alias("home"),
            col("first.start").alias("begin"),
        )
        .agg(
            bit_xor(xxhash64("doc_id", col("start") - col("first.start"))).alias(
                "pattern"
            )
        )
        .withColumn("end", col("begin") + col("length"))
    )
    pattern_window = Window.partitionBy("home", "pattern").orderBy("begin")
    overlaps_previous = col("begin") <= F.max("end").over(
        pattern_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_repeats = (
        patterns.withColumn("opens", ~overlaps_previous.eqNullSafe(True))
        .withColumn("chain", count_if("opens").over(pattern_window))
        .groupBy("home", "pattern", "chain")
        .agg(
            F.min(struct("begin", "repeat_id")).alias("head"),
            (F.max("end") - F.min("begin")).alias("length"),
        )
        .select(
            "head.repeat_id",
            "length",
            concat_ws(":", "home", "head.begin", "length").alias("name"),
        )
    )
    merged_occurrences = lookup_join(
        occurrences.drop("length"), merged_repeats, "repeat_id"
    )
    return merged_occurrences.select(
        col("name").alias("repeat_id"), "length", "doc_id", "start"
    )


class _SuffixPartitioning:
    """Partitions the suffixes of a corpus into buckets by anchor."""

    def __init__(self, docs: DataFrame, window: int, bucket_bytes: int) -> None:
        if not 1 <= window <= MAX_WINDOW_BYTES:
            raise ValueError(
                f"the shortest repeat must be from 1 to {MAX_WINDOW_BYTES} bytes"
            )
        texts = docs.select(
            col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
        )
        self.texts = texts.filter(
            col("doc_id").isNotNull() & (F.length("text") >= window)
        )
        total_bytes = self.texts.agg(F.sum(F.length("text"))).first()[0] or 1
        self._tasks = task_count(docs.sparkSession)
        self._buckets = self._tasks * math.ceil(
            total_bytes / bucket_bytes / self._tasks
        )
        sample = _sample_segments(
            self.texts,
            _SAMPLED_WINDOWS * window / bucket_bytes,
            overlap=choose_anchor_length(window) - 1,
        )
        self.cutter = PieceSplitter(
            window, _find_common_hashes(sample, PieceSplitter(window))
        )
        self._dictionary = train_dictionary(
            sample.limit(_DICTIONARY_SAMPLES).toArrow()["text"].to_pylist()
        )

    def scan(
        self, kernel: Callable[[Bucket, _Batches], _Batches], schema: str
    ) -> DataFrame:
        """Apply `kernel` to each bucket, streaming the bucket's parcels to it in batches."""
        splitter = self.cutter
        num_buckets = self._buckets
        dictionary = self._dictionary

        def pack_partition(batches: _Batches) -> _Batches:
            return pack_parcels(
                _split_batches(splitter, batches), num_buckets, dictionary
            )

        def process_bucket(parcels: _Batches) -> _Batches:
            return kernel(Bucket(dictionary), parcels)

        # Sort for determinism, so a retried task deduplicates the same pieces as the original attempt.
        packed = self.texts.sortWithinPartitions("doc_id").mapInArrow(
            pack_partition, PARCEL_SCHEMA
        )
        return (
            packed.repartitionById(self._tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )


def _sample_segments(texts: DataFrame, fraction: float, overlap: int) -> DataFrame:
    """Sample a `fraction` of all text segments by hashing their document id and start offset."""
    starts = sequence(lit(1), F.length("text"), lit(_SAMPLE_BYTES))
    sampled_starts = F.filter(
        starts, lambda start: xxhash64("doc_id", start) / 2.0**64 + 0.5 < fraction
    )
    exploded = texts.select("text", explode(sampled_starts).alias("start"))
    return spill(
        exploded.selectExpr(
            f"substring(text, start, {_SAMPLE_BYTES + overlap}) AS text"
        )
    )


def _find_common_hashes(sample: DataFrame, splitter: PieceSplitter) -> np.ndarray:
    """Return the hashes of substrings that occur in many segments of `sample`."""

    def hash_segments(batches: _Batches) -> _Batches:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"]):
                segments = (
                    np.frombuffer(text, np.uint8)
                    for text in batch["text"][rows].to_pylist()
                )
                hashes = np.concatenate(
                    [
                        np.unique(splitter.substring_hashes(segment))
                        for segment in segments
                    ]
                )
                yield pa.record_batch({"hash": hashes.view(np.int64)})

    counts = (
        sample.mapInArrow(hash_segments, "hash bigint")
        .groupBy("hash")
        .count()
        .filter(col("count") >= _MIN_COMMON_HASH_FREQUENCY)
    )
    return (
        counts.orderBy(desc("count"), "hash")
        .limit(_MAX_COMMON_HASHES)
        .toArrow()["hash"]
        .to_numpy()
    )


def _split_batches(
    splitter: PieceSplitter, batches: _Batches
) -> Iterator[tuple[Pieces, np.ndarray]]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"]):
            yield from splitter.cut(
                batch["doc_id"][rows].to_numpy(), batch["text"][rows].to_pylist()
            )


def _compute_digest(content: bytes) -> str:
    return xxhash.xxh3_128_hexdigest(content)


def _spans_to_record_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(spans.T), ["doc_id", "start", "end"])


def _remove_spans(
    text: bytes, bounds: Sequence[int]
) -> tuple[list[tuple[int, int]], bytes]:
    if not bounds:
        return [], text
    starts, ends = np.array(bounds).reshape(-1, 2).T
    removed = [
        (start, end)
        for _, start, end in merge_spans(np.zeros_like(starts), starts, ends).tolist()
    ]
    gaps = pairwise([(0, 0), *removed, (len(text), 0)])
    return removed, b"".join(
        text[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
    )
