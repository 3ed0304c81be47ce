"""Serializes text pieces into compressed payloads (parcels) for the shuffle to their anchor buckets.

Only the two earliest occurrences of a piece are kept, which is enough for the suffix array to detect the repeat.
Later duplicates are shuffled as spans without their text. Pieces are deduplicated both before and after the shuffle,
so a bucket's memory usage doesn't grow with the number of duplicates.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from strikebook.llm.hashing import top_bits
from strikebook.llm.suffix_pieces import LOCATION_DTYPE, Pieces

PARCEL_SCHEMA = "bucket int, pieces binary, copies binary"

_GATHERED_BYTES = 2**24
_COUNT_BYTES = 4
_DICTIONARY_BYTES = 2**16


def train_dictionary(samples: list[bytes]) -> bytes:
    """Train a Zstandard dictionary so even single-piece parcels compress. Return empty bytes if samples are too few."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def pack_parcels(
    chunks: Iterable[tuple[Pieces, np.ndarray]],
    num_buckets: int,
    dictionary: bytes = b"",
) -> Iterator[pa.RecordBatch]:
    """Buffer (pieces, anchor hashes) chunks, flushing one row per bucket when the buffer fills or the input ends."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    )
    buffer, bucket_ids, buffered_bytes = [], [], 0
    for pieces, anchor_hashes in chunks:
        buffer.append(pieces)
        bucket_ids.append(top_bits(anchor_hashes, 48) % num_buckets)
        buffered_bytes += pieces.nbytes
        if buffered_bytes > _GATHERED_BYTES:
            yield _serialize_pieces(
                _concat_pieces(buffer), np.concatenate(bucket_ids), compressor
            )
            buffer, bucket_ids, buffered_bytes = [], [], 0
    if buffer:
        yield _serialize_pieces(
            _concat_pieces(buffer), np.concatenate(bucket_ids), compressor
        )


class Bucket:
    """Accumulates the parcels of one bucket into `pieces`, sorted in corpus order."""

    def __init__(self, dictionary: bytes = b"") -> None:
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        self.pieces = Pieces(
            np.zeros(0, LOCATION_DTYPE), pa.array([], pa.large_binary())
        )

    def receive(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Deserialize all parcels into `pieces`, yielding the spans of the dropped duplicates."""
        buffer, buffered_bytes = [], 0
        for batch in batches:
            yield from (
                np.frombuffer(spans.as_py(), np.int64).reshape(-1, 3)
                for spans in batch["copies"].drop_null()
            )
            for parcel in batch["pieces"]:
                buffer.append(self._decompressor.decompress(parcel.as_py()))
                buffered_bytes += len(buffer[-1])
                if buffered_bytes > max(_GATHERED_BYTES, self.pieces.nbytes):
                    yield self._add(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield self._add(buffer)

    def _add(self, parcels: Sequence[bytes]) -> np.ndarray:
        pieces = _concat_pieces([self.pieces, _deserialize_pieces(parcels)])
        keep_indices, duplicate_spans = _deduplicate_pieces(pieces)
        self.pieces = pieces.take(keep_indices)
        return duplicate_spans


def merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document into sorted (doc_id, start, end) rows."""
    if not len(doc_ids):
        return np.zeros((0, 3), np.int64)
    doc_offsets = np.unique(doc_ids, return_inverse=True)[1] << 32
    order = np.argsort(doc_offsets + starts)
    doc_offsets = doc_offsets[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(doc_offsets + ends[order])
    is_new_span = np.concatenate([[True], (doc_offsets + starts)[1:] > max_ends[:-1]])
    return np.column_stack(
        [
            doc_ids[order][is_new_span],
            starts[is_new_span],
            (max_ends - doc_offsets)[np.roll(is_new_span, -1)],
        ]
    )


def _concat_pieces(parts: Sequence[Pieces]) -> Pieces:
    locations, contents = zip(*parts)
    return Pieces(np.concatenate(locations), pa.concat_arrays(contents))


def _deduplicate_pieces(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each piece's two earliest distinct locations, in corpus order, and the spans of the rest."""
    order = np.lexsort((pieces.places["start"], pieces.places["doc_id"]))
    locations = pieces.places[["doc_id", "start"]][order]
    order = order[np.concatenate([[True], locations[1:] != locations[:-1]])]
    content_ids = pieces.contents.dictionary_encode().indices.to_numpy()[order]
    content_order = np.argsort(content_ids, kind="stable")
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[content_order[2:]] = (
        content_ids[content_order[2:]] == content_ids[content_order[:-2]]
    )
    duplicates = pieces.places[order[is_duplicate]]
    return order[~is_duplicate], merge_spans(
        duplicates["doc_id"],
        duplicates["start"],
        duplicates["start"] + duplicates["length"],
    )


def _serialize_pieces(
    pieces: Pieces, bucket_ids: np.ndarray, compressor: zstandard.ZstdCompressor
) -> pa.RecordBatch:
    """Serialize one parcel per bucket: piece count, locations, then contents. One row also holds the duplicate spans."""
    keep_indices, duplicate_spans = _deduplicate_pieces(pieces)
    keep_indices = keep_indices[np.argsort(bucket_ids[keep_indices], kind="stable")]
    pieces = pieces.take(keep_indices)
    buckets, bucket_starts = np.unique(bucket_ids[keep_indices], return_index=True)
    data = pieces.data
    offsets = _compute_offsets(pieces.places)
    parcels = []
    for start, end in pairwise([*bucket_starts.tolist(), len(keep_indices)]):
        count = (end - start).to_bytes(_COUNT_BYTES, "big")
        content = data[offsets[start] : offsets[end]]
        parcels.append(
            compressor.compress(b"".join([count, pieces.places[start:end], content]))
        )
    span_payloads = [None] * len(parcels)
    span_payloads[int(pieces.places["doc_id"][0]) % len(parcels)] = (
        duplicate_spans.tobytes()
    )
    return pa.record_batch(
        {"bucket": buckets.astype(np.int32), "pieces": parcels, "copies": span_payloads}
    )


def _deserialize_pieces(parcels: Sequence[bytes]) -> Pieces:
    locations = [
        np.frombuffer(
            parcel,
            LOCATION_DTYPE,
            int.from_bytes(parcel[:_COUNT_BYTES], "big"),
            _COUNT_BYTES,
        )
        for parcel in parcels
    ]
    data = b"".join(
        memoryview(parcel)[_COUNT_BYTES + parcel_locations.nbytes :]
        for parcel, parcel_locations in zip(parcels, locations)
    )
    locations = np.frombuffer(b"".join(locations), LOCATION_DTYPE)
    buffers = [None, pa.py_buffer(_compute_offsets(locations)), pa.py_buffer(data)]
    return Pieces(
        locations, pa.Array.from_buffers(pa.large_binary(), len(locations), buffers)
    )


def _compute_offsets(locations: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(locations["length"], dtype=np.int64)])
