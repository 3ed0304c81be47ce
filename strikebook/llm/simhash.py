"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering (Qin and Xiao, 2018).

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting segment
from which every chain of l consecutive segments differs in at most l * d / m bits. Chains whose threshold rounds down
to 0 form the bucket key, longer chains prune candidate pairs within a bucket, and only the remaining pairs get a full
Hamming distance check.

Identical fingerprints are deduplicated first. Members of an oversized bucket share its key, so their remaining bits
form a smaller ring that is used to split the bucket further. No match is lost, and bucket sizes stay bounded.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from strikebook.llm.batches import with_batch_columns, encode_utf8
from strikebook.operators.graphs import contract_to_stars, find_min_reachable_nodes
from strikebook.operators.joins import lookup_join
from strikebook.operators.ranking import get_top_n_per_group
from strikebook.workspace import spill, repartition_fixed, task_count

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_MEMBERS_PER_GROUP = 50_000


def with_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace the `fingerprint` column with the 64-bit SimHash of `text`, as a signed bigint.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes. Text shorter than `shingle_words` forms a single shingle; null or blank text hashes to 0.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, _FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(batch)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
        )

    return with_batch_columns(
        docs_df,
        lambda texts: [list(map(compute_simhash, texts))],
        "fingerprint bigint",
        encode_utf8("text"),
    )


def near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` per row; see `with_fingerprints` and `cluster_fingerprints`."""
    fingerprints_df = spill(
        with_fingerprints(docs_df.select("doc_id", "text"), shingle_words).drop("text")
    )
    return cluster_fingerprints(fingerprints_df, max_distance)


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate cluster, unchanged.

    Rows sharing an id count as one document, and only one of them is kept. Rows with a null id are dropped. Texts are
    joined only against dropped or duplicated ids, which avoids shuffling them as long as those ids can be broadcast.
    """
    grouped = (
        near_duplicates(docs_df, shingle_words, max_distance)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    flags_df = grouped.agg(
        expr("bool_or(doc_id = component_id) AS stays"),
        expr("count(*) > 1 AS is_repeated"),
    )
    affected_df = spill(flags_df.filter("is_repeated OR NOT stays"))
    rows_df = docs_df.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row")
    )
    deduped_df = lookup_join(
        rows_df, affected_df.select("doc_id"), "doc_id", "left_anti", bound=affected_df
    )
    if not (duplicate_ids_df := affected_df.filter("stays").select("doc_id")).isEmpty():
        duplicates_df = lookup_join(
            rows_df, duplicate_ids_df, "doc_id", "left_semi", bound=duplicate_ids_df
        )
        deduped_df = deduped_df.unionByName(
            get_top_n_per_group(
                duplicates_df, ["doc_id"], [xxhash64("row.text")], 1
            ).drop("place")
        )
    return deduped_df.select("row.*")


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 2, max_bucket_size: int = 512
) -> DataFrame:
    """Label each (doc_id, fingerprint) row with `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Buckets with more than
    `max_bucket_size` distinct fingerprints are split, which does not affect the result. Duplicate rows are preserved.
    A fingerprint that occurs only with null ids has no edges and gets a null label. Empty input gives empty output.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 2:
        raise ValueError(
            f"the distance must be from 0 to {_FINGERPRINT_BITS // 2 - 1} bits"
        )
    nodes_df = spill(
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
        .dropna()
    )
    members_df, rings = _assign_buckets(
        nodes_df, _SegmentRing(_FINGERPRINT_BITS, max_distance), max_bucket_size
    )
    num_groups = max(
        4 * task_count(fingerprints_df.sparkSession),
        math.ceil(members_df.count() / _MEMBERS_PER_GROUP),
    )

    def build_edges(group: pa.Table) -> pa.Table:
        return _build_spanning_edges(
            *_find_near_duplicate_pairs(group.sort_by("bucket"), rings)
        )

    grouped = repartition_fixed(
        members_df.withColumn("group", pmod("bucket", lit(num_groups))), "group"
    ).groupBy("group")
    edges_df = (
        grouped.applyInArrow(build_edges, "high bigint, low bigint")
        .distinct()
        .withColumn("graph", lit(0))
    )
    components_df = contract_to_stars(spill(edges_df)).select("node", "component")
    labels_df = lookup_join(nodes_df, components_df, "node", "left").withColumn(
        "component_id", coalesce("component", "node")
    )
    return lookup_join(
        fingerprints_df.select("doc_id", "fingerprint"),
        labels_df,
        "fingerprint",
        "left",
    ).select("doc_id", "fingerprint", "component_id")


@dataclass(frozen=True)
class _SegmentRing:
    """A ring of segments over the lowest `width` bits of an integer, with a maximum Hamming `distance`."""

    width: int
    distance: int

    @property
    def segments(self) -> int:
        return 2 * self.distance + 1

    def budget(self, length: int) -> int:
        return length * self.distance // self.segments

    def chain_bits(self, start: int, length: int) -> int:
        return (
            start + length
        ) * self.width // self.segments - start * self.width // self.segments

    @property
    def key_bits(self) -> int:
        """The number of chain prefix bits that must match exactly, for any starting segment."""
        length = max(
            length for length in range(self.segments + 1) if not self.budget(length)
        )
        return min(self.chain_bits(start, length) for start in range(self.segments))

    def turned(self, bits_col: str, start: int) -> Column:
        """Rotate the ring so that segment `start` occupies the lowest bits."""
        shift = self.chain_bits(0, start)
        return _low_bits(
            shiftrightunsigned(bits_col, shift).bitwiseOR(
                shiftleft(bits_col, self.width - shift)
            ),
            self.width,
        )


def _low_bits(bits: Column, num_bits: int) -> Column:
    return (
        bits
        if num_bits == _FINGERPRINT_BITS
        else bits.bitwiseAND(lit(2**num_bits - 1).cast("bigint"))
    )


def _assign_buckets(
    nodes_df: DataFrame, ring: _SegmentRing, max_bucket_size: int
) -> tuple[DataFrame, list[_SegmentRing]]:
    """Return the members of all non-singleton buckets with their `chain` bits, and the ring used at each `level`."""
    pending_df = nodes_df.selectExpr(
        "node", "fingerprint", "fingerprint AS free", "0L AS bucket"
    )
    level_dfs, rings = [], []
    while True:
        chains = array(*(ring.turned("free", start) for start in range(ring.segments)))
        keyed_df = pending_df.select(
            "node", "fingerprint", "bucket", posexplode(chains).alias("start", "chain")
        )
        keyed_df = keyed_df.withColumn(
            "bucket",
            xxhash64("bucket", "start", _low_bits(col("chain"), ring.key_bits)),
        )
        bucket_sizes_df = keyed_df.groupBy("bucket").count().filter("count > 1")
        members_df = spill(lookup_join(keyed_df, bucket_sizes_df, "bucket")).withColumn(
            "level", lit(len(rings))
        )
        rings.append(ring)
        is_final = (col("count") <= max_bucket_size) | lit(ring.key_bits == 0)
        level_dfs.append(members_df.filter(is_final))
        pending_df = members_df.filter(~is_final).withColumn(
            "free", shiftrightunsigned("chain", ring.key_bits)
        )
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, level_dfs).drop("count"), rings
        ring = _SegmentRing(ring.width - ring.key_bits, ring.distance)


def _find_near_duplicate_pairs(
    members: pa.Table, rings: list[_SegmentRing]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right nodes of all matching pairs in each bucket. `members` must be sorted by bucket."""
    node, bucket, level, start = (
        members[name].to_numpy() for name in ("node", "bucket", "level", "start")
    )
    chain, fingerprint = (
        members[name].to_numpy().view(np.uint64) for name in ("chain", "fingerprint")
    )
    num_segments = rings[0].segments
    max_distance = rings[0].distance
    chain_filters = []
    for length in filter(rings[0].budget, range(num_segments)):
        masks = [
            [
                2 ** ring.chain_bits(segment, length) - 1
                for segment in range(num_segments)
            ]
            for ring in rings
        ]
        chain_filters.append(
            (chain & np.array(masks, np.uint64)[level, start], rings[0].budget(length))
        )

    pairs = [np.zeros((2, 0), np.int64)]
    remaining_in_bucket = (
        np.searchsorted(bucket, bucket, side="right") - np.arange(len(bucket)) - 1
    )
    for offset in range(1, remaining_in_bucket.max() + 1):
        left = np.flatnonzero(remaining_in_bucket >= offset)
        for bits, threshold in [*chain_filters, (fingerprint, max_distance)]:
            left = left[np.bitwise_count(bits[left] ^ bits[left + offset]) <= threshold]
        pairs.append(np.stack([node[left], node[left + offset]]))
    return tuple(np.concatenate(pairs, axis=1))


def _build_spanning_edges(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return at most one edge per node, pointing to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[find_min_reachable_nodes(endpoints.reshape(2, -1), len(nodes))]
    return pa.table({"high": nodes[roots < nodes], "low": roots[roots < nodes]})
