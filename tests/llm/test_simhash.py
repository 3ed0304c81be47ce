import re
from random import Random

import numpy as np
import pytest
import xxhash

from strikebook.llm import queries, simhash
from tests.frames import (
    configured,
    get_final_plan,
    make_df,
    stored,
    collect_sorted_rows,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents


def plain_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Return the lowest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels.tolist()


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One TWO",
        "one\x0btwo\x0cthree",
        "É É É É",
        TextGenerator().prose(70_000),
    ]
    actual = collect_sorted_rows(
        simhash.with_fingerprints(documents(spark, texts)).select(
            "doc_id", "fingerprint"
        )
    )
    assert [fingerprint % 2**64 for _, fingerprint in actual] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 12), (3, 512), (0, 512)])
def test_components_match_brute_force_for_dense_clusters_and_chains(
    spark, distance, bucket_size
):
    rng = Random(distance)

    def flip_bits(fingerprint, num_bits):
        return fingerprint ^ sum(2**bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [
        flip_bits(0xF0F0F0F0F0F0F0F0, rng.randint(2, 6)) for _ in range(700)
    ]
    for _ in range(400):
        fingerprints += [
            base := rng.getrandbits(64),
            flip_bits(base, distance + rng.randint(0, 1)),
        ]
    for _ in range(60):
        fingerprints.append(flip_bits(fingerprints[-1], distance))
    rng.shuffle(fingerprints)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = make_df(
        spark, "doc_id bigint, fingerprint bigint", enumerate(signed_fingerprints)
    )
    actual = collect_sorted_rows(
        simhash.cluster_fingerprints(fingerprints_df, distance, bucket_size)
    )
    assert [component for _, _, component in actual] == brute_force_components(
        fingerprints, distance
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = TextGenerator().prose(3000)
    rows = [
        (9, text, "a"),
        *[(4, text + " more", "b")] * 2,
        (7, None, "c"),
        (8, " ", "d"),
        (None, "e", "e"),
    ]
    docs = make_df(spark, "doc_id bigint, text string, fingerprint string", rows)
    assert collect_sorted_rows(simhash.drop_near_duplicates(docs)) == [rows[1], rows[3]]


def test_shuffles_texts_only_when_duplicate_ids_exceed_broadcast_threshold(spark):
    texts = [TextGenerator(seed=i % 40).prose(30) for i in range(60)]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, texts))
    assert "Exchange hashpartitioning" not in get_final_plan(deduplicated_df)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_rows = collect_sorted_rows(
            simhash.drop_near_duplicates(documents(spark, texts))
        )
    assert (
        collect_sorted_rows(deduplicated_df)
        == shuffle_join_rows
        == list(enumerate(texts[:40]))
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in stored(sample_dir, "documents"))
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        (ids[root] for root in brute_force_components(fingerprints, 2)),
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == list(
        expected
    )
