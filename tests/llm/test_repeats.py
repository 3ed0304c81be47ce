import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from strikebook.llm import parcels, queries, repeats
from strikebook.llm.suffix_array import find_lcp_intervals
from strikebook.llm.suffix_pieces import PieceSplitter
from tests.frames import make_df, records, stored, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents


def reference_remove_repeats(texts, window):
    """Return the removed spans and kept bytes for each text by tracking every sliding window in a set."""
    seen, results = set(), []
    for text in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(text[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", duplicate_mask)], kept_bytes)
        )
    return results


def get_removed_spans_and_kept(df):
    rows = sorted(records(df), key=lambda row: row["doc_id"])
    return [
        ([(span["start"], span["end"]) for span in row["removed"]], row["kept"])
        for row in rows
    ]


def test_lcp_intervals_match_suffix_tree_internal_nodes():
    # The sorted suffixes of "banana" are a, ana, anana, banana, na and nana.
    assert find_lcp_intervals([1, 3, 0, 0, 2, 0]) == [(3, 1, 2), (1, 0, 2), (2, 4, 5)]


@pytest.mark.parametrize("window", [1, 9, 14])
def test_small_alphabet_texts_match_brute_force(spark, window):
    rng = Random(window)
    texts = [
        "".join(rng.choices("\x00aé", [5, 5, 1], k=rng.randint(0, 120)))
        for _ in range(200)
    ]
    result = repeats.remove_repeats(documents(spark, texts).repartition(3), window)
    assert get_removed_spans_and_kept(result) == reference_remove_repeats(texts, window)


@pytest.mark.parametrize("bucket_bytes", [2**14, 2**22])
def test_duplicate_near_duplicate_periodic_and_long_texts_match_brute_force(
    spark, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(parcels, "_GATHERED_BYTES", 2**14)
    generator = TextGenerator("cc")
    base_text = generator.prose(120)
    long_text = generator.prose(30_000)
    exact_window = "".join(Random(1).choices("0123456789", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[70_000:140_000] + base_text,
        "a" * 90_000,
        "abc" * 70,
        *[base_text] * 300,
    ]
    texts += [generator.edited(base_text, 0.03) for _ in range(300)]
    texts += [
        f"<{exact_window}>",
        exact_window[:50],
        exact_window[50:],
        exact_window[:99],
        exact_window,
    ]
    generator.random.shuffle(texts)
    result = repeats.remove_repeats(
        documents(spark, texts).repartition(4), bucket_bytes=bucket_bytes
    )
    assert get_removed_spans_and_kept(result) == reference_remove_repeats(texts, 100)


def test_groups_list_all_occurrences_of_maximal_repeats(spark):
    rng = Random(5)
    texts = ["".join(rng.choices("ab", k=60)) for _ in range(25)]
    texts += [texts[0]] * 5
    groups = defaultdict(set)
    for _, length, doc_id, start in collect_sorted_rows(
        repeats.find_repeat_groups(documents(spark, texts).coalesce(2), 12)
    ):
        groups[texts[doc_id][start : start + length]].add((doc_id, start))

    def find_occurrences(repeat):
        return {
            (doc_id, i)
            for doc_id, text in enumerate(texts)
            for i in range(60)
            if text.startswith(repeat, i)
        }

    assert all(
        len(occurrences) > 1 and occurrences == find_occurrences(repeat)
        for repeat, occurrences in groups.items()
    )
    for repeat, occurrences in groups.items():
        assert len(occurrences) not in (
            len(groups.get(repeat[1:], ())),
            len(groups.get(repeat[:-1], ())),
        )
    window_counts = Counter(
        text[i : i + 12] for text in texts for i in range(len(text) - 11)
    )
    covered_windows = {
        repeat[i : i + 12] for repeat in groups for i in range(len(repeat) - 11)
    }
    assert covered_windows == {
        window for window, count in window_counts.items() if count > 1
    }


def test_long_passage_forms_one_group_with_all_occurrences(spark):
    passage = TextGenerator().prose(3000)
    result = repeats.find_repeat_groups(
        documents(
            spark, [f"1{passage}1", "none", f"22{passage}2", f"{passage}3{passage}"]
        )
    )
    occurrences = [(0, 1), (2, 2), (3, 0), (3, len(passage) + 1)]
    assert collect_sorted_rows(result) == [
        (f"0:1:{len(passage)}", len(passage), *occurrence) for occurrence in occurrences
    ]


def test_avoiding_common_anchors_reduces_skew_from_near_duplicates():
    generator = TextGenerator()
    base_text = generator.prose(150)
    texts = [generator.edited(base_text, 0.02).encode() for _ in range(3000)]

    def max_variants_per_anchor(splitter):
        batches = splitter.cut(np.arange(len(texts)), texts)
        distinct_pairs = {
            pair
            for pieces, anchors in batches
            for pair in zip(anchors.tolist(), pieces.contents.to_pylist())
        }
        return max(Counter(anchor for anchor, _ in distinct_pairs).values())

    common_hashes = (
        PieceSplitter(100)
        .substring_hashes(np.frombuffer(base_text.encode(), np.uint8))
        .view(np.int64)
    )
    assert (
        max_variants_per_anchor(PieceSplitter(100, common_hashes))
        < max_variants_per_anchor(PieceSplitter(100)) / 4
    )


def test_bucket_keeps_only_two_identical_pieces_across_tasks():
    text = TextGenerator().prose(100).encode()
    splitter = PieceSplitter(100)
    bucket = parcels.Bucket()
    batches = (
        batch
        for doc_id in range(500)
        for batch in parcels.pack_parcels(splitter.cut(np.array([doc_id]), [text]), 1)
    )
    duplicate_spans = np.concatenate(list(bucket.receive(batches)))
    assert set(bucket.pieces.places["doc_id"]) == {0, 1}
    assert duplicate_spans.tolist() == [
        [doc_id, 0, len(text)] for doc_id in range(2, 500)
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(spark):
    text = TextGenerator().prose(60)
    rows = [
        (doc_id, text, 0, "own") for doc_id in (None, -(2**62), -(2**62), 2**62, 2**62)
    ]
    docs = make_df(
        spark, "doc_id bigint, text string, kept int, spans string", rows
    ).repartition(3)
    actual = collect_sorted_rows(
        repeats.remove_repeats(docs).select("doc_id", "kept", "spans")
    )
    assert [row[1:] for row in actual] == [(text.encode(), "own")] * 3 + [
        (b"", "own")
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, [])).collect() == []
    assert repeats.find_repeat_groups(documents(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in stored(sample_dir, "documents"))
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, reference_remove_repeats(texts, 100)
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == expected
