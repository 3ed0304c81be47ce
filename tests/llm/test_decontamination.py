"""All benchmark items in these tests are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest

from strikebook.llm import queries
from strikebook.llm.decontamination import (
    MatchConfig,
    _BenchmarkItem,
    lcs_length,
    drop_contaminated,
    find_benchmark_items,
)
from strikebook.llm.latent_space import Passages, Vocabulary
from tests.frames import make_df, stored, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents

ITEMS_SCHEMA = "item_id bigint, text string"
SCREENING_CONFIGS = {
    "whole": MatchConfig(),
    "in blocks": MatchConfig(block_bytes=40_000),
    "in volumes": MatchConfig(volume_bytes=40_000),
}


def reference_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_term in left:
        prev_row = row[:]
        for j, right_term in enumerate(right):
            row[j + 1] = (
                prev_row[j] + 1
                if left_term == right_term
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def brute_force_verdicts(texts, items):
    """Return the best match for each (text, item) pair by comparing all pairs of passages."""
    vocabulary = Vocabulary([part.encode() for _, *parts in items for part in parts])
    corpus = vocabulary.encode([text.encode() for text in texts])
    passages, best_matches = Passages(corpus), {}
    counts = passages.frequencies(vocabulary.size)
    idf = np.log1p((counts[0] + 1) / (counts + 1))
    for item_id, *parts in items:
        terms, answer = vocabulary.encode([part.encode() for part in parts])
        item = _BenchmarkItem(
            item_id, terms.tolist(), answer.tolist(), idf, MatchConfig()
        )
        for (doc_id, doc_offset), item_offset in product(
            zip(passages.owners.tolist(), passages.words), Passages([terms]).words
        ):
            start = max(
                0, doc_offset - int(1.5 * (item_offset + min(len(terms), 32) / 2))
            )
            end = (
                doc_offset
                + 32
                + int(1.5 * (len(terms) - item_offset + len(item.answer)))
            )
            if match := item.check(corpus[doc_id][start:end].tolist()):
                best_matches[doc_id, item_id] = max(
                    best_matches.get((doc_id, item_id), ()), match
                )
    return {pair + match for pair, match in best_matches.items()}


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = Random(0)
    for _ in range(200):
        left, right = (rng.choices(range(6), k=rng.randint(0, 90)) for _ in range(2))
        assert lcs_length(left, right) == reference_lcs_length(left, right)


@pytest.mark.parametrize("screening", SCREENING_CONFIGS.values(), ids=SCREENING_CONFIGS)
def test_finds_copies_and_paraphrases_without_false_positives(spark, screening):
    generator = TextGenerator()
    items = [generator.prose(generator.random.randint(14, 70)) for _ in range(250)]

    def embed_in_prose(passage):
        return f"{generator.prose(generator.random.randint(0, 150))} {passage} {generator.prose(generator.random.randint(0, 150))}"

    copies = [embed_in_prose(item.upper().replace(",", " –")) for item in items]
    paraphrases = [embed_in_prose(generator.edited(item, 0.25)) for item in items]
    docs = documents(
        spark,
        [
            *copies,
            *paraphrases,
            *(generator.prose(300) for _ in range(500)),
            *EDGE_CASE_TEXTS,
        ],
    )
    matches = find_benchmark_items(
        docs, make_df(spark, ITEMS_SCHEMA, enumerate(items)), screening
    )
    actual = set(collect_sorted_rows(matches.select("doc_id", "item_id")))

    exact_pairs, paraphrase_pairs = (
        {(offset + i, i) for i in range(len(items))} for offset in (0, len(items))
    )
    assert exact_pairs <= actual <= exact_pairs | paraphrase_pairs
    assert len(actual & paraphrase_pairs) >= 0.95 * len(paraphrase_pairs)


def test_finds_borderline_quotes_and_paraphrases_at_every_offset(spark):
    generator, texts = TextGenerator(), []
    qa_pairs = [
        (generator.words(generator.random.randint(25, 70)), generator.words(3))
        for _ in range(250)
    ]
    for (question, answer), offset in product(qa_pairs[:10], range(32, 48)):
        start = generator.random.randint(0, len(question) - 13)
        kept_indices = generator.random.sample(
            range(len(question)), -(-2 * len(question) // 5)
        )
        paraphrase = [
            word if i in kept_indices else "other" for i, word in enumerate(question)
        ]
        for leaked_words in (question[start : start + 13], paraphrase + answer):
            texts.append(
                " ".join(generator.words(offset) + leaked_words + generator.words(40))
            )
    items = [
        (item_id, " ".join(question), " ".join(answer))
        for item_id, (question, answer) in enumerate(qa_pairs)
    ]
    matches = find_benchmark_items(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA + ", answer string", items)
    )
    actual = set(
        collect_sorted_rows(
            matches.filter("item_id < 10").select(
                "doc_id", "item_id", "overlap", "has_answer"
            )
        )
    )

    expected = brute_force_verdicts(texts, items[:10])
    assert {(doc_id, doc_id // 32) for doc_id in range(0, len(texts), 2)} < {
        row[:2] for row in expected
    }
    assert len(actual) == len(expected) > 0.9 * len(texts)
    assert actual == expected


def test_finds_copies_of_short_items_in_full_block(spark):
    generator = TextGenerator("bb")
    short_items = [
        " ".join(generator.words(length)) for length in range(5, 16) for _ in range(32)
    ]
    items = list(short_items)
    remaining_bytes = MatchConfig().block_bytes - len("".join(short_items).encode())
    while (
        remaining_bytes := remaining_bytes - len((item := generator.prose(40)).encode())
    ) >= 0:
        items.append(item)
    texts = [
        f"{generator.prose(32 + i % 16)} {item} {generator.prose(40)}"
        for i, item in enumerate(short_items)
    ]
    matches = find_benchmark_items(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert matches.filter("doc_id = item_id AND overlap = 1").count() == len(
        short_items
    )


def test_finds_item_with_high_document_frequency(spark):
    generator = TextGenerator()
    items = [generator.prose(generator.random.randint(14, 70)) for _ in range(250)]
    leaked_item = min(items, key=len)
    texts = [
        f"{generator.prose(20 + i % 16)} {'' if i % 3 else leaked_item} {generator.prose(30)}"
        for i in range(1500)
    ]
    matches = find_benchmark_items(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, enumerate(items))
    )
    assert collect_sorted_rows(matches.select("doc_id", "item_id")) == [
        (doc_id, items.index(leaked_item)) for doc_id in range(0, 1500, 3)
    ]


def test_low_overlap_paraphrase_matches_only_with_answer(spark):
    generator = TextGenerator()
    question = [f"term{i}" for i in range(24)]
    paraphrase = " ".join(word if i % 2 else "other" for i, word in enumerate(question))
    benchmark = make_df(
        spark,
        ITEMS_SCHEMA + ", answer string",
        [(7, " ".join(question), "Forty-two apples")],
    )
    texts = [
        f"{paraphrase}? forty two apples",
        f"{paraphrase}? two apples or forty",
        *(generator.prose(100) for _ in range(20)),
    ]
    matches = find_benchmark_items(documents(spark, texts), benchmark)
    assert collect_sorted_rows(
        matches.select("doc_id", "item_id", "overlap", "has_answer")
    ) == [(0, 7, 0.5, True)]


def test_excerpt_of_long_item_requires_minimum_length(spark):
    generator = TextGenerator()
    item = generator.words(400)
    texts = [
        " ".join(generator.words(50) + item[200:end] + generator.words(50))
        for end in (240, 206, *[200] * 20)
    ]
    matches = find_benchmark_items(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [(7, " ".join(item))])
    )
    assert collect_sorted_rows(matches.select("doc_id", "item_id", "has_answer")) == [
        (0, 7, False)
    ]


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    # The questions and surrounding sentences are synthetic.
    items = [
        "小明有三个苹果，他又买了五个，现在一共有几个？",
        "𠮷田さんはりんごをいくつ買いましたか",
        "แมวสีดำกินปลากี่ตัวในตอนเช้า",
    ]
    embedded_items = [
        "请问小明有三个苹果他又买了五个, 现在一共有几个呢",
        f"では{items[1]}と聞いた",
        f"ครูถามว่า{items[2]}นะ",
    ]
    docs = documents(
        spark,
        [
            *items,
            *embedded_items,
            "今天他在公园里看见了三个朋友",
            "明日は雨が降るでしょう",
            "วันนี้อากาศดีมาก",
        ],
    )
    matches = find_benchmark_items(docs, make_df(spark, ITEMS_SCHEMA, enumerate(items)))
    assert collect_sorted_rows(matches.select("doc_id", "item_id", "overlap")) == [
        (doc_id, doc_id % 3, 1) for doc_id in range(6)
    ]


def test_short_items_match_with_answer_or_as_whole_document(spark, caplog):
    # The questions and answers are synthetic.
    generator = TextGenerator()
    question = "Who founded Zorbia?"
    answer = "Queen Ula the Tall"
    items = [
        (0, question, answer),
        (1, "Ka lo", None),
        (2, "?", ""),
        (3, None, "Seven moons circle old Quarn"),
    ]
    texts = [
        f"{generator.prose(47)} {question} It was {answer}. {generator.prose(50)}",
        question,
        "ka, lo!",
        f"{generator.prose(20)} {items[3][2]}",
        f"{generator.prose(20)} {question} Queen Ula the Short",
        f"Who ruled Zorbia? {answer}",
        f"{generator.prose(20)} ka lo {generator.prose(20)}",
    ]
    matches = find_benchmark_items(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA + ", answer string", items)
    )
    expected = [(0, 0, True), (1, 0, False), (2, 1, True), (3, 3, True)]
    assert (
        collect_sorted_rows(matches.select("doc_id", "item_id", "has_answer"))
        == expected
    )
    assert "1 of 4 benchmark items have no words" in caplog.text
    assert "1 of 4 benchmark items have fewer than 5 words" in caplog.text


def test_keeps_edge_case_rows_and_drops_long_text_with_trailing_contamination(spark):
    generator = TextGenerator()
    item = generator.prose(30)
    benchmark = make_df(
        spark,
        ITEMS_SCHEMA,
        [(None, item), (None, item), (2, None), (3, ""), (4, "ka lo")],
    )
    clean_rows = [
        (i // 2, text, "own")
        for i, text in enumerate(text for text in EDGE_CASE_TEXTS for _ in range(2))
    ]
    rows = [
        *clean_rows,
        (50, generator.prose(200_000) + " " + item, "own"),
        (None, "no id", "own"),
    ]
    assert (
        collect_sorted_rows(
            drop_contaminated(
                make_df(spark, "doc_id bigint, text string, terms string", rows),
                benchmark,
            )
        )
        == clean_rows
    )


def test_handles_single_document_and_empty_inputs(spark):
    item = TextGenerator().prose(30)
    assert (
        find_benchmark_items(
            documents(spark, [item]), make_df(spark, ITEMS_SCHEMA, [(1, item)])
        ).first()["overlap"]
        == 1
    )
    assert find_benchmark_items(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, item)])
    ).isEmpty()
    assert find_benchmark_items(
        documents(spark, [item]), make_df(spark, ITEMS_SCHEMA, [])
    ).isEmpty()


def test_sample_matches_ngram_overlap_baseline(spark, sample_dir):
    def extract_ngrams(text):
        words = text.split()
        return set(zip(*(words[offset:] for offset in range(7))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in stored(sample_dir, "benchmark"))
    )
    expected = {
        row["doc_id"]: not benchmark_ngrams.isdisjoint(extract_ngrams(row["text"]))
        for row in stored(sample_dir, "documents")
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_rows(
                queries.benchmark_leaks(spark, sample_dir).select(
                    "doc_id", "contaminated"
                )
            )
        )
        == expected
    )
