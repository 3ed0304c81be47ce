"""Detect verbatim or paraphrased benchmark items in a corpus.

The context around each passage is compared with a full item by word-level longest common subsequence (LCS) and
searched for the item's answer. An index of rare words and n-grams prunes only passages that cannot pass this check.
Ties are broken by cosine similarity to the item's passages, in a latent space fitted on the corpus and benchmark.
The vocabulary is limited to benchmark words, since no others can contribute to a match. No text is shuffled.
"""

import logging
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from strikebook.llm.batches import with_batch_columns, encode_utf8
from strikebook.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE_WORDS,
    Passages,
    TermSubset,
    Vocabulary,
    fit_projection,
    compute_idf,
)
from strikebook.llm.word_index import CandidateCriteria, WordIndex
from strikebook.operators.joins import lookup_join
from strikebook.workspace import spill

logger = logging.getLogger("strikebook")

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
        "word": pa.int64(),
    }
)
_SEARCH_CHUNK_BYTES = 2**17
_SUFFIX_WORDS = 5
# Maximum length of a paraphrase relative to the original item.
_WINDOW_LENGTH_FACTOR = 1.5
# Common words can align by chance, so IDF-weighted coverage must also reach this fraction of the required overlap.
_RARE_SHARE = 0.75


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and batching settings for benchmark matching.

    A passage matches if its context contains at least `min_overlap` of the item's words in order, or
    `min_overlap_with_answer` of them plus the verbatim answer. Both cases require at least `min_words` matching
    words, or the entire item. An excerpt of `min_quote` consecutive words also matches. Cosine similarity, computed
    in `rank` dimensions, does not affect whether a passage matches.

    Items with fewer than `shortest_item` words could match by chance, so they must appear verbatim, either as the
    entire document or near an answer that brings the combined length to at least `shortest_item`.

    The benchmark is split into shards of about `volume_bytes`, and the corpus is tokenized once per shard. Shards are
    searched in blocks of about `block_bytes`, each with its own latent space and two passes over the tokenized corpus.
    """

    rank: int = 128
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_words: int = 8
    min_quote: int = 13
    shortest_item: int = 5
    block_bytes: int = 2**20
    volume_bytes: int = 2**25
    seed: int = 0


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best match per document and item as (doc_id, item_id, overlap, has_answer, cosine, word).

    `benchmark` has `item_id`, `text` and optionally `answer`, which defaults to the last five words of the text.
    Extra columns are ignored. Matching ignores case and punctuation, and treats each character as a word in scripts
    without spaces. `word` is the start offset of the matching passage, with ties going to the earliest.

    Null texts, empty texts and empty tables produce no matches. Benchmark items are deduplicated, but documents are
    not. Warnings report how many items have no words and how many can only match entire documents.
    """
    answer_col = encode_utf8("answer") if "answer" in benchmark.columns else lit(b"")
    items_df = benchmark.select(
        "item_id", encode_utf8("text").alias("text"), answer_col.alias("answer")
    ).distinct()
    (total_bytes,) = items_df.agg(
        F.sum(F.length("text") + F.length("answer") + 8)
    ).first()
    num_shards = math.ceil((total_bytes or 0) / config.volume_bytes)
    match_dfs = [docs.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table())]
    for shard_idx in range(num_shards):
        rows = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_idx
        ).collect()
        match_dfs.extend(
            _search_item_blocks(docs, sorted(rows, key=lambda row: row.text), config)
        )
    return reduce(DataFrame.unionByName, match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose `doc_id` is null or has a benchmark match, leaving the remaining rows unchanged."""
    contaminated_df = spill(
        find_benchmark_items(docs, benchmark, config).select("doc_id").distinct()
    )
    keyed_df = docs.where("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row")
    )
    return lookup_join(
        keyed_df, contaminated_df, "doc_id", "left_anti", bound=contaminated_df
    ).select("row.*")


def lcs_length(item: Sequence[int], text: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    term_masks: dict[int, int] = {}
    for position, term in enumerate(item):
        term_masks[term] = term_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for mask in filter(None, map(term_masks.get, text)):
        unmatched = (unmatched + (unmatched & mask) | unmatched & ~mask) & full_mask
    return len(item) - unmatched.bit_count()


def _runs(terms: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[offset:] for offset in range(n)))


def _find_ngram_starts(ngram: tuple[int, ...], text: list[int]) -> list[int]:
    return [
        start
        for start, candidate in enumerate(_runs(text, len(ngram)))
        if candidate == ngram
    ]


class _BenchmarkItem:
    """A tokenized benchmark item that can be matched against the context of a candidate passage."""

    def __init__(
        self,
        item_id: int | None,
        terms: list[int],
        answer: list[int],
        idf: np.ndarray,
        config: MatchConfig,
    ) -> None:
        self.item_id = item_id
        self.terms = terms
        self.answer = tuple(answer or terms[-_SUFFIX_WORDS:])
        self._screening = config
        unique_terms = list(set(terms))
        self._shares = dict(
            zip(
                unique_terms,
                (idf[unique_terms] / idf[unique_terms].sum() / _RARE_SHARE).tolist(),
            )
        )
        self._width = math.ceil(_WINDOW_LENGTH_FACTOR * len(terms))
        self._least_overlap = min(config.min_overlap, config.min_overlap_with_answer)

    def clues(self) -> CandidateCriteria:
        """Return minimum match criteria, assuming the most common words (up to half the requirement) are present."""
        length = len(self.terms)
        term_counts = Counter(self.terms)
        min_count = max(
            1, int(self._least_overlap * length), min(self._screening.min_words, length)
        )
        rare_weights = dict(self._shares)
        common_count = 0
        common_weight = 0.0
        for term in sorted(rare_weights, key=rare_weights.get):
            if (
                common_count + term_counts[term] > min_count / 2
                and common_weight + rare_weights[term] > self._least_overlap / 2
            ):
                break
            common_count = common_count + term_counts[term]
            common_weight = common_weight + rare_weights.pop(term)
        return CandidateCriteria(
            self.terms,
            rare_weights,
            self._width,
            min_count - common_count,
            self._least_overlap - common_weight,
        )

    def surroundings(self, item_offset: int) -> tuple[int, int]:
        """Return the context size in words before and after the start of a passage aligned with `item_offset`."""
        before = int(
            _WINDOW_LENGTH_FACTOR
            * (item_offset + min(len(self.terms), PASSAGE_WORDS) / 2)
        )
        return before, PASSAGE_WORDS + int(
            _WINDOW_LENGTH_FACTOR * (len(self.terms) - item_offset + len(self.answer))
        )

    def check(self, text: list[int]) -> tuple[float, bool] | None:
        """Return the best sliding-window overlap and whether `text` contains the answer, or None if no match."""
        width = self._width
        step = 1 + len(self.terms) // 8
        windows = (
            text[start : start + width]
            for start in range(0, max(len(text) - width, 0) + step, step)
        )
        return self._judge(text, windows)

    def ceiling(self, text: list[int]) -> tuple[float, bool] | None:
        """Return an upper bound on `check` for any span of `text`, or None if no span can match."""
        return self._judge(text, [text])

    def _judge(
        self, text: list[int], windows: Iterable[list[int]]
    ) -> tuple[float, bool] | None:
        config, length = self._screening, len(self.terms)
        is_quoted = self._is_quoted(text)
        if not is_quoted and self._covered(text) < self._least_overlap:
            return None
        has_answer = self.answer in _runs(text, len(self.answer))
        threshold = (
            0
            if is_quoted
            else self._least_overlap if has_answer else config.min_overlap
        )
        lcs_lengths = [
            lcs_length(self.terms, window)
            for window in windows
            if self._covered(window) >= threshold
        ]
        max_lcs = max(lcs_lengths, default=0)
        is_match = max_lcs / length >= threshold and max_lcs >= min(
            config.min_words, length
        )
        return (max_lcs / length, has_answer) if is_match else None

    def _covered(self, text: list[int]) -> float:
        return sum(map(self._shares.get, self._shares.keys() & text))

    def _is_quoted(self, text: list[int]) -> bool:
        ngram_size = self._screening.min_quote
        is_candidate = b"\1" * ngram_size in bytes(map(self._shares.__contains__, text))
        return is_candidate and not set(_runs(self.terms, ngram_size)).isdisjoint(
            _runs(text, ngram_size)
        )


class _ShortBenchmarkItem(_BenchmarkItem):
    """A short item that requires an exact match, either near its answer or as the entire document."""

    def __init__(
        self,
        item_id: int | None,
        terms: list[int],
        answer: list[int],
        idf: np.ndarray,
        config: MatchConfig,
    ) -> None:
        super().__init__(item_id, terms, answer, idf, config)
        self._whole = terms + answer
        self._is_telling = len(self._whole) >= config.shortest_item

    def clues(self) -> CandidateCriteria:
        length = len(self.terms)
        max_doc_length = math.inf if self._is_telling else len(self._whole)
        return CandidateCriteria([], self._shares, length, length, 0.0, max_doc_length)

    def _judge(
        self, text: list[int], windows: Iterable[list[int]]
    ) -> tuple[float, bool] | None:
        if text in (self.terms, self._whole):
            return 1.0, text == self._whole
        question_starts = _find_ngram_starts(tuple(self.terms), text)
        answer_starts = _find_ngram_starts(self.answer, text)
        if not (self._is_telling and question_starts and answer_starts):
            return None
        are_disjoint = (
            question_starts[0] + len(self.terms) <= answer_starts[-1]
            or answer_starts[0] + len(self.answer) <= question_starts[-1]
        )
        return (1.0, True) if are_disjoint else None


def _filter_searchable_items(
    encoded_items: list[tuple], min_length: int
) -> list[tuple]:
    """Drop empty items, use the answer as the text for answer-only items, and warn about empty or short items."""
    lengths = [len(terms) + len(answer) for _, terms, answer in encoded_items]
    num_empty = lengths.count(0)
    num_short = sum(0 < length < min_length for length in lengths)
    if num_empty:
        logger.warning(
            "%d of %d benchmark items have no words and are left out",
            num_empty,
            len(encoded_items),
        )
    if num_short:
        message = "%d of %d benchmark items have fewer than %d words with their answer and match only whole documents"
        logger.warning(message, num_short, len(encoded_items), min_length)
    non_empty = (item for item, length in zip(encoded_items, lengths) if length)
    return [
        (item_id, terms, answer) if len(terms) else (item_id, answer, terms)
        for item_id, terms, answer in non_empty
    ]


def _search_item_blocks(
    docs: DataFrame, rows: Sequence[Row], config: MatchConfig
) -> Iterator[DataFrame]:
    """Yield materialized matches for each block of items in `rows`, or nothing if no item is searchable."""
    texts = [bytes(row.text) for row in rows]
    answers = [bytes(row.answer) for row in rows]
    vocabulary = Vocabulary(texts + answers)
    encoded_items = zip(
        (row.item_id for row in rows),
        vocabulary.encode(texts),
        vocabulary.encode(answers),
    )
    encoded_items = _filter_searchable_items(list(encoded_items), config.shortest_item)
    if not encoded_items:
        return

    def encode_texts(texts: Sequence[bytes]) -> list[list[bytes]]:
        return [[terms.tobytes() for terms in vocabulary.encode(texts)]]

    corpus_df = with_batch_columns(
        docs.select(col("doc_id").cast("bigint"), "text"),
        encode_texts,
        "terms binary",
        encode_utf8("text"),
    )
    corpus_df = spill(corpus_df.drop("text"))
    idf, num_strides = compute_idf(corpus_df, vocabulary)
    num_blocks = min(
        len(encoded_items),
        math.ceil(sum(map(len, texts + answers)) / config.block_bytes),
    )
    for block_idx in range(num_blocks):
        item_ids, item_terms, answer_terms = zip(*encoded_items[block_idx::num_blocks])
        subset = TermSubset(vocabulary, np.concatenate(item_terms + answer_terms))
        block_items = list(
            zip(
                item_ids,
                map(subset.renumbered, item_terms),
                map(subset.renumbered, answer_terms),
            )
        )
        yield spill(
            _search_block(
                corpus_df, subset, block_items, idf[subset.terms], num_strides, config
            )
        )


def _search_block(
    corpus: DataFrame,
    subset: TermSubset,
    encoded_items: list[tuple],
    idf: np.ndarray,
    num_strides: float,
    config: MatchConfig,
) -> DataFrame:
    """Return the matches for `encoded_items`, given as (item_id, terms, answer) using the term IDs of `subset`."""
    items = []
    for item_id, terms, answer in encoded_items:
        item_cls = (
            _ShortBenchmarkItem if len(terms) < config.shortest_item else _BenchmarkItem
        )
        items.append(item_cls(item_id, terms.tolist(), answer.tolist(), idf, config))
    item_passages = Passages([terms for _, terms, _ in encoded_items])
    # Weight the benchmark as heavily as the corpus so that the latent space captures its rare words.
    weight = max(1.0, num_strides / len(item_passages.owners))
    projection = fit_projection(
        corpus, subset, idf, item_passages, weight, config.rank, config.seed
    )
    index = WordIndex([item.clues() for item in items], len(idf), config.min_quote)
    searcher = _BlockSearcher(items, index, item_passages, projection)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, terms in subset.read(batch, _SEARCH_CHUNK_BYTES):
                if matches := list(
                    searcher.matches(batch["doc_id"][row_slice].to_pylist(), terms)
                ):
                    yield pa.record_batch(
                        list(map(list, zip(*matches))), schema=_MATCH_SCHEMA
                    )

    return corpus.mapInArrow(search_partition, from_arrow_schema(_MATCH_SCHEMA))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-30))


class _BlockSearcher:
    """Match chunks of documents against one block of benchmark items."""

    def __init__(
        self,
        items: list[_BenchmarkItem],
        index: WordIndex,
        item_passages: Passages,
        projection: np.ndarray,
    ) -> None:
        self._items = items
        self._index = index
        self._projection = projection
        self._firsts = np.searchsorted(item_passages.owners, np.arange(len(items) + 1))
        self._words = item_passages.words.tolist()
        self._vectors = item_passages.times(projection)
        self._lengths = _lengths(self._vectors)

    def candidates(
        self, terms: np.ndarray, item_idx: int, first_pos: int, last_pos: int
    ) -> list[tuple[tuple, tuple]]:
        """Return the context spans overlapping words `first_pos` to `last_pos`, most similar to the item first.

        Each span appears once as `((cosine, -offset), (start, end))`, using the cosine and offset of its best passage.
        A passage's norm is clamped to at least that of the item passage it is compared with. Otherwise, a single
        rare word among out-of-vocabulary words could produce a perfect cosine similarity.
        """
        item = self._items[item_idx]
        context_size = sum(item.surroundings(0))
        base_offset = max(0, first_pos - context_size) // STRIDE_WORDS * STRIDE_WORDS
        passages = Passages(
            [terms[base_offset : last_pos + context_size + PASSAGE_WORDS]]
        )
        offsets = base_offset + passages.words
        vectors = passages.times(self._projection)
        norms = _lengths(vectors)
        best_by_span: dict[tuple[int, int], tuple] = {}
        for passage_idx in range(self._firsts[item_idx], self._firsts[item_idx + 1]):
            before, after = item.surroundings(self._words[passage_idx])
            nearby = slice(
                *np.searchsorted(
                    offsets, [first_pos - after, last_pos + before], "right"
                )
            )
            item_norm = self._lengths[passage_idx]
            dot_products = np.einsum(
                "ij,j->i", vectors[nearby], self._vectors[passage_idx]
            )
            cosines = dot_products / item_norm / np.maximum(norms[nearby], item_norm)
            for offset, cosine in zip(offsets[nearby].tolist(), cosines.tolist()):
                span = max(0, offset - before), min(offset + after, len(terms))
                best_by_span[span] = max(
                    best_by_span.get(span, ()), (round(min(cosine, 1), 4), -offset)
                )
        return sorted(zip(best_by_span.values(), best_by_span), reverse=True)

    def matches(
        self, doc_ids: Sequence[int], texts: Sequence[np.ndarray]
    ) -> Iterator[tuple]:
        """Yield the best verified match for each document and item."""
        best_matches: dict[tuple[int, int], tuple] = {}
        for doc_idx, item_idx, first_pos, last_pos in self._index.places(texts):
            item = self._items[item_idx]
            terms = texts[doc_idx]
            context_size = sum(item.surroundings(0))
            if not (
                upper_bound := item.ceiling(
                    terms[
                        max(0, first_pos - context_size) : last_pos + context_size
                    ].tolist()
                )
            ):
                continue
            for tiebreaker, (start, end) in self.candidates(
                terms, item_idx, first_pos, last_pos
            ):
                if (
                    best_matches.get((doc_idx, item_idx), ())
                    >= upper_bound + tiebreaker
                ):
                    break
                if score := item.check(terms[start:end].tolist()):
                    best_matches[doc_idx, item_idx] = max(
                        best_matches.get((doc_idx, item_idx), ()), score + tiebreaker
                    )
        for (doc_idx, item_idx), (
            overlap,
            has_answer,
            cosine,
            negated_offset,
        ) in best_matches.items():
            yield doc_ids[doc_idx], self._items[
                item_idx
            ].item_id, overlap, has_answer, cosine, -negated_offset
