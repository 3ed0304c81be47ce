"""Detect and categorise licence notices and SPDX tags in full texts using a single Aho-Corasick automaton."""

import re
from collections.abc import Iterator, Mapping
from functools import partial, reduce

import ahocorasick
from pyspark.sql import DataFrame

from strikebook.llm.batches import with_batch_columns, make_rowwise_kernel, encode_utf8
from strikebook.llm.license_terms import (
    LICENSE_CATEGORIES,
    LicenseExpression,
    combine,
    parse_expression,
    single,
)

# Unversioned names of the most common licences, mapped to their labels.
COMMON_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# The common names plus versioned names, other licences, and phrases unique to one licence's text.
NOTICE_PHRASES = COMMON_NAMES | {
    "gnu general public license, version 2": "gpl-2.0",
    "gnu general public license, version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache license, version 2.0": "apache-2.0",
    "apache license 2.0": "apache-2.0",
    "cc by-sa": "cc-by-sa",
    "cc by-nd": "cc-by-nd",
    "cc by-nc": "cc-by-nc",
    "cc by-nc-sa": "cc-by-nc-sa",
    "cc by-nc-nd": "cc-by-nc-nd",
    "cc0 1.0": "cc0-1.0",
    "creative commons attribution": "cc-by",
    "creative commons attribution-sharealike": "cc-by-sa",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

_SPDX_TAG = "SPDX-License-Identifier"
_ALL_RIGHTS_RESERVED = "all-rights-reserved"
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_WORD_NORMALIZATION_TABLE = b"".join(
    bytes([byte]).lower() if _WORD_PATTERN.match(bytes([byte])) else b" "
    for byte in range(256)
)
_TAG_VALUE_PATTERN = re.compile(rb"[ \t]*:([ \t()+.:0-9A-Za-z-]*)")
_NOTICE_CONFIDENCE = 0.6
_SCHEMA = (
    "n_words bigint, notices array<struct<word: bigint, phrase: string, label: string>>, labels array<string>, "
    "expression string, terms string, confidence double"
)


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Scan each document's `text` and add licence metadata columns.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased; `n_words` counts
    them. `notices` lists every whole-word match of one of `phrases`, including overlapping matches.
    `labels` holds their labels and the licences of all well-formed SPDX tags, sorted. `expression` combines all tags
    and the longest notice at each position with AND, and `terms` is its category; "all rights reserved" only applies
    when no licence is granted. `confidence` is 1 if a tag is found, and otherwise increases from 0 with the number of
    distinct phrases matched.

    Null text is treated as empty, giving no labels and null terms. Malformed tags are skipped. Rows are scanned
    independently, so duplicates are preserved. Existing columns with these six names are overwritten; others are kept.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**phrases, _SPDX_TAG: None}.items():
        if not (words := _words(phrase.encode())):
            raise ValueError(f"the phrase {phrase!r} has no words")
        automaton.add_word(
            _join_with_boundary_spaces(words), (len(words), phrase, label)
        )
    automaton.make_automaton()
    return with_batch_columns(
        docs,
        make_rowwise_kernel(partial(_scan_text, automaton)),
        _SCHEMA,
        encode_utf8("text"),
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_NORMALIZATION_TABLE).split()


def _join_with_boundary_spaces(words: list[bytes]) -> str:
    """Join words with a single space on both sides of each, so that matches align with word boundaries."""
    return f" {b' '.join(words).decode('latin-1')} "


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    words = _words(text)
    normalized_text = _join_with_boundary_spaces(words)
    notices, tag_end_indices = [], set()
    position = words_seen = 0
    for end, (length, phrase, label) in automaton.iter(normalized_text):
        words_seen += normalized_text.count(" ", position, end)
        position = end
        if label is None:
            tag_end_indices.add(words_seen - 1)
        else:
            notices.append((words_seen - length, phrase, label))

    tags = list(_parse_spdx_tags(text, tag_end_indices)) if tag_end_indices else []
    labels = {label for _, _, label in notices}.union(
        *(identifiers for _, identifiers in tags)
    )
    longest_matches = {word_index: label for word_index, _, label in notices}
    expressions = {expression for expression, _ in tags} | set(
        map(single, set(longest_matches.values()))
    )
    expressions = expressions - {single(_ALL_RIGHTS_RESERVED)} or expressions
    combined = (
        reduce(partial(combine, "and"), sorted(expressions)) if expressions else None
    )
    confidence = (
        1.0
        if tags
        else 1 - (1 - _NOTICE_CONFIDENCE) ** len({phrase for _, phrase, _ in notices})
    )
    return (
        len(words),
        sorted(notices),
        sorted(labels),
        combined and combined.text,
        combined and LICENSE_CATEGORIES[combined.freedom],
        confidence,
    )


def _parse_spdx_tags(
    text: bytes, tag_end_indices: set[int]
) -> Iterator[tuple[LicenseExpression, set[str]]]:
    """Parse the expressions after tags ending at the given word indices, using the raw text to keep punctuation."""
    for word_index, word in zip(
        range(max(tag_end_indices) + 1), _WORD_PATTERN.finditer(text)
    ):
        if word_index in tag_end_indices and (
            value_match := _TAG_VALUE_PATTERN.match(text, word.end())
        ):
            try:
                yield parse_expression(value_match[1].decode())
            except ValueError:
                continue
