import re

import pytest

from strikebook.llm import queries
from strikebook.llm.license_terms import LICENSE_CATEGORIES, parse_expression
from strikebook.llm.licenses import COMMON_NAMES, scan_licenses
from tests.frames import make_df, records, stored, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


@pytest.mark.parametrize(
    ("line", "text", "terms"),
    [
        ("MIT", "mit", "permissive"),
        (
            "MIT OR GPL-2.0+ AND CC-BY-NC-4.0 */",
            "mit OR gpl-2.0+ AND cc-by-nc-4.0",
            "permissive",
        ),
        (
            "(MIT or GPL-2.0) and CC-BY-NC-4.0-->",
            "(mit OR gpl-2.0) AND cc-by-nc-4.0",
            "non-commercial",
        ),
        (
            "((GPL-2.0 WITH GCC-exception-2.0)) AND ISC",
            "gpl-2.0 WITH gcc-exception-2.0 AND isc",
            "weak-copyleft",
        ),
        ("GPL-3.0 WITH Own-words", "gpl-3.0 WITH own-words", "copyleft"),
        ("LicenseRef-Own AND 0BSD. See below", "licenseref-own AND 0bsd", "unknown"),
        ("(" * 5000 + "CC0-1.0" + ")" * 5001, "cc0-1.0", "public-domain"),
    ],
    ids=lambda value: value[:20],
)
def test_expressions_follow_spdx_operator_precedence(line, text, terms):
    expression, _ = parse_expression(line)
    assert (expression.text, LICENSE_CATEGORIES[expression.freedom]) == (text, terms)


@pytest.mark.parametrize(
    "line",
    ["", "MIT OR", "(MIT", "AND MIT", "()", "(MIT OR ISC) WITH x", "MIT WITH x WITH y"],
)
def test_rejects_malformed_expressions(line):
    with pytest.raises(ValueError):
        parse_expression(line)


def test_extracts_labels_and_terms_from_notices_and_spdx_tags(spark):
    # The license notices are synthetic.
    cases = {
        "// SPDX-License-Identifier: GPL-3.0 WITH LLVM-exception OR ISC\nor not": (
            ["gpl-3.0", "isc"],
            "permissive",
        ),
        "SPDX-License-Identifier: (MIT": ([], None),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], "non-commercial"),
        "All rights reserved.": (["all-rights-reserved"], "proprietary"),
        "All rights reserved. MIT\n  License": (
            ["all-rights-reserved", "mit"],
            "permissive",
        ),
        "submit license, mit licenses, ácc by": ([], None),
    }
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, cases)).select(
            "doc_id", "labels", "terms", "confidence"
        )
    )
    assert [row[1:3] for row in actual] == list(cases.values())
    assert [row[3] for row in actual] == pytest.approx([1, 0, 0.84, 0.6, 0.84, 0])


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string, labels int, note string",
        [(None, "mit license", 1, "kept")] * 2,
    )
    assert (
        collect_sorted_rows(scan_licenses(docs).select("labels", "note"))
        == [(["mit"], "kept")] * 2
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_counts_every_occurrence_of_common_license_names(spark, sample_dir, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "cc by CC_BY cc", "x " * 300_000 + "Apache-License"]
    texts += [row["text"] for row in stored(sample_dir, "documents")]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = records(queries.license_scan(spark, str(tmp_path)))
    assert len(rows) == len(texts)
    for row in rows:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (texts[row["doc_id"]] or "").encode().lower().decode(),
        )
        label_by_ngram = {
            tuple(name.split()): label for name, label in COMMON_NAMES.items()
        }
        ngrams = (
            (offset, tuple(words[offset : offset + length]))
            for offset in range(len(words))
            for length in (2, 4)
        )
        label_by_offset = {
            offset: label_by_ngram[ngram]
            for offset, ngram in ngrams
            if ngram in label_by_ngram
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(label_by_offset))
        assert (row["first_word"], row["last_word"]) == (
            min(label_by_offset, default=None),
            max(label_by_offset, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(label_by_offset.values())))
        assert (
            set(label_by_offset.values()) <= set(row["labels"].split(","))
            and 0 <= row["score"] <= 1
        )
