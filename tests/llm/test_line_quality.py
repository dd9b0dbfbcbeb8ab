"""Tests for line cleaning on synthetic noisy text, with metrics checked against plain Python."""

import random
from collections import Counter

from tests.llm.corpus import (
    make_documents_df,
    numbered,
    make_edge_case_documents_df,
    prose,
    extract_words,
)
from tillbook.llm.line_quality import QualityRules, clean_lines, keep_clean

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_indices = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 20 or 100 * len(repeated_indices) > 30 * len(words),
    ]


def test_metrics_match_reference_implementation():
    rng = random.Random(0)
    parts = ["a "] * 12 + ["b\n", "\n", "\r\n", "😀#\t", "\u00a0", "\x0b"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    for docs_df in (
        numbered(*texts, "a " * 8, "a " * 9),
        make_edge_case_documents_df(),
    ):
        for row in clean_lines(docs_df).collect():
            assert [row[name] for name in METRIC_COLUMNS] == compute_expected_metrics(
                row.text
            )
            assert not (row.kept and row.base_failed)


def test_each_rule_removes_matching_lines_and_preserves_prose():
    noise = [
        "Home | News | Help",
        "Read more »",
        "All Rights Reserved.",
        "BUY!! NOW!!",
        "no stop",
    ]
    long_line = prose(2, 80, 80) + " It has a privacy policy."
    body = [prose(1, 90), "", "He asked: “Why?”", long_line]
    [row] = clean_lines(numbered("\n".join([*noise[:2], *body, *noise[2:]]))).collect()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.clean_text == "\n".join(body)
    assert row.kept


def test_rejects_document_only_above_max_lost_share():
    sentence = prose(1, 30, 30)
    texts = [f"{sentence}\n{'x' * (len(sentence) + extra)}" for extra in (0, 1)]
    clean_rows = keep_clean(
        numbered(*texts), QualityRules(max_lost_share=0.5)
    ).collect()
    assert [row[:2] for row in clean_rows] == [(0, sentence)]


def test_preserves_edge_case_columns_and_handles_empty_input():
    clean_rows = keep_clean(make_edge_case_documents_df()).collect()
    assert clean_rows == [
        row
        for row in make_edge_case_documents_df().collect()
        if len(extract_words(row.text)) >= 20
    ]
    assert clean_lines(make_documents_df()).collect() == []
