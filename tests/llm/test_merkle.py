"""Tests for Merkle tree fingerprints and paragraph diffs against reference implementations."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    make_documents_df,
    numbered,
    make_edge_case_documents_df,
    prose,
)
from tillbook.llm.merkle import diff_fingerprints, fingerprint


def compute_expected_root(text):
    sections = [""]
    for line in (text or "").split("\n"):
        leaf = sha256(f"p{line}".encode()).hexdigest()
        sections[-1] += leaf
        if not line or leaf[0] in "01":
            sections.append("")
    hashes = [
        sha256(f"s{leaves}".encode()).hexdigest() for leaves in sections if leaves
    ]
    return sha256(f"d{''.join(hashes)}".encode()).hexdigest()


def find_unmatched_indices(lines, other_lines):
    remaining = Counter(other_lines)
    for index, line in enumerate(lines):
        remaining[line] -= 1
        if remaining[line] < 0:
            yield index


def collect_edits(old, new):
    return diff_fingerprints(
        fingerprint(numbered(*old)), fingerprint(numbered(*new))
    ).collect()


def test_root_hashes_match_reference_for_edge_case_documents():
    rows = fingerprint(make_edge_case_documents_df()).collect()
    assert [row.fingerprint for row in rows] == [
        compute_expected_root(row.text) for row in rows
    ]
    assert {row.hash for row in rows} == {"hash"}
    assert fingerprint(make_documents_df()).collect() == []


def test_diff_returns_exactly_the_unmatched_paragraphs():
    rng = random.Random(0)
    lines = ["", "a", "b b", "😀", *[prose(seed, 3) for seed in range(8)]]
    old, new = (
        [rng.choices(lines, k=rng.randint(1, 12)) for _ in range(200)] for _ in "ab"
    )
    rows = collect_edits(map("\n".join, old), map("\n".join, new))
    assert len(rows) == sum(before != after for before, after in zip(old, new))
    for row in rows:
        before, after = old[row.doc_id], new[row.doc_id]
        assert (row.removed, row.added) == (
            [*find_unmatched_indices(before, after)],
            [*find_unmatched_indices(after, before)],
        )
        common_chars = sum(
            len(line) + 1 for line in (Counter(before) & Counter(after)).elements()
        )
        total_chars = sum(len(line) + 1 for line in before + after)
        assert row.likeness == pytest.approx(2 * common_chars / total_chars)


def test_insertion_in_long_text_changes_one_section():
    lines = [f"Paragraph {index}." for index in range(20_000)]
    texts = "\n".join(lines), "\n".join([*lines[:700], "New.", *lines[700:]])
    sections = fingerprint(numbered(*texts)).select("tree.sections.hash").collect()
    before, after = (set(row.hash) for row in sections)
    assert len(before) > 1000
    assert len(before - after) == 1
    assert [row[2:] for row in collect_edits(texts[:1], texts[1:])] == [([], [700])]
