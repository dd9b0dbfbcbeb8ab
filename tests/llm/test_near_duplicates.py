"""Tests for MinHash signatures against exact similarity, and clusters against brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    make_documents_df,
    numbered,
    make_edge_case_documents_df,
    prose,
    extract_words,
)
from tillbook.llm import bagminhash, near_duplicates
from tillbook.llm.components import connected_components
from tillbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)


def cluster_brute_force(texts):
    def count_shingles(words):
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    bags, class_ids = [count_shingles(extract_words(text)) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if 5 * (bags[i] & bags[j]).total() >= 4 * (bags[i] | bags[j]).total():
            min_id, max_id = sorted([class_ids[i], class_ids[j]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def collect_class_ids(texts, config=SimilarityConfig()):
    rows = duplicate_classes(numbered(*texts), config).sort("doc_id").collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return [row.class_id for row in rows]


def apply_random_edits(text, rng, num_edits):
    words = extract_words(text)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("elements, heaviest", [(1, 9), (20, 40), (500, 2), (3, 5000)])
def test_signatures_estimate_weighted_jaccard_without_bias(elements, heaviest):
    rng = np.random.default_rng(elements)
    z_scores = []
    for _ in range(100):
        shingles = np.sort(rng.integers(0, 2**64, elements, np.uint64))
        weights = rng.integers(1, heaviest + 1, (2, elements))
        left, right = (np.repeat(shingles, counts) for counts in weights)
        exact = weights.min(axis=0).sum() / weights.max(axis=0).sum()
        sets = bagminhash.numbered(left), [bagminhash.numbered(right)]
        assert bagminhash.weighted_jaccard(*sets) == pytest.approx(exact)
        matches = (
            bagminhash.signatures([left], 160)[0]
            == bagminhash.signatures([left, right], 160)[1]
        )
        z_scores.append(
            (matches.mean() - exact) / np.sqrt(exact * (1 - exact) / 160 + 1e-9)
        )
    assert abs(np.mean(z_scores)) < 0.35
    assert np.std(z_scores) < 1.25


@pytest.mark.parametrize("block_bytes", [2 << 20, 30_000])
def test_clusters_match_brute_force_regardless_of_block_size(block_bytes):
    rng = random.Random(1)
    texts = [
        apply_random_edits(prose(0, 150), rng, rng.randint(1, 5)) for _ in range(150)
    ]
    edit_chain = [prose(1, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    texts += [
        *edit_chain,
        *[prose(2)] * 30,
        *[f"{prose(3)} {prose(n, 20)}" for n in range(10, 50)],
    ]
    rng.shuffle(texts)
    expected = cluster_brute_force(texts)
    assert 50 < len(set(expected)) < 190
    assert (
        collect_class_ids(texts, SimilarityConfig(block_bytes=block_bytes)) == expected
    )


def test_shared_passages_and_large_clusters_skip_pairwise_comparison(monkeypatch):
    original_tile_links = near_duplicates._tile_links
    unresolved_ids = set()

    def spy_tile_links(members, *args):
        large_buckets_df = (
            members.filter("NOT settled").groupBy("bucket").count().filter("count > 20")
        )
        unresolved_ids.update(
            row.bag for row in members.join(large_buckets_df, "bucket").collect()
        )
        return original_tile_links(members, *args)

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    rng = random.Random(2)
    overlapping_texts = [f"{prose(0)} {prose(seed, 70)}" for seed in range(2, 1002)]
    duplicates = [
        prose(1, 100),
        *[apply_random_edits(prose(1, 100), rng, 2) for _ in range(1000)],
    ]
    class_ids = collect_class_ids(
        overlapping_texts + duplicates, SimilarityConfig(block_bytes=50_000)
    )
    assert class_ids == [*range(1000), *[1000] * 1001]
    # With this much overlap, about 3% of the texts have a similar signature by chance.
    assert len(unresolved_ids) < 0.05 * len(overlapping_texts)


def test_band_size_is_derived_from_threshold():
    assert [SimilarityConfig(threshold).band_size for threshold in (0.5, 0.8, 0.9)] == [
        2,
        5,
        7,
    ]
    with pytest.raises(ValueError, match="more components"):
        duplicate_classes(numbered("a"), SimilarityConfig(0.01))


def test_similarity_counts_repeated_shingles_and_threshold_is_inclusive():
    words = extract_words(prose(1, 104))
    boundary_texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    repeated_texts = [" ".join([prose(2, 10)] * repeats) for repeats in (2, 8)]
    short_texts = ["a b", " a\nb ", "a b c", "A b"]
    assert collect_class_ids([*boundary_texts, *repeated_texts, *short_texts]) == [
        0,
        0,
        2,
        3,
        4,
        5,
        5,
        7,
        8,
    ]


def test_deduplication_matches_brute_force_without_broadcast(without_broadcast):
    rng = random.Random(3)
    texts = [
        apply_random_edits(prose(seed % 20, 150), rng, seed % 3) for seed in range(80)
    ]
    deduped_df = drop_near_duplicates(numbered(*texts).union(numbered(texts[0])))
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        set(cluster_brute_force(texts))
    )


def test_skewed_doc_id_generates_one_candidate_per_text(monkeypatch):
    original_star_links = near_duplicates._star_links
    candidate_counts = []

    def spy_star_links(members, candidates, similarity):
        candidate_counts.append(candidates.count())
        return original_star_links(members, candidates, similarity)

    monkeypatch.setattr(near_duplicates, "_star_links", spy_star_links)
    skewed = [(500, prose(seed)) for seed in range(100)]
    duplicates = [(seed, f"{prose(seed)} more") for seed in range(100)]
    unrelated = [(seed, prose(seed)) for seed in range(100, 200)]
    clusters_df = duplicate_classes(
        make_documents_df(*skewed, *duplicates, *unrelated, *[(None, "a")] * 2)
    )
    assert set(clusters_df.collect()) == {
        (500, 0, False, 100),
        *[(seed, 0, seed == 0, 1) for seed in range(100)],
        *[(seed, seed, True, 1) for seed in range(100, 200)],
        (None, None, True, 2),
    }
    assert candidate_counts == [200]


def test_deduplicates_edge_case_documents_and_preserves_columns():
    deduped_df = drop_near_duplicates(make_edge_case_documents_df())
    assert deduped_df.columns == make_edge_case_documents_df().columns
    rows = deduped_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter([1, 4, 5, 6, None, -(2**63)])
    assert {row.text for row in rows if row.doc_id == 6} == {min(prose(6), prose(60))}
    assert {row.kept for row in rows} == {"kept"}


def test_empty_input_returns_no_rows():
    assert drop_near_duplicates(make_documents_df()).collect() == []


def test_connected_components_of_long_path_and_star_with_high_id_hub(spark):
    edges = [
        *pairwise(range(40)),
        *[(leaf, 999) for leaf in range(100, 120)],
        (500, 500),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 120), 999], 100
    )
    assert dict(components_df.collect()) == expected
