"""Tests for source mixing against a reference that sorts each source's documents by hash."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tests.llm.corpus import make_documents_df, make_edge_case_documents_df
from tillbook.llm.mixing import Mixer


@pytest.fixture(scope="module")
def documents(spark):
    """A corpus with one source large enough that its boundary bucket must be refined."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', CAST(id % 9 AS INT)) AS text",
        "CASE WHEN id % 100 = 1 THEN 'Rare' WHEN id % 100 > 9 THEN 'big' END AS source",
    )


@pytest.fixture(scope="module")
def mixer(documents):
    return Mixer(documents)


def collect_copy_counts(mixer, targets):
    non_empty_df = mixer.selection(targets).filter("size > 0")
    return Counter(dict(non_empty_df.select("doc_id", "copies").collect()))


def test_targets_redistribute_excess_from_capped_sources_by_weight():
    sizes = {"a": 1, "b": 10, "c": 100, "d": 100, "unweighted": 89}
    rows = [(0, "w " * size, "en", source) for source, size in sizes.items()]
    mixer = Mixer(make_documents_df(*rows))
    weights = {"a": 50, "b": 5, "c": 2, "d": 1}
    assert mixer.targets(weights, 300) == {
        "a": 3,
        "b": 30,
        "c": 178,
        "d": 89,
        "unweighted": 0,
    }
    assert sum(mixer.targets(weights, 10**6).values()) == 3 * 211


def test_threshold_sampling_matches_sorting_by_hash(documents, mixer):
    assert list(mixer.source_sizes) == ["Rare", "big", None]
    targets = {"Rare": 3.0 * mixer.source_sizes["Rare"], "big": 41_234.5, None: 20_000}
    hash_key = shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4)
    expected, cumulative_words = Counter(), Counter()
    for doc_id, text, source in documents.filter("text != ''").sort(hash_key).collect():
        epochs, remainder = divmod(targets[source], mixer.source_sizes[source])
        expected[doc_id] = epochs + (
            cumulative_words[source] + len(text) / 4 <= remainder
        )
        cumulative_words[source] += len(text) // 2
    assert collect_copy_counts(mixer, targets) == expected
    assert (
        Counter(row.doc_id for row in mixer.mix(targets).collect() if row.text)
        == expected
    )


def test_larger_budget_selects_superset_of_smaller_budget(mixer):
    weights = {"Rare": 5, "big": 2, None: 1}
    small, large = (
        collect_copy_counts(mixer, mixer.targets(weights, budget))
        for budget in (9000, 90_000)
    )
    assert small < large


def test_documents_are_neither_sorted_nor_shuffled(mixer):
    plan = mixer.mix({"big": 500})._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan
    assert "partitioning" not in plan


def test_preserves_edge_case_columns_and_handles_empty_input():
    mixer = Mixer(make_edge_case_documents_df())
    doubled_sizes = {source: 2 * size for source, size in mixer.source_sizes.items()}
    assert Counter(mixer.mix(doubled_sizes).collect()) == Counter(
        make_edge_case_documents_df().collect() * 2
    )
    empty_mixer = Mixer(make_documents_df())
    assert empty_mixer.mix(empty_mixer.targets({"web": 1}, 10)).collect() == []
    assert empty_mixer.selection({}).collect() == []
