"""Tests that filtering by id returns the same rows with a broadcast, bitmap or saturated bitmap."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tillbook.llm import id_sets
from tillbook.llm.id_sets import IdSet


@pytest.mark.parametrize("broadcast_ids, blocks", [(100_000, 8192), (0, 8192), (0, 1)])
def test_splits_rows_exactly_into_members_and_non_members(
    spark, monkeypatch, broadcast_ids, blocks
):
    monkeypatch.setattr(id_sets, "MAX_BROADCAST_IDS", broadcast_ids)
    monkeypatch.setattr(id_sets, "MAX_BLOCKS", blocks)
    ids = [*range(-300, 300), 3, 3, 4, None, None, 2**63 - 1, -(2**63)]
    rows = [(doc_id, f"text {doc_id}", 1, 2) for doc_id in ids]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, block int, bits int"
    )
    edge_case_ids_df = spark.createDataFrame(
        [(None,), (3,), (2**63 - 1,)], "doc_id long"
    )
    member_ids = {*range(-90_000, 90_000, 3), 2**63 - 1}

    id_set = IdSet(edge_case_ids_df.union(spark.range(-90_000, 90_000, 3)))

    members = Counter(row for row in rows if row[0] in member_ids)
    assert Counter(id_set.members(docs_df).collect()) == members
    assert Counter(id_set.others(docs_df).collect()) == Counter(rows) - members
    assert members <= Counter(id_set.likely_members(docs_df).collect()) <= Counter(rows)


def test_bitmap_filter_has_few_false_positives_and_avoids_shuffle(
    spark, without_broadcast
):
    id_set = IdSet(spark.range(50_000).toDF("doc_id"))
    non_members_df = spark.range(50_000, 150_000).select(
        col("id").cast("int").alias("doc_id")
    )

    false_positives_df = id_set.likely_members(non_members_df)

    assert false_positives_df.count() < 4_000
    assert (
        "hashpartitioning"
        not in false_positives_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_set_has_no_members(spark, without_broadcast):
    docs_df = spark.range(5).toDF("doc_id")

    id_set = IdSet(docs_df.limit(0))

    assert not id_set
    assert id_set.members(docs_df).count() == 0
    assert id_set.others(docs_df).count() == 5
