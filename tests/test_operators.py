"""Test the shared operators against simple or brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, spark_partition_id
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from tests.compare import assert_rows_equal
from tests.rows import (
    make_df,
    friday,
    make_sale_row,
    make_sales_df,
    override_spark_conf,
)
from tillbook.operators.classification import cross_val_predict
from tillbook.operators.clustering import k_means
from tillbook.operators.joins import cogroup_in_shards, find_new_rows, upsert_by_key
from tillbook.operators.windows import SlicedWindow
from tillbook.schemas import SALES_KEY, schema_of

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_points_df(vectors):
    schema = schema_of(id=LongType(), vector=ArrayType(DoubleType()))
    return make_df(schema, list(enumerate(np.asarray(vectors, float).tolist())))


def test_sliced_window_splits_skewed_group_and_matches_native_window(spark):
    df = spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, id % 4, 9) team", "id % 11 score"
    )
    window = SlicedWindow(["team"], ["id"])
    with override_spark_conf(MANY_PARTITIONS_CONF):
        sliced_df = window.cut(df)
    assert (
        sliced_df.where("team = 9").select(spark_partition_id()).distinct().count() > 5
    )

    # The filter empties entire slices, so window values must carry across the gaps.
    predicate = "id NOT BETWEEN 100 AND 300"
    actual_df = window.running_totals(sliced_df.where(predicate), score=col("score"))
    actual_df = window.following(
        window.previous(actual_df, "id", "before"), "id", "after"
    )
    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy("id")
    expected_df = df.where(predicate).select(
        "id",
        F.sum("score").over(ordered_window),
        F.sum("score").over(team_window),
        lag("id").over(ordered_window),
        lead("id").over(ordered_window),
    )
    columns = ["id", "score_so_far", "score_all", "before", "after"]
    assert_rows_equal(actual_df.select(columns), expected_df.collect())


def test_find_new_rows_uses_null_safe_equality():
    existing_df = make_sales_df((1, None, None, 5), (1, None, None, 5))
    incoming_df = make_sales_df(
        (1, None, None, 5), (1, None, None, 6), (1, None, None, 6)
    )
    assert_rows_equal(
        find_new_rows(incoming_df, existing_df), [make_sale_row(1, None, None, 6)]
    )


def test_upsert_replaces_all_rows_for_matching_keys_only():
    unchanged_rows = [
        (1, None, friday(0), 1),
        (2, 1, friday(0), 1),
        (2, 1, friday(0), 1),
    ]
    existing_df = make_sales_df(
        (1, 1, friday(0), 1), (1, 1, friday(0), 2), *unchanged_rows
    )
    merged_df = upsert_by_key(
        existing_df, make_sales_df((1, 1, friday(0), 3)), SALES_KEY
    )
    assert_rows_equal(
        merged_df,
        [make_sale_row(*row) for row in [(1, 1, friday(0), 3), *unchanged_rows]],
    )


def test_cogroup_shards_large_group_and_replicates_context(spark):
    df = spark.range(2000).selectExpr("if(id < 1990, 1, 2) AS team", "id")
    context_df = spark.range(12).selectExpr("id % 3 + 1 AS team", "id AS note")

    def count_shard_rows(key, shard_pdf, context_pdf):
        return pd.DataFrame([(key[0], len(shard_pdf), len(context_pdf))])

    shards = cogroup_in_shards(df, context_df, "team", ["id"], 100)
    actual_pdf = shards.applyInPandas(
        count_shard_rows, "team long, rows long, notes long"
    ).toPandas()
    assert actual_pdf.groupby("team")["rows"].sum().to_dict() == {1: 1990, 2: 10}
    assert actual_pdf["rows"].max() < 150
    assert set(actual_pdf["notes"]) == {4}


POINT_CLOUDS = {
    "scattered": np.random.default_rng(0).normal(size=(1500, 12)),
    "a third alike": np.r_[
        np.ones((300, 12)), np.random.default_rng(1).normal(size=(600, 12))
    ],
    "fewer than asked for": np.eye(3),
    "all at the origin": np.zeros((20, 2)),
}


def test_k_means_recovers_separated_clusters_and_centroid_distances():
    labels = np.repeat(range(4), [200, 30, 30, 5])
    vectors = 10 * np.eye(4)[labels] + np.random.default_rng(2).normal(
        0, 0.3, (len(labels), 4)
    )
    actual_pdf = k_means(make_points_df(vectors), 4).toPandas().sort_values("id")
    assert (
        len(set(zip(labels, actual_pdf["cluster"])))
        == actual_pdf["cluster"].nunique()
        == 4
    )
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(4)])
    assert np.allclose(
        actual_pdf["distance"], np.linalg.norm(vectors - centroids[labels], axis=1)
    )


@pytest.mark.parametrize("different, clusters", [(1, 1), (3, 3), (5, 4)])
def test_k_means_cluster_count_is_capped_by_distinct_points(different, clusters):
    vectors = [[0, 0]] * 50 + [[value, 0] for value in range(different)]
    assert (
        k_means(make_points_df(vectors), 4).select("cluster").distinct().count()
        == clusters
    )


def test_k_means_raises_when_not_converged():
    with pytest.raises(RuntimeError, match="not settled"):
        k_means(
            make_points_df([[value, 0] for value in range(9)]), 2, starts=1, max_steps=0
        )


def test_cross_val_predict_does_not_leak_labels():
    rows = [(n, n % 2 * 5.0, "AB"[n % 2]) for n in range(60)] + [
        (60, 50.0, "C"),
        (61, 0.0, None),
    ]
    examples_df = make_df(
        schema_of(id=LongType(), size=DoubleType(), label=StringType()), rows
    )
    actual_df = cross_val_predict(examples_df, "id", ["size"], ["A", "B", "C"])
    expected = [(n, label) for n, _, label in rows[:60]] + [(60, "B"), (61, "A")]
    assert_rows_equal(actual_df.select("id", "predicted"), expected)


def test_cogroup_bundles_small_groups_with_matching_context(spark):
    df = spark.range(2000).selectExpr("id DIV 2 AS team", "id")
    context_df = spark.range(1500).selectExpr("id AS team")

    def summarize_bundle(bundle_pdf, context_pdf):
        return pd.DataFrame(
            [
                (
                    len(bundle_pdf),
                    sorted(set(bundle_pdf["team"])) == sorted(context_pdf["team"]),
                )
            ]
        )

    bundles = cogroup_in_shards(df, context_df, "team", ["id"], 100, bundled=True)
    actual_pdf = bundles.applyInPandas(
        summarize_bundle, "rows long, matched boolean"
    ).toPandas()
    assert len(actual_pdf) <= 21
    assert actual_pdf["rows"].sum() == 2000
    assert actual_pdf["matched"].all()
