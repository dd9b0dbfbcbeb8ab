"""Tests for sharding against a recursive reference implementation of extendible hashing."""

from collections import Counter

from pyspark.sql.functions import octet_length, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    numbered,
    make_edge_case_documents_df,
)
from tests.rows import override_spark_conf
from tillbook.llm.sharding import assign_shards, write_shards


def compute_expected_shards(rows, limit_bytes, prefix=""):
    if len(rows) <= 1 or sum(size for _, _, size in rows) <= limit_bytes:
        return {doc_id: f"b{prefix}" for doc_id, _, _ in rows}
    shards = {}
    for bit in "01":
        bucket_rows = [row for row in rows if row[1][len(prefix)] == bit]
        shards |= compute_expected_shards(bucket_rows, limit_bytes, prefix + bit)
    return shards


def collect_shard_assignments(documents_df, limit_bytes):
    return dict(
        assign_shards(documents_df, limit_bytes).select("doc_id", "shard").collect()
    )


def test_only_oversized_buckets_split_even_at_deep_hash_prefixes():
    documents_df = numbered(
        *["é" * (45 if doc_id % 2 else doc_id % 7) for doc_id in range(600)]
    )
    hashes = documents_df.select(
        "doc_id", xxhash64("doc_id"), octet_length("text")
    ).collect()
    rows = [
        (doc_id, f"{hash_value % 2**64:064b}", size)
        for doc_id, hash_value, size in hashes
    ]
    actual = collect_shard_assignments(documents_df, 100)
    assert actual == compute_expected_shards(rows, 100)
    assert max(map(len, actual.values())) > min(map(len, actual.values())) + 6


def test_adding_documents_only_splits_existing_shards():
    before, after = (
        collect_shard_assignments(numbered(*["0123456789"] * n_docs), 200)
        for n_docs in (100, 160)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert set(before.values()) & set(after.values())


def test_skewed_doc_id_overflows_into_shards_within_size_limit():
    rows = [
        (doc_id, "x" * (1 + n % 30))
        for n in range(100)
        for doc_id in (7, None, 100 + n)
    ]
    assigned_rows = assign_shards(make_documents_df(*rows), 100).collect()
    shard_sizes = Counter()
    for row in assigned_rows:
        shard_sizes[row.shard] += row.n_bytes
    assert Counter(row[:2] for row in assigned_rows) == Counter(rows)
    assert max(shard_sizes.values()) <= 100


def test_edge_cases_are_written_once_and_only_single_document_shards_exceed_limit(
    tmp_path,
):
    written_rows = write_shards(
        assign_shards(make_edge_case_documents_df(), 300), f"{tmp_path}/shards"
    ).collect()
    assert Counter(row[:4] for row in written_rows) == Counter(EDGE_CASE_ROWS)
    assert {(row.bucket, row.hash, row["a.b c"]) for row in written_rows} == {
        ("bucket", "hash", "a.b c")
    }
    for shard in {row.shard for row in written_rows}:
        doc_sizes = [row.n_bytes for row in written_rows if row.shard == shard]
        assert sum(doc_sizes) <= 300 or len(doc_sizes) == 1
        assert (
            len(list((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))) == 1
        )


def test_empty_input_produces_no_shards(tmp_path):
    assert (
        write_shards(assign_shards(make_documents_df()), f"{tmp_path}/shards").collect()
        == []
    )


def test_large_shard_directory_lookup_does_not_shuffle_documents(spark):
    documents_df = spark.range(110_000).selectExpr("id AS doc_id", "'x' AS text")
    with override_spark_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assigned_df = assign_shards(documents_df, limit_bytes=1)
        plan = assigned_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
    assert assigned_df.select("shard").distinct().count() == 110_000
