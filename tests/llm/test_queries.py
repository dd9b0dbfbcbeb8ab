"""Tests for the corpus queries and pipeline on sample, edge-case and empty input."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, length, when

import corpus_pipeline
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tillbook.llm import queries, sql
from tillbook.llm.tokens import ID_TYPE
from tillbook.workspace import stored


@pytest.fixture(scope="module")
def texts(spark, sample):
    docs_df = queries.read_table(spark, sample.folder, "documents")
    return dict(docs_df.select("doc_id", "text").collect())


def test_quality_metrics_match_sql_and_verdicts_match_labels(spark, sample):
    verdicts_df = stored(
        queries.line_quality_verdicts(spark, sample.folder), "verdicts"
    )
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:7]), sql.TEXT_MEASURES, sample.folder
    )
    labelled_df = verdicts_df.join(
        queries.read_table(spark, sample.folder, "labels"), "doc_id"
    )
    rows = labelled_df.where("NOT base_failed").collect()
    assert np.mean([row.kept == row.quality for row in rows]) > 0.95


def test_url_rules_match_sql(spark, sample):
    rule_verdict = when(isnotnull("rule"), col("verdict")).alias("verdict")
    verdicts_df = queries.url_verdicts(spark, sample.folder)
    rule_verdicts_df = verdicts_df.select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_matches_sql(rule_verdicts_df, sql.MATCHING_URL_RULES, sample.folder)


def test_source_mix_preserves_corpus_size_and_approximates_targets(spark, sample):
    mix_df = queries.source_mix(spark, sample.folder)
    assert_matches_sql(
        mix_df.select(mix_df.columns[:3]), sql.SOURCE_SIZES, sample.folder
    )
    mix_pdf = mix_df.toPandas()
    sources = mix_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources["target"].sum() == pytest.approx(mix_pdf["size"].sum())
    assert ((sources["taken"] - sources["target"]).abs() <= sources["size"] / 2).all()
    assert (mix_pdf["taken"] <= 3 * mix_pdf["size"]).all()


def test_record_and_piece_checksums_match_tokenizer_output(
    spark, sample, texts, plain_ids
):
    token_ids = {
        doc_id: np.array(plain_ids(text), ID_TYPE) for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample.folder).collect()
    total_tokens = 0
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    for row in queries.token_records(spark, sample.folder).sort("doc_id").collect():
        token_ids[row.doc_id][-1] = queries.RECORD_END_ID
        assert (row.start, row.ids_crc32) == (
            total_tokens,
            zlib.crc32(token_ids[row.doc_id]),
        )
        total_tokens += row.n_tokens
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        == sum(row.length for row in pieces)
    )
    assert (
        len({row.sequence_id for row in pieces})
        < 1.02 * total_tokens / queries.SEQUENCE_TOKENS
    )


def test_predicts_held_out_toxicity_labels(spark, sample):
    labels_df = queries.read_table(spark, sample.folder, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample.folder)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in held_out_df.collect()
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] > 20 * confusion_matrix[0, 1]


def test_stages_transform_edge_case_documents_and_preserve_schema(
    spark, tmp_path, plain_ids
):
    # The toxic word and the token are fake test values.
    labelled = [(100 + n, prose(100 + n) + " zug" * (n % 4 == 0)) for n in range(120)]
    injected = [
        (10, prose(10) + " zug"),
        (11, prose(5) + " more"),
        (12, "token=abcdefgh123"),
    ]
    labels = [(doc_id, int(text.endswith("zug"))) for doc_id, text in labelled]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = with_conflicting_columns(
        make_documents_df(*EDGE_CASE_ROWS, *labelled, *injected)
    )
    results = [docs_df.withColumn("n_chars", length("text").cast("long"))]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], str(tmp_path)), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    raw, non_toxic, deduped, redacted, mixed, pieces = (
        result.collect() for result in results
    )
    id_counts = [
        Counter(row.doc_id for row in rows) for rows in (raw, non_toxic, deduped)
    ]
    assert set(id_counts[0] - id_counts[1]) == {10, *range(100, 220, 4)}
    assert id_counts[1] - id_counts[2] == Counter([2, 3, 5, 6, 11])
    [changed] = set(redacted) - set(deduped)
    assert (changed.text, changed.n_chars) == ("token=[SECRET]", 14)
    assert len(redacted) == len(deduped)
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 3
    assert sum(row.length for row in pieces) == sum(
        len(plain_ids(row.text)) for row in mixed
    )


def test_pipeline_returns_no_pieces_for_empty_input(spark, tmp_path):
    make_documents_df().write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
