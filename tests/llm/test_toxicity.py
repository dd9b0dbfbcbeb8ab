"""Tests for the toxicity classifier on held-out texts. The insults are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    numbered,
    make_edge_case_documents_df,
    prose,
    extract_words,
)
from tillbook.llm.textcnn import NetworkConfig, TextClassifier
from tillbook.llm.toxicity import (
    ToxicityFilter,
    TrainingConfig,
    calibrate_thresholds,
    sample_training_data,
)

INSULTS = ["Zug", "grukk,", "vexwyp!"]


def make_text_with_phrases(seed, *phrases):
    rng = random.Random(seed)
    words = extract_words(prose(seed, 30))
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_labelled_texts(count):
    labels = [int(seed % 5 == 0) for seed in range(count)]
    return [
        make_text_with_phrases(n, *[INSULTS[n % 3]] * label)
        for n, label in enumerate(labels)
    ], labels


@pytest.fixture(scope="module")
def fitted(spark):
    texts, labels = make_labelled_texts(300)
    label_rows = [*enumerate(labels), (0, 0), (1, None), (None, 1), (9999, 1)]
    return ToxicityFilter.fit(
        numbered(*texts), spark.createDataFrame(label_rows, LABELS_SCHEMA)
    )


def test_held_out_texts_are_classified_correctly(fitted):
    texts, labels = make_labelled_texts(600)
    rows = fitted.judge(numbered(*texts[300:])).sort("doc_id").collect()
    assert [row.rejected for row in rows] == labels[300:]


def test_thresholds_are_unchanged_when_labels_are_too_large_to_broadcast(
    spark, fitted, without_broadcast
):
    texts, labels = make_labelled_texts(600)
    labels_df = spark.createDataFrame(list(enumerate(labels[:300])), LABELS_SCHEMA)
    thresholds = ToxicityFilter.fit(numbered(*texts), labels_df).thresholds.collect()
    assert thresholds == fitted.thresholds.collect() != []


def test_toxic_word_at_end_of_long_text_is_detected_and_scores_are_batch_independent(
    fitted,
):
    long_text = prose(1, 200_000)
    texts = [long_text, f"{long_text} ZUG", "", "zug", prose(2)]
    batch_scores = fitted.classifier.value.scores(pa.array(texts))
    assert (batch_scores >= 0.5).tolist() == [False, True, False, True, False]
    individual_scores = [
        fitted.classifier.value.scores(pa.array([text]))[0] for text in texts
    ]
    assert batch_scores == pytest.approx(individual_scores, abs=1e-6)


def test_wide_convolution_filters_learn_word_order():
    labels = np.arange(600) % 2
    phrases = ["wug zim", "zim wug"]
    texts = pa.array(
        [
            make_text_with_phrases(seed, phrases[label])
            for seed, label in enumerate(labels)
        ]
    )
    classifier = TextClassifier(texts[:400], labels[:400], NetworkConfig(min_texts=20))
    assert np.mean((classifier.scores(texts[400:]) >= 0.5) == labels[400:]) > 0.95


def test_calibrated_thresholds_separate_classes_per_language(spark):
    scores = {"high": (0.71, 0.95), "low": (0.05, 0.21), "plain": (0.0, 1.0)}
    rows = [
        (lang, pair[label], label) for lang, pair in scores.items() for label in (0, 1)
    ] * 3
    scored_df = spark.createDataFrame(
        [*rows, ("rare", 0.1, 1)], "lang string, score double, toxic int"
    )
    assert dict(calibrate_thresholds(scored_df, 3).collect()) == {
        "high": 0.72,
        "low": 0.2,
        "plain": 0.5,
    }


def test_training_sample_respects_configured_limits(spark):
    texts, labels = make_labelled_texts(200)
    labels_df = spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA)
    rows = sample_training_data(
        numbered(*texts), labels_df, TrainingConfig(max_toxic=5, max_bytes=2000)
    ).collect()
    assert sum(row.toxic for row in rows) == 5
    assert 1800 < sum(len(row.text) for row in rows if not row.toxic) <= 2000


def test_edge_case_documents_are_scored_and_columns_are_preserved(fitted):
    assert all(
        0 <= row.score < row.threshold
        for row in fitted.judge(make_edge_case_documents_df()).collect()
    )
    assert (
        fitted.keep_harmless(make_edge_case_documents_df()).collect()
        == make_edge_case_documents_df().collect()
    )


def test_nothing_is_rejected_without_documents_or_toxic_examples(spark):
    labels_df = spark.createDataFrame([(5, 0)], "doc_id long, toxic int")
    for documents_df in (make_documents_df(), make_edge_case_documents_df()):
        scores = (
            ToxicityFilter.fit(documents_df, labels_df)
            .judge(documents_df)
            .select("score")
            .collect()
        )
        assert scores == [(0.0,)] * documents_df.count()
