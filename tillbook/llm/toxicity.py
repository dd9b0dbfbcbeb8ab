"""Score documents for toxicity with a classifier trained on labelled documents.

The classifier is fitted on a bounded sample and uses only the text. Scores may not be comparable
across languages, so a threshold is calibrated for each language from all its labelled documents.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from tillbook.llm.columns import document_id, document_text
from tillbook.llm.id_sets import IdSet
from tillbook.llm.textcnn import NetworkConfig, TextClassifier
from tillbook.operators.joins import join_lookup, join_stored_lookup
from tillbook.workspace import checkpoint, distribute_library, unique_name

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the training sample, on which the classifier is fitted in a single task.

    For each label, whole documents are sampled in pseudo-random order, up to ``max_toxic`` or
    ``max_clean`` documents or ``max_bytes`` of text. A language needs at least ``min_calibration``
    documents of each label to get its own threshold.
    """

    max_toxic: int = 3000
    max_clean: int = 7000
    max_bytes: int = 24 << 20
    min_calibration: int = 20
    network: NetworkConfig = NetworkConfig()


@dataclass(frozen=True)
class ToxicityFilter:
    """A fitted classifier, and a ``threshold`` for each ``lang`` that could be calibrated."""

    classifier: Broadcast[TextClassifier]
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityFilter":
        """Fit the filter on documents whose id has a ``toxic`` value of 0 or 1 in ``labels``.

        Null ids and labels are ignored, an id with both labels counts as toxic, and training texts
        are deduplicated. Without toxic examples every score is 0, so nothing is rejected.
        """
        distribute_library(documents.sparkSession)
        non_null = labels.select(document_id(), col("toxic").cast("int")).dropna()
        doc_labels = checkpoint(
            non_null.filter("toxic IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
        )
        texts = documents.select(
            document_id(), document_text(), _language().alias("lang")
        )
        model = _fit(sample_training_data(texts, doc_labels, config), config.network)
        classifier = documents.sparkSession.sparkContext.broadcast(model)
        # Score before joining to the labels, so that only scores are shuffled, not texts.
        candidates = IdSet(doc_labels).likely_members(texts)
        scores = candidates.select("doc_id", "lang", _score(classifier).alias("score"))
        scored = join_lookup(scores, doc_labels, ["doc_id"])
        return cls(
            classifier, checkpoint(calibrate_thresholds(scored, config.min_calibration))
        )

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the language's ``threshold`` and ``rejected`` (``score >= threshold``).

        Null text is scored as an empty string, and a null language is treated as its own language.
        Each row is scored independently, regardless of its id.
        """
        key = unique_name("lang")
        scored = documents.drop("threshold").withColumns(
            {"score": _score(self.classifier), key: _language()}
        )
        return (
            join_stored_lookup(
                scored, self.thresholds.toDF(key, "threshold"), [key], "left"
            )
            .drop(key)
            .withColumn("threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD)))
            .withColumn("rejected", col("score") >= col("threshold"))
        )

    def keep_harmless(self, documents: DataFrame) -> DataFrame:
        """Filter out rejected documents, preserving the input columns."""
        scored = self.judge(documents.select("text", "lang", struct("*").alias("row")))
        return scored.filter("NOT rejected").select("row.*")


def sample_training_data(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return ``text`` and ``toxic`` for the sampled training examples.

    Sampling uses text hashes and byte sizes, so texts outside the sample are never shuffled.
    """
    hashed = texts.withColumn("draw", xxhash64("text"))
    sizes = hashed.select("doc_id", "draw", octet_length("text").alias("n_bytes"))
    labelled = checkpoint(
        join_stored_lookup(sizes, labels, ["doc_id"])
        .groupBy("draw", "n_bytes", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sampled = []
    for label, max_docs in enumerate([config.max_clean, config.max_toxic]):
        is_eligible = (col("toxic") == label) & (col("n_bytes") <= config.max_bytes)
        rows = labelled.filter(is_eligible).orderBy("draw", "doc_id").take(max_docs)
        totals = accumulate(row.n_bytes for row in rows)
        sampled += [
            row.asDict()
            for row, total in zip(rows, totals)
            if total <= config.max_bytes
        ]
    schema = pa.schema(dict.fromkeys(["doc_id", "draw", "toxic"], pa.int64()))
    sample = texts.sparkSession.createDataFrame(pa.Table.from_pylist(sampled, schema))
    return (
        hashed.join(broadcast(sample), ["doc_id", "draw"])
        .select("text", "toxic")
        .distinct()
    )


def calibrate_thresholds(scored: DataFrame, min_examples: int) -> DataFrame:
    """Find the ``score`` threshold per ``lang`` that misclassifies the fewest ``toxic`` labels.

    Thresholds are searched in steps of 0.02. Ties are broken by distance to the default, then by
    the lower threshold. Languages with too few examples of either label are omitted.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = scored.groupBy("lang", score_bin.alias("step")).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean")
    )
    candidates = (
        histogram.withColumn(
            "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            expr("sum(if(step < cut, toxic, clean)) AS errors"),
            least(F.sum("toxic"), F.sum("clean")).alias("examples"),
        )
        .filter(col("examples") >= min_examples)
    )
    distance = F.abs(col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy("errors", distance, "cut")
    )
    best = candidates.withColumn("place", rank).filter("place = 1")
    return best.select("lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold"))


def _language() -> Column:
    return coalesce(col("lang").cast("string"), lit(""))


def _score(classifier: Broadcast[TextClassifier]) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.value.scores(texts))

    # Prevent the optimizer from inlining the UDF into a filter, which would score texts twice.
    return score.asNondeterministic()(document_text())


def _fit(examples: DataFrame, config: NetworkConfig) -> TextClassifier:
    """Train the classifier on an executor, so that only the model is collected to the driver."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"text": pa.string(), "toxic": pa.int64()})
        table = pa.Table.from_batches([batch.cast(schema) for batch in batches], schema)
        model = TextClassifier(
            table["text"].combine_chunks(), table["toxic"].to_numpy(), config
        )
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    sorted_examples = examples.repartition(1).sortWithinPartitions("text", "toxic")
    for [pickled_model] in sorted_examples.mapInArrow(train, "model binary").collect():
        return pickle.loads(pickled_model)
    return TextClassifier(pa.array([], pa.string()), np.zeros(0), config)
