"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is written as Parquet to shared storage and read back by the next, so losing an
executor never triggers recomputation of an earlier stage. Every stage except the last preserves its
input columns, including extra columns of any name, and every stage returns empty output for empty
input. Texts are never truncated, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from tillbook.llm.credentials import redact_secrets
from tillbook.llm.mixing import Mixer
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.queries import (
    compute_mix_targets,
    read_table,
    read_training_labels,
    build_training_pieces,
)
from tillbook.llm.toxicity import ToxicityFilter
from tillbook.workspace import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labels in ``sf_dir`` and drop documents at or above their language's threshold.

    Null text is scored as empty, null is its own language, and duplicate rows get the same result.
    """
    return ToxicityFilter.fit(docs, read_training_labels(spark, sf_dir)).keep_harmless(
        docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster.

    Null and empty texts form a single cluster. All rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` to match. All rows and nulls are preserved."""
    redacted_df = redact_secrets(docs.select("text", struct("*").alias("row")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        redacted_length = when(col("text") != col("row.text"), length("text"))
        row = row.withField("n_chars", coalesce(redacted_length, "row.n_chars"))
    return redacted_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, preserving document ids.

    Null is its own source, null text has zero words, and duplicate rows are sampled equally often.
    """
    mixer = Mixer(docs)
    return mixer.mix(compute_mix_targets(mixer))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning one row per piece with its token ids.

    Duplicate rows and null ids are included. Null or empty text yields only the EOS token.
    """
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_copies),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
