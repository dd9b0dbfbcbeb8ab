"""Queries that run the corpus operators on a data directory's tables with default settings."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length
from tillbook.llm.line_quality import clean_lines
from tillbook.llm.mixing import Mixer, Source
from tillbook.llm.near_duplicates import duplicate_classes
from tillbook.llm.packing import pack
from tillbook.llm.records import RecordSet
from tillbook.llm.sharding import assign_shards, write_shards
from tillbook.llm.tokens import Vocabulary
from tillbook.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter
from tillbook.llm.url_filter import UrlRule, filter_urls, is_likely_spam
from tillbook.workspace import new_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
RECORD_END_ID = 0
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for testing."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out test set."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def compute_mix_targets(mixer: Mixer) -> dict[Source, float]:
    """Compute per-source targets that split the total corpus size by ``SOURCE_WEIGHTS``."""
    weights = dict(zip(mixer.source_sizes, cycle(SOURCE_WEIGHTS)))
    return mixer.targets(weights, sum(mixer.source_sizes.values()), MAX_PASSES)


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and their checksum."""
    pieces = pack(
        documents, Vocabulary.named(TOKENIZER_FILE, SEQUENCE_END_ID), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to shards of at most 64 MiB of text and return the shard assignments."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"))
    written = write_shards(sharded, new_folder(spark, "shards"))
    return written.select("doc_id", "shard", "depth", "n_bytes")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether it is kept."""
    return duplicate_classes(read_table(spark, data_dir, "documents")).drop("n_rows")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token ids as binary records, then read back and summarize each one."""
    records = RecordSet(spark, new_folder(spark, "records")).write(
        read_table(spark, data_dir, "documents"),
        Vocabulary.named(TOKENIZER_FILE, RECORD_END_ID),
    )
    return records.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line cleaning statistics and whether it is kept."""
    cleaned = clean_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    clean_chars = length("clean_text").cast("long")
    return cleaned.withColumn("clean_chars", clean_chars).drop("text", "clean_text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's spam rate."""
    pages = read_table(spark, data_dir, "pages")
    spam_labels = pages.select("url", is_likely_spam(col("html")).alias("bad"))
    return filter_urls(pages, spam_labels, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_share_low"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and classify it at 0.5 and at its language's threshold."""
    documents = read_table(spark, data_dir, "documents")
    scored = ToxicityFilter.fit(documents, read_training_labels(spark, data_dir)).judge(
        documents
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the weighted source mix."""
    mixer = Mixer(read_table(spark, data_dir, "documents"))
    return mixer.selection(compute_mix_targets(mixer))
