"""CLI commands for the corpus operators. Each reads Parquet; the output path must not exist."""

import json
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.cli.arguments import argument, command, flag, pairs
from tillbook.llm import (
    credentials,
    line_quality,
    merkle,
    packing,
    sharding,
    url_filter,
)
from tillbook.llm.mixing import Mixer
from tillbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from tillbook.llm.records import RecordSet
from tillbook.llm.tokens import Vocabulary
from tillbook.llm.toxicity import ToxicityFilter

_PATH_ARGS = [
    argument("source", "the Parquet table to read"),
    argument("target", "a new folder for the result"),
]
_VOCABULARY_ARGS = [
    argument(
        "--tokenizer",
        "a tokenizer's JSON file that all executors can open",
        required=True,
    ),
    argument("--end-id", "the id that ends each document", type=int, required=True),
]
_REPORT_ARG = flag(
    "--report", "write the findings for every document instead of acting on them"
)


def _read(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.source)


@command(
    *_PATH_ARGS,
    argument("--rules", "a JSON list of [verdict, host, path]", type=Path),
    argument(
        "--outcomes", "a table of url and bad; by default the pages' HTML is screened"
    ),
)
def filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Classify each page by URL rules, falling back to its host's reputation."""
    pages = _read(spark, args)
    rules = json.loads(args.rules.read_text()) if args.rules else []
    if args.outcomes:
        outcomes = spark.read.parquet(args.outcomes)
    else:
        outcomes = pages.select(
            "url", url_filter.is_likely_spam(col("html")).alias("bad")
        )
    classified = url_filter.filter_urls(
        pages, outcomes, [url_filter.UrlRule(*rule) for rule in rules]
    )
    classified.write.parquet(args.target)


@command(*_PATH_ARGS, _REPORT_ARG)
def clean_lines(spark: SparkSession, args: Namespace) -> None:
    """Remove low-quality lines and drop documents that lose too much text."""
    operator = line_quality.clean_lines if args.report else line_quality.keep_clean
    operator(_read(spark, args)).write.parquet(args.target)


@command(*_PATH_ARGS, argument("labels", "a table of doc_id and toxic"), _REPORT_ARG)
def drop_toxic(spark: SparkSession, args: Namespace) -> None:
    """Train a toxicity filter on labelled documents and drop those that reach their threshold."""
    documents = _read(spark, args)
    model = ToxicityFilter.fit(documents, spark.read.parquet(args.labels))
    (model.judge if args.report else model.keep_harmless)(documents).write.parquet(
        args.target
    )


@command(
    *_PATH_ARGS,
    argument("--threshold", "the least similarity", type=float, default=0.8),
    _REPORT_ARG,
)
def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each group of exact and near duplicates."""
    operator = duplicate_classes if args.report else drop_near_duplicates
    operator(_read(spark, args), SimilarityConfig(args.threshold)).write.parquet(
        args.target
    )


@command(*_PATH_ARGS, _REPORT_ARG)
def mask_secrets(spark: SparkSession, args: Namespace) -> None:
    """Redact credentials and their associated accounts and addresses."""
    operator = credentials.find_secrets if args.report else credentials.redact_secrets
    operator(_read(spark, args)).write.parquet(args.target)


@command(
    *_PATH_ARGS,
    argument("--since", "an earlier result; list what was edited since then"),
)
def fingerprint(spark: SparkSession, args: Namespace) -> None:
    """Write each document's Merkle tree, or its diff against an earlier version."""
    trees = merkle.fingerprint(_read(spark, args)).select(
        "doc_id", "fingerprint", "tree"
    )
    result = (
        merkle.diff_fingerprints(spark.read.parquet(args.since), trees)
        if args.since
        else trees
    )
    result.write.parquet(args.target)


@command(
    *_PATH_ARGS,
    pairs("--weight", "a source's weight; sources without one are left out"),
    argument("--words", "the size of the mix; by default that of the corpus", type=int),
    argument(
        "--max-passes", "how often a source may be repeated", type=float, default=3
    ),
    argument("--seed", "chooses the documents", type=int, default=0),
)
def mix(spark: SparkSession, args: Namespace) -> None:
    """Downsample or upsample documents to match the target source weights."""
    mixer = Mixer(_read(spark, args), args.seed)
    weights = {source: float(weight) for source, weight in args.weight}
    budget = sum(mixer.source_sizes.values()) if args.words is None else args.words
    mixer.mix(mixer.targets(weights, budget, args.max_passes)).write.parquet(
        args.target
    )


@command(
    *_PATH_ARGS,
    argument("--limit-mib", "the most text in a shard", type=int, default=64),
)
def shard(spark: SparkSession, args: Namespace) -> None:
    """Write the documents in shards of bounded size, named by hash prefixes."""
    sharded = sharding.assign_shards(_read(spark, args), args.limit_mib << 20)
    sharding.write_shards(sharded, args.target)


@command(
    *_PATH_ARGS,
    *_VOCABULARY_ARGS,
    argument("--capacity", "ids per sequence", type=int, default=1024),
)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Tokenize the documents and write them packed into training sequences."""
    vocabulary = Vocabulary(args.tokenizer, args.end_id)
    segments = packing.pack(_read(spark, args), vocabulary, args.capacity)
    packing.sequences(segments).write.parquet(args.target)


@command(*_PATH_ARGS, *_VOCABULARY_ARGS)
def write_records(spark: SparkSession, args: Namespace) -> None:
    """Tokenize the documents and write them as checksummed binary records with an index."""
    RecordSet(spark, args.target).write(
        _read(spark, args), Vocabulary(args.tokenizer, args.end_id)
    )


COMMANDS = [
    filter_urls,
    clean_lines,
    drop_toxic,
    deduplicate,
    mask_secrets,
    fingerprint,
    mix,
    shard,
    pack,
    write_records,
]
