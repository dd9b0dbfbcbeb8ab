"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
LABELS_SCHEMA = "doc_id long, toxic int"
# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = [
    *("bucket", "copies", "hash", "ids", "kept", "key", "length", "offset"),
    *("row", "score", "secrets", "shard", "size", "start", "threshold", "tree"),
]


def prose(seed: int, words: int = 60, per_line: int = 15) -> str:
    """Generate lines of random words, each ending in a period; different seeds share no 5-grams."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("abdeilmnorst", k=rng.randint(2, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + per_line]) + "." for i in range(0, words, per_line)
    )


def extract_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(*rows: tuple) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) or (doc_id, text) tuples."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, "en", "web")[:4])) for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    )


def numbered(*texts: str | None) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return make_documents_df(*enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and a column that needs quoting, each set to its own name."""
    return df.select(
        "*", *[lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b c"]]
    )


# Nulls in every column, empty and very long texts, a duplicate row and an id with two texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \n\t ", "de", None),
    (4, prose(4, 30_000), "en", "books"),
    (5, prose(5), "en", "web"),
    (5, prose(5), "en", "web"),
    (6, prose(6), "fr", "web"),
    (6, prose(60), "fr", "web"),
    (None, prose(7), None, None),
    (-(2**63), "naïve 😀\u00a0中文\r\n\x00 <|endoftext|>  end ", "en", "books"),
]


def make_edge_case_documents_df() -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with the conflicting columns added."""
    return with_conflicting_columns(make_documents_df(*EDGE_CASE_ROWS))
