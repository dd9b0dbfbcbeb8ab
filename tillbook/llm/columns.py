"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def words(text: Column) -> Column:
    """Split a text into an array of words, preserving order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def array_sum(values: Column) -> Column:
    """Sum an integer array, returning 0 if it is empty."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def hash_bits(n_bits: int, *cols: Column | str) -> Column:
    """Hash the columns to an integer uniformly distributed from 0 to ``2 ** n_bits - 1``."""
    return shiftrightunsigned(xxhash64(*cols), 64 - n_bits)
