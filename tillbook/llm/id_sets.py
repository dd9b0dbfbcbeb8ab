"""Filter documents by a set of ids without shuffling the whole corpus.

Small sets are broadcast. Larger sets are hashed into a bounded-size bitmap (a single-hash Bloom
filter) that identifies definite non-members on the map side. Only the remaining documents are
shuffled for an exact join. The bitmap affects the shuffle size but never the result.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    floor,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from tillbook.llm.columns import document_id
from tillbook.workspace import checkpoint, unique_name

MAX_BROADCAST_IDS = 100_000
# 32 MiB. The false positive rate is 3% for up to 8 million ids and 31% for 100 million.
MAX_BLOCKS = 8192

# The size of Spark's bitmaps.
_BLOCK_BITS = 32_768
_BITS_PER_ID = 32


class IdSet:
    """The set of ``doc_id`` values in a materialized DataFrame, ignoring duplicates and nulls."""

    def __init__(self, rows: DataFrame):
        self._key = unique_name("id")
        self._ids = rows.select(document_id()).dropna()
        self._n_ids = self._ids.count()

    def __bool__(self) -> bool:
        return self._n_ids > 0

    def members(self, documents: DataFrame) -> DataFrame:
        """Return the documents whose id is in the set."""
        if self._is_small:
            return self._join(documents, "left_semi")
        return self._join(self._sieve(documents, "left_semi"), "left_semi")

    def likely_members(self, documents: DataFrame) -> DataFrame:
        """Return all members without a shuffle, possibly including false positives."""
        return (
            self.members(documents)
            if self._is_small
            else self._sieve(documents, "left_semi")
        )

    def others(self, documents: DataFrame) -> DataFrame:
        """Return the documents whose id is not in the set. The input may be scanned twice."""
        if self._is_small:
            return self._join(documents, "left_anti")
        false_positives = self._join(self._sieve(documents, "left_semi"), "left_anti")
        return self._sieve(documents, "left_anti").union(false_positives)

    @property
    def _is_small(self) -> bool:
        return self._n_ids <= MAX_BROADCAST_IDS

    @property
    def _n_blocks(self) -> int:
        return min(MAX_BLOCKS, self._n_ids * _BITS_PER_ID // _BLOCK_BITS + 1)

    def _join(self, documents: DataFrame, how: str) -> DataFrame:
        ids = self._ids.toDF(self._key)
        join_condition = document_id() == col(self._key)
        return documents.join(
            broadcast(ids) if self._is_small else ids, join_condition, how
        )

    @cached_property
    def _bitmap(self) -> DataFrame:
        block, bit = _get_block_and_bit(self._n_blocks)
        return checkpoint(self._ids.groupBy(block).agg(bitmap_construct_agg(bit)))

    def _sieve(self, documents: DataFrame, how: str) -> DataFrame:
        block_col = unique_name("block")
        bits_col = unique_name("bits")
        block, bit = _get_block_and_bit(self._n_blocks)
        byte = substring(bits_col, (shiftright(bit, 3) + 1).cast("int"), 1)
        is_set = (
            getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1
        )
        bitmap = broadcast(self._bitmap.toDF(block_col, bits_col))
        return documents.join(bitmap, (block == col(block_col)) & is_set, how)


def _get_block_and_bit(n_blocks: int) -> tuple[Column, Column]:
    """Return the bitmap block for a document's id and the bit position within that block."""
    position = pmod(xxhash64(document_id()), lit(n_blocks * _BLOCK_BITS))
    return floor(position / _BLOCK_BITS), position % _BLOCK_BITS
