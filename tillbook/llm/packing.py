"""Pack tokenized documents into training sequences, splitting only those that are too long.

Pieces of equal length are interchangeable, so bin packing is planned on the length histogram. The
plan's size depends only on the capacity, yet the result matches packing the whole corpus on a
single machine. Each piece's position is then derived from its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.batches import (
    array_from_buffers,
    lengths_to_offsets,
    get_local_indices,
)
from tillbook.llm.columns import document_id, document_text
from tillbook.llm.tokens import Vocabulary
from tillbook.operators.windows import SlicedWindow
from tillbook.workspace import distribute_library, stored

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def pack(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Bin-pack documents into sequences of at most ``capacity`` tokens, with one row per piece.

    Each document ends with the end token, so a null or empty text is one token long. Documents
    longer than the capacity are split into full-length pieces, except that the first may be
    shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (in the document), ``length``,
    ``ids`` (binary), ``sequence_id`` (unique, not consecutive) and ``offset`` (in the sequence,
    without gaps).

    Every row is packed, including duplicates and rows with a null id; other columns are ignored.
    Pieces of equal length are placed in pseudo-random order. Full-length pieces are never shuffled.
    """
    if capacity < 1:
        raise ValueError("the capacity must be at least 1")
    keyed_pieces = _tokenize_and_split(documents, vocabulary, capacity).withColumn(
        "key", monotonically_increasing_id()
    )
    pieces = stored(keyed_pieces, "pieces")
    short_pieces = pieces.filter(col("length") < capacity)
    plan = PackingPlan(dict(short_pieces.groupBy("length").count().collect()), capacity)
    full_pieces = pieces.filter(col("length") == capacity).withColumns(
        {"sequence_id": col("key") + plan.sequences, "offset": lit(0).cast("long")}
    )
    packed_pieces = short_pieces.join(
        _assign_positions(short_pieces.select("key", "length"), plan).hint(
            "shuffle_hash"
        ),
        "key",
    )
    return packed_pieces.unionByName(full_pieces).drop("key")


def sequences(pieces: DataFrame) -> DataFrame:
    """Assemble packed pieces into sequences: ``sequence_id``, ``ids``, ``doc_ids``, ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


class PlacementRun(NamedTuple):
    """Equal-length pieces with consecutive ranks, assigned to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class PackingPlan:
    """Bin-packing plan for a length histogram: large-item matching, then best-fit decreasing.

    No sequence can hold three pieces longer than a third of the capacity, so these are matched in
    pairs: the longest remaining piece with the longest one that fits alongside it. The other
    pieces, longest first, go into the smallest gap that fits. Sequences with the same layout are
    tracked as one range.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.runs: list[PlacementRun] = []
        self.sequences = 0
        self._capacity = capacity
        self._histogram = histogram
        self._left = Counter(histogram)
        self._with_gap: list[list[range]] = [[] for _ in range(capacity + 1)]
        for length in sorted(histogram, reverse=True):
            place_pieces = self._match if 3 * length > capacity else self._best_fit
            while self._left[length]:
                place_pieces(length)

    def _match(self, length: int) -> None:
        for other_length in range(
            min(length, self._capacity - length), self._capacity // 3, -1
        ):
            n_pairs = min(self._left[length], self._left[other_length]) // (
                2 if other_length == length else 1
            )
            if n_pairs:
                sequence_ids = self._open(n_pairs)
                gap = self._put(length, 1, sequence_ids, self._capacity)
                self._with_gap[self._put(other_length, 1, sequence_ids, gap)].append(
                    sequence_ids
                )
                return
        sequence_ids = self._open(self._left[length])
        self._with_gap[self._put(length, 1, sequence_ids, self._capacity)].append(
            sequence_ids
        )

    def _best_fit(self, length: int) -> None:
        gaps = (gap for gap in range(length, self._capacity) if self._with_gap[gap])
        gap = next(gaps, self._capacity)
        # Adding a piece shrinks the gap, so the sequence stays the best fit until no more fit.
        per_sequence = min(gap // length, self._left[length])
        n_sequences = self._left[length] // per_sequence
        available = (
            self._with_gap[gap].pop()
            if self._with_gap[gap]
            else self._open(n_sequences)
        )
        used = available[:n_sequences]
        unused = available[n_sequences:]
        if unused:
            self._with_gap[gap].append(unused)
        self._with_gap[self._put(length, per_sequence, used, gap)].append(used)

    def _open(self, count: int) -> range:
        self.sequences += count
        return range(self.sequences - count, self.sequences)

    def _put(
        self, length: int, per_sequence: int, sequence_ids: range, gap: int
    ) -> int:
        """Record a placement run and return the remaining capacity of each of its sequences."""
        rank = self._histogram[length] - self._left[length]
        n_pieces = per_sequence * len(sequence_ids)
        self.runs.append(
            PlacementRun(
                length,
                rank,
                n_pieces,
                sequence_ids.start,
                per_sequence,
                self._capacity - gap,
            )
        )
        self._left[length] -= n_pieces
        return gap - per_sequence * length


def _tokenize_and_split(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, token_ids, offsets in vocabulary.encode(batch):
                n_splits, remainder = np.divmod(np.diff(offsets) - 1, capacity)
                doc_index = np.repeat(np.arange(len(doc_ids)), n_splits + 1)
                piece_index = get_local_indices(n_splits + 1)
                end = remainder[doc_index] + 1 + piece_index * capacity
                length = np.minimum(end, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.take(doc_index),
                        "piece": piece_index.astype(np.int32),
                        "start": end - length,
                        "length": length,
                        "ids": array_from_buffers(
                            pa.binary(), token_ids, lengths_to_offsets(length)
                        ),
                    }
                )

    distribute_library(documents.sparkSession)
    return documents.select(document_id(), document_text()).mapInArrow(
        split_documents, _PIECES_SCHEMA
    )


def _assign_positions(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    """Return each piece's ``key`` with its assigned ``sequence_id`` and ``offset``."""
    length_window = SlicedWindow(["length"], [xxhash64("key"), "key"])
    ranked = length_window.running_totals(length_window.cut(pieces), rank=lit(1))
    runs = pieces.sparkSession.createDataFrame(
        pa.table(
            list(
                np.array(plan.runs, np.int64).reshape(-1, len(PlacementRun._fields)).T
            ),
            PlacementRun._fields,
        )
    )
    return (
        ranked.join(broadcast(runs), "length")
        .withColumn("place", col("rank_so_far") - 1 - col("first_rank"))
        .filter("place >= 0 AND place < pieces")
        .selectExpr(
            "key",
            "first_sequence + place DIV per_sequence AS sequence_id",
            "first_offset + place % per_sequence * length AS offset",
        )
    )
