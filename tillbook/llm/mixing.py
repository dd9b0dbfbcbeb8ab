"""Resample corpus sources to target weights, without sorting or shuffling the documents.

Each source is repeated for as many full passes as fit in its target. The remainder is filled by
sampling documents whose hash is below a threshold. The threshold comes from a histogram of word
counts by hash bucket, in which only the boundary bucket is refined. Samples are nested: with the
same seed, the sample for a larger target is a superset of the sample for a smaller one.
"""

from collections.abc import Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from tillbook.llm.columns import document_id, document_text, hash_bits, words
from tillbook.workspace import checkpoint, stored, unique_name

# Weights are specified per source, so the sources are collected to the driver and broadcast.
MAX_SOURCES = 100_000

_HASH_BITS = 60
_BUCKET_BITS = 10
_BUDGETS_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "passes": pa.int64(),
        "wanted": pa.float64(),
    }
)

Source = str | None


class Mixer:
    """Builds weighted mixes of a corpus from word counts that are computed once.

    A document's size is its word count, which is 0 for null or empty text. A null source is treated
    like any other source. Documents are never split, and rows with the same id (even null) and text
    get the same number of copies. A source therefore deviates from its target by at most half the
    size of one such group of rows.
    """

    def __init__(self, documents: DataFrame, seed: int = 0):
        self._documents = documents
        self._hash = hash_bits(_HASH_BITS, lit(seed), document_id(), document_text())
        document_sizes = documents.select(
            document_id(),
            col("source").cast("string"),
            F.size(words(document_text())).cast("long").alias("size"),
            self._hash.alias("hash"),
        )
        self._measured = stored(document_sizes, "sizes")
        totals = (
            self._measured.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"more than {MAX_SOURCES} sources; group them before mixing"
            )
        #: Word count per source, sorted by name in code point order with the null source last.
        self.source_sizes: dict[Source, int] = dict(
            sorted(totals, key=lambda row: (row.source is None, row.source))
        )

    def targets(
        self, weights: Mapping[Source, float], budget: float, max_passes: float = 3
    ) -> dict[Source, float]:
        """Allocate ``budget`` words across sources by weight. Sources without a weight get 0.

        Each source is capped at ``max_passes`` times its size. The excess is redistributed to the
        other sources by weight, and is left unallocated if all of them reach their cap.
        """
        if (
            budget < 0
            or max_passes < 0
            or any(weight < 0 for weight in weights.values())
        ):
            raise ValueError("weights, budget and passes must not be negative")
        exact_weights = {
            source: Fraction(weights[source])
            for source in self.source_sizes
            if weights.get(source)
        }
        remaining_budget = Fraction(budget)
        remaining_weight = sum(exact_weights.values())
        targets = dict.fromkeys(self.source_sizes, 0.0)
        for source in sorted(
            exact_weights,
            key=lambda source: self.source_sizes[source] / exact_weights[source],
        ):
            max_words = Fraction(max_passes) * self.source_sizes[source]
            target = min(
                max_words, remaining_budget * exact_weights[source] / remaining_weight
            )
            targets[source] = float(target)
            remaining_budget = remaining_budget - target
            remaining_weight = remaining_weight - exact_weights[source]
        return targets

    def selection(self, targets: Mapping[Source, float]) -> DataFrame:
        """Compute each row's contribution to the mix without rescanning the texts.

        Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (words
        sampled), ``source`` and the number of ``copies``.
        """
        thresholds = self._thresholds(targets).withColumnRenamed("source", "planned")
        copies = col("passes") + (col("hash") < col("threshold")).cast("long")
        return self._measured.join(
            broadcast(thresholds), expr("source <=> planned")
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def mix(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return the resampled documents with all their columns, one row per sampled copy."""
        plan_col = unique_name("plan")
        copy_col = unique_name("copy")
        thresholds = self._thresholds(targets).select(struct("*").alias(plan_col))
        plan = col(plan_col)
        copies = plan["passes"] + (self._hash < plan["threshold"]).cast("long")
        join_condition = col("source").cast("string").eqNullSafe(plan["source"])
        return (
            self._documents.join(broadcast(thresholds), join_condition)
            .withColumn(copy_col, explode(array_repeat(lit(0), copies.cast("int"))))
            .drop(plan_col, copy_col)
        )

    def _thresholds(self, targets: Mapping[Source, float]) -> DataFrame:
        """Compute each source's full ``passes`` and the hash below which rows get an extra copy."""
        budgets = []
        for source, size in self.source_sizes.items():
            target = float(targets.get(source, 0))
            passes, remainder = divmod(target, size) if size else (0, 0.0)
            budgets.append(
                dict(
                    zip(
                        _BUDGETS_SCHEMA.names,
                        (source, size, target, int(passes), remainder),
                    )
                )
            )
        plan = self._measured.sparkSession.createDataFrame(
            pa.Table.from_pylist(budgets, _BUDGETS_SCHEMA)
        ).withColumn("threshold", lit(0).cast("long"))
        for remaining_bits in range(_HASH_BITS, 0, -_BUCKET_BITS):
            if plan.filter("wanted > 0").isEmpty():
                break
            plan = checkpoint(self._refine(plan, remaining_bits))
        return plan

    def _refine(self, plan: DataFrame, remaining_bits: int) -> DataFrame:
        """Resolve the next bits of each threshold from a histogram of its current bucket."""
        shift = remaining_bits - _BUCKET_BITS
        unresolved = plan.filter("wanted > 0").selectExpr(
            "source AS planned", "threshold", "wanted"
        )
        histogram = (
            self._measured.join(broadcast(unresolved), expr("source <=> planned"))
            .filter(
                shiftright("hash", remaining_bits)
                == shiftright("threshold", remaining_bits)
            )
            .groupBy("planned", "wanted", shiftright("hash", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                (F.min("hash") == F.max("hash")).alias("single"),
            )
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("planned").orderBy("bucket")
        ) - col("size")
        # If the boundary bucket holds a single document, include it when that is closer to target.
        round_up = (col("single") & (2 * col("rest") >= col("size"))).cast("long")
        boundaries = (
            histogram.withColumn("rest", col("wanted") - preceding_size)
            .filter("rest >= 0 AND rest < size")
            .select(
                "planned",
                shiftleft(col("bucket") + round_up, shift).alias("border"),
                when(~col("single"), col("rest")).alias("rest"),
            )
        )
        return (
            plan.join(broadcast(boundaries), expr("source <=> planned"), "left")
            .withColumns(
                {
                    "threshold": coalesce("border", "threshold"),
                    "wanted": zeroifnull("rest"),
                }
            )
            .select(*plan.columns)
        )
