"""Per-key linear regression with partial pooling for keys that have little data.

Each key's observations are reduced once to least-squares sufficient statistics. Spark sums these
for each pool of keys, and each level of the hierarchy fits a ridge regression to the residuals of
the levels above it. Python only handles these small matrices and a few hundred keys at a time.

The vectorised functions are closures so that they are serialised with their tasks: executors do
not need this package installed.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    pandas_udf,
    size,
    sqrt,
    transform,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from tillbook.functions.vectors import vector_sum
from tillbook.operators.joins import SHARD, cogroup_in_shards, join_stored_lookup
from tillbook.schemas import schema_of
from tillbook.workspace import checkpoint

# Ridge penalties are in rows: the sample size at which a unit-scale term's effect shrinks by half.
_POOL_PENALTY = 5.0
_SCREENING_PENALTY = 1.0
_KEYS_PER_SHARD = 256

_VECTOR = ArrayType(DoubleType())
_SUMS = schema_of(
    level=DoubleType(),
    noise=DoubleType(),
    outliers=LongType(),
    centre=_VECTOR,
    gram=_VECTOR,
    unexplained=_VECTOR,
)


def fit_pooled(
    samples: DataFrame,
    terms: DataFrame,
    key: Sequence[str],
    pools: Sequence[Sequence[str]],
    key_penalty: float | Sequence[float],
    outlier_threshold: float | None = 6.0,
) -> DataFrame:
    """Fit a partially pooled regression of each key's targets on its store's same-day terms.

    Args:
        samples: One row per key, with the arrays ``days`` (``unix_date`` values) and ``targets``.
            Null targets are excluded from the fit.
        terms: One row per ``store`` and ``day`` in the samples, with the array ``terms`` and a
            positive ``recency`` weight used only for the level. Null terms are imputed with the
            store's mean.
        key: The columns that identify a sample. Must include ``store``.
        pools: Column groupings whose members share effects, coarsest first; ``[]`` is global.
        key_penalty: Ridge penalty that shrinks a key's coefficients towards those of its pools;
            either a scalar or one value per term.
        outlier_threshold: Days whose absolute residual in an initial fit exceeds this multiple of
            the median absolute residual are excluded from the final fit. None keeps all days.

    Returns:
        The samples' other columns, plus the ``level`` of the target at the ``centre`` of the terms,
        the ``coefficients`` and their ``standard_errors``, and the number of ``outliers``. Values
        are null where a key has too few observations to estimate them.
    """
    passthrough_schema = samples.drop("days", "targets").schema
    shards = cogroup_in_shards(
        samples, terms, "store", key, _KEYS_PER_SHARD, bundled=True
    )
    compute_stats = _least_squares_sums(passthrough_schema.names, outlier_threshold)
    stats = shards.applyInArrow(
        compute_stats, StructType([*passthrough_schema, *_SUMS])
    )
    model = checkpoint(
        stats.withColumn("coefficients", transform("centre", lambda _: lit(0.0)))
    )
    for pool in pools:
        model = checkpoint(_apply_step(_with_pool_step(model, pool)))
    key_step = _ridge_solver(key_penalty)("gram", "unexplained")
    std_errors = transform(
        "step.variances", lambda variance: sqrt(variance * col("noise"))
    )
    return model.withColumn("step", key_step).select(
        *passthrough_schema.names,
        "level",
        "outliers",
        "centre",
        _add_vectors("coefficients", "step.change").alias("coefficients"),
        std_errors.alias("standard_errors"),
    )


def linear_predictor(terms: Sequence[Column]) -> Column:
    """Return the predicted offset from ``level`` for rows joined to their key's model.

    Null terms contribute zero. The dot product is unrolled because Spark generates code for
    arithmetic but not for higher-order array functions.
    """
    return sum(
        zeroifnull(term - get("centre", index)) * get("coefficients", index)
        for index, term in enumerate(terms)
    )


def _with_pool_step(model: DataFrame, pool: Sequence[str]) -> DataFrame:
    gram, xty = (
        vector_to_array(Summarizer.sum(array_to_vector(col(name))))
        for name in ("gram", "unexplained")
    )
    step = _ridge_solver(_POOL_PENALTY)(gram, xty).dropFields("variances").alias("step")
    if pool:
        return join_stored_lookup(
            model, checkpoint(model.groupBy(*pool).agg(step)), pool
        )
    # Group by a constant so that an empty model yields no rows instead of an undefined sum.
    global_step = model.groupBy(lit(True)).agg(step).select("step")
    return model.withColumn("step", global_step.scalar())


def _apply_step(model: DataFrame) -> DataFrame:
    """Update the coefficients by ``step`` and subtract its contribution from ``unexplained``."""
    delta = col("step.change")
    num_terms = size(delta)

    def update_xty(value: Column, row_index: Column) -> Column:
        gram_row = F.slice("gram", row_index * num_terms + 1, num_terms)
        return value - vector_sum(zip_with(gram_row, delta, lambda a, b: a * b))

    return model.withColumns(
        {
            "coefficients": _add_vectors("coefficients", delta),
            "unexplained": transform("unexplained", update_xty),
        }
    ).drop("step")


def _add_vectors(left: Column | str, right: Column | str) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _least_squares_sums(
    passthrough_cols: Sequence[str], outlier_threshold: float | None
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build an Arrow function that computes the ``_SUMS`` statistics one shard at a time.

    Array axes are (k)eys, (d)ays and (t)erms.
    """

    def flatten(lists: pa.ChunkedArray) -> np.ndarray:
        return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)

    def to_arrow(values: np.ndarray) -> pa.Array:
        flat_values = pa.array(values.ravel(), from_pandas=True)
        offsets = np.arange(len(values) + 1) * values[0].size
        return (
            flat_values
            if values.ndim == 1
            else pa.ListArray.from_arrays(offsets, flat_values)
        )

    def normalise(weights: np.ndarray) -> np.ndarray:
        totals = weights.sum(axis=1, keepdims=True)
        return weights / np.where(totals > 0, totals, 1)

    def masked_median(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
        sorted_values = np.sort(np.where(mask, values, np.nan), axis=1)
        return np.take_along_axis(
            sorted_values, mask.sum(axis=1, keepdims=True) // 2, axis=1
        )

    def compute_moments(
        x: np.ndarray, y: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        centred = (x - (normalise(mask) @ x)[:, None]) * mask[..., None]
        return centred.mT @ centred, np.einsum("kdt,kd->kt", centred, y)

    def compute_shard_stats(
        targets: np.ndarray, terms: np.ndarray, recency: np.ndarray
    ) -> dict:
        y_mask = np.isfinite(targets)
        x_mask = np.isfinite(terms)
        y = np.where(y_mask, targets, 0)
        x = np.where(x_mask, terms, 0)
        x = np.where(x_mask, x, np.einsum("td,dt->t", normalise(x_mask.T), x))

        gram, xty = compute_moments(x, y, y_mask)
        penalised_gram = gram + _SCREENING_PENALTY * np.eye(x.shape[1])
        residuals = y - np.linalg.solve(penalised_gram, xty[..., None])[..., 0] @ x.T
        abs_residuals = np.abs(residuals - masked_median(residuals, y_mask))
        if outlier_threshold is not None:
            # The tolerance prevents floating-point error from flagging outliers in a perfect fit.
            y_mask &= (
                abs_residuals
                <= outlier_threshold * masked_median(abs_residuals, y_mask) + 1e-9
            )

        gram, xty = compute_moments(x, y, y_mask)
        weights = normalise(y_mask * recency)
        dof = y_mask.sum(axis=1) - x.shape[1] - 1
        return {
            "level": np.where(y_mask.any(axis=1), (weights * y).sum(axis=1), np.nan),
            "noise": (abs_residuals**2).sum(axis=1, where=y_mask)
            / np.where(dof > 0, dof, np.nan),
            "outliers": (np.isfinite(targets) & ~y_mask).sum(axis=1),
            "centre": np.where(y_mask @ x_mask, weights @ x, np.nan),
            "gram": gram,
            "unexplained": xty,
        }

    def get_shard_slices(table: pa.Table) -> dict[tuple, slice]:
        shards = np.column_stack([table["store"], table[SHARD]])
        boundaries = [
            0,
            *np.flatnonzero((shards[1:] != shards[:-1]).any(axis=1)) + 1,
            len(table),
        ]
        return {
            tuple(shards[start]): slice(start, end)
            for start, end in pairwise(boundaries)
        }

    def compute_stats(samples: pa.Table, terms: pa.Table) -> pa.Table:
        sort_keys = [("store", "ascending"), (SHARD, "ascending")]
        samples = samples.sort_by(sort_keys)
        terms = terms.sort_by([*sort_keys, ("day", "ascending")])
        all_days = flatten(samples["days"])
        all_targets = flatten(samples["targets"])
        key_indices = samples["days"].combine_chunks().value_parent_indices().to_numpy()
        term_days = terms["day"].to_numpy()
        recency = terms["recency"].to_numpy()
        design_matrix = flatten(terms["terms"]).reshape(len(terms), -1)
        term_slices = get_shard_slices(terms)
        shard_stats = []
        for shard, key_slice in get_shard_slices(samples).items():
            value_slice = slice(
                *np.searchsorted(key_indices, [key_slice.start, key_slice.stop])
            )
            days, day_indices = np.unique(all_days[value_slice], return_inverse=True)
            targets = np.full((key_slice.stop - key_slice.start, len(days)), np.nan)
            targets[key_indices[value_slice] - key_slice.start, day_indices] = (
                all_targets[value_slice]
            )
            term_slice = term_slices[shard]
            day_mask = np.isin(term_days[term_slice], days)
            shard_stats.append(
                compute_shard_stats(
                    targets,
                    design_matrix[term_slice][day_mask],
                    recency[term_slice][day_mask],
                )
            )
        result = samples.select(passthrough_cols)
        for name in shard_stats[0]:
            values = np.concatenate([stats[name] for stats in shard_stats])
            result = result.append_column(name, to_arrow(values))
        return result

    return compute_stats


def _ridge_solver(penalty: float | Sequence[float]) -> Callable[..., Column]:
    @pandas_udf("change array<double>, variances array<double>")
    def solve(grams: pd.Series, xty: pd.Series) -> pd.DataFrame:
        rhs = np.stack(xty)
        num_terms = rhs.shape[1]
        inverse = np.linalg.inv(
            np.stack(grams).reshape(-1, num_terms, num_terms)
            + np.eye(num_terms) * penalty
        )
        return pd.DataFrame(
            {
                "change": list(np.einsum("kij,kj->ki", inverse, rhs)),
                "variances": list(np.einsum("kii->ki", inverse)),
            }
        )

    return solve
