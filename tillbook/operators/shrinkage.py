"""Empirical Bayes shrinkage of noisy estimates towards their group means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    sqrt,
    zeroifnull,
)

from tillbook.operators.joins import join_lookup
from tillbook.workspace import checkpoint

# Keeps weights finite when an estimate has zero variance.
_VARIANCE_FLOOR = 1e-12


def shrink(estimates: DataFrame, pools: Sequence[str]) -> DataFrame:
    """Replace each row's unbiased ``estimate`` and its ``variance`` with their posterior values.

    Each true value is modelled as the global mean, plus a group effect for each of the non-null
    ``pools`` columns, plus a row-level effect. The variance of each effect is estimated from the
    dispersion in excess of the sampling variances. The returned variance includes that dispersion
    and the uncertainty of the pooled estimates. A row with a null variance gets its pooled
    estimate; if all variances are null, the rows are returned unchanged.
    """
    df = checkpoint(estimates)
    median_var, prior_mean = (
        df.dropna(subset="variance")
        .agg(
            percentile_approx("variance", 0.5) + _VARIANCE_FLOOR,
            percentile_approx("estimate", 0.5),
        )
        .first()
    )
    if median_var is None:
        return df

    df = df.withColumns({"prior": lit(prior_mean), "pool_error": lit(0.0)})
    weight = 1 / (
        col("variance")
        + sum(_estimate_prior_variance(df, median_var))
        + _VARIANCE_FLOOR
    )
    agg_exprs = (
        (F.sum(weight * (col("estimate") - col("prior"))) / F.sum(weight)).alias(
            "estimate"
        ),
        (1 / F.sum(weight)).alias("variance"),
    )
    offset, offset_var = df.agg(*agg_exprs).first()
    df = df.withColumns(
        {"prior": lit(prior_mean + offset), "pool_error": lit(offset_var)}
    )
    for pool in pools:
        group_stats = checkpoint(
            df.groupBy(pool).agg(*agg_exprs, lit(0.0).alias("prior"))
        )
        between_var = _estimate_prior_variance(group_stats, median_var)[0]
        reliability = zeroifnull(between_var / (between_var + col("variance")))
        group_effects = group_stats.select(
            pool,
            (reliability * col("estimate")).alias("step"),
            ((1 - reliability) * between_var).alias("doubt"),
        )
        df = checkpoint(
            join_lookup(df, group_effects, [pool])
            .withColumns(
                {
                    "prior": expr("prior + step"),
                    "pool_error": expr("pool_error + doubt"),
                }
            )
            .drop("step", "doubt")
        )

    # The prior variance is itself uncertain. Add one standard error so intervals are not too narrow.
    within_var = sum(_estimate_prior_variance(df, median_var)) + _VARIANCE_FLOOR
    shrinkage = coalesce(col("variance") / (col("variance") + within_var), lit(1.0))
    return df.withColumns(
        {
            "estimate": shrinkage * col("prior") + (1 - shrinkage) * col("estimate"),
            "variance": shrinkage * within_var
            + shrinkage * shrinkage * col("pool_error"),
        }
    ).select(estimates.columns)


def _estimate_prior_variance(df: DataFrame, median_var: float) -> tuple[float, float]:
    """Estimate the variance of the true values around their ``prior``, and its standard error."""
    variance = col("variance")
    weight = F.pow(variance + median_var, -2)
    excess_var = F.pow(col("estimate") - col("prior"), 2) - variance
    prior_var, std_error = df.agg(
        F.sum(weight * excess_var) / F.sum(weight),
        sqrt(2 * F.sum(F.pow(weight * variance, 2))) / F.sum(weight),
    ).first()
    return max(prior_var, 0.0), std_error
