"""Gaussian naive Bayes with out-of-fold predictions.

The model is a mean and a variance per class and feature, so a single aggregation trains all folds,
whereas a general-purpose estimator would scan the data at least once per fold.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    pmod,
    sequence,
    struct,
    transform,
    var_pop,
    xxhash64,
)

from tillbook.workspace import checkpoint

# Added to every variance to keep it positive for classes with few or identical examples.
_VARIANCE_FLOOR = 0.02


def cross_val_predict(
    examples: DataFrame,
    key: str,
    features: Sequence[str],
    classes: Sequence[str],
    num_folds: int = 10,
) -> DataFrame:
    """Add each example's ``predicted`` class, trained only on the ``label`` of the other folds.

    Features must be non-null and on a logarithmic or unit scale. Unlabelled examples also get a
    prediction. If a fold has no training data, its predictions default to the first class.
    """
    examples = checkpoint(
        examples.withColumn("fold", pmod(xxhash64(key), lit(num_folds)))
    )
    moments = [avg(name).alias(f"mean_{name}") for name in features]
    moments += [
        (var_pop(name) + _VARIANCE_FLOOR).alias(f"variance_{name}") for name in features
    ]
    other_folds = array_remove(sequence(lit(0), lit(num_folds - 1)), col("fold"))
    models = (
        examples.filter(col("label").isin(list(classes)))
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "label")
        .agg(struct("label", count("*").alias("examples"), *moments).alias("model"))
        .groupBy("fold")
        .agg(collect_list("model").alias("models"))
    )

    def score_class(model: Column) -> Column:
        feature_losses = (
            log(model[f"variance_{name}"])
            + F.pow(col(name) - model[f"mean_{name}"], 2) / model[f"variance_{name}"]
            for name in features
        )
        score = log(model.examples) - reduce(add, feature_losses) / 2
        return struct(score.alias("score"), model.label.alias("label"))

    best_label = array_max(transform("models", score_class)).label
    # Safe to broadcast: there is one row per fold, regardless of the number of examples.
    return (
        examples.join(broadcast(models), "fold", "left")
        .withColumn("predicted", coalesce(best_label, lit(classes[0])))
        .drop("fold", "models")
    )
