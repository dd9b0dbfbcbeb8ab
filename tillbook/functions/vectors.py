"""Column expressions for small vectors stored as arrays of doubles."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    lit,
    sqrt,
    transform,
    zip_with,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return transform(array(value), func)[0]


def vector_literal(values: Iterable[float]) -> Column:
    """Build a constant array from a single literal instead of one expression per element."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def vector_sum(vector: Column) -> Column:
    """Return the sum of the vector's elements."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two vectors."""
    return sqrt(vector_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))
