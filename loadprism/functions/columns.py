"""Numeric column expressions: metric filling, finiteness and Euclidean distance."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def filled_metric(name: str) -> Column:
    """A metric with a missing value read as 0.0; NaN stays NaN."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)


def is_finite(c: Column) -> Column:
    """True when ``c`` is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def squared_distance(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """Sum of squared differences, added left to right in the given order."""
    terms = [(a - b) * (a - b) for a, b in pairs]
    return reduce(lambda acc, t: acc + t, terms)


def euclidean_distance(pairs: Sequence[tuple[Column, Column]]) -> Column:
    """Square root of :func:`squared_distance`; NaN on either side gives NaN."""
    return F.sqrt(squared_distance(pairs))


def distance_to_struct(features: Sequence[str]) -> Callable[[Column], Column]:
    """A lambda for ``transform`` giving the distance from the current row's
    feature columns to a centroid struct whose fields carry the same names."""

    def dist(centroid: Column) -> Column:
        return euclidean_distance(
            [(F.col(f).cast("double"), centroid[f].cast("double")) for f in features]
        )

    return dist
