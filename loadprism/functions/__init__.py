"""Column expressions shared by the operators: all built-in Spark functions."""

from loadprism.functions.columns import (
    euclidean_distance,
    filled_metric,
    is_finite,
    squared_distance,
)
from loadprism.functions.text import java_double_text, java_vector_text

__all__ = [
    "euclidean_distance",
    "filled_metric",
    "is_finite",
    "java_double_text",
    "java_vector_text",
    "squared_distance",
]
