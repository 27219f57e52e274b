"""Readers: typed trace tables, raw usage CSV lines and saved centroid text."""

from loadprism.sources.centroid_text import parse_saved_centroids, read_saved_centroid_lines
from loadprism.sources.lines import (
    csv_lines,
    line_rejections,
    parse_usage_lines,
    read_usage_text,
)
from loadprism.sources.tables import read_table, read_task_usage

__all__ = [
    "csv_lines",
    "line_rejections",
    "parse_saved_centroids",
    "parse_usage_lines",
    "read_saved_centroid_lines",
    "read_table",
    "read_task_usage",
    "read_usage_text",
]
