"""Readers and writers for the study's tables and reports."""
from ratescope.sources.tables import (
    MissingColumnsError,
    has_table,
    read_filings,
    read_importances,
    read_indicators,
    read_metrics,
    read_residuals,
    read_runs,
    table_path,
)

__all__ = [
    "MissingColumnsError",
    "has_table",
    "read_filings",
    "read_importances",
    "read_indicators",
    "read_metrics",
    "read_residuals",
    "read_runs",
    "table_path",
]
