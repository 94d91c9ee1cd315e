"""Storage: Parquet tables with atomic commits, and shared scratch directories."""

from tidestar.tables.layer import Layer
from tidestar.tables.partitioning import Partitioning, by_day, by_id_block, by_month
from tidestar.tables.table import Draft, MissingTableError, Table, Version

__all__ = [
    "Draft",
    "Layer",
    "MissingTableError",
    "Partitioning",
    "Table",
    "Version",
    "by_day",
    "by_id_block",
    "by_month",
]
