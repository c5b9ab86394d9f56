"""Parquet tables with a declared schema and layout, and atomic per-table writes."""

from playledger.warehouse.spec import Field, TableSpec
from playledger.warehouse.store import MissingTableError, Warehouse
from playledger.warehouse.writer import RefusedWriteError, WriteReport

__all__ = [
    "Field",
    "MissingTableError",
    "RefusedWriteError",
    "TableSpec",
    "Warehouse",
    "WriteReport",
]
