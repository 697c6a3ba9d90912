"""Declared schemas, source reads and versioned table writes."""

from tabwright.sources.schemas import SCHEMAS
from tabwright.sources.tables import TableStore, read_table

__all__ = ["SCHEMAS", "TableStore", "read_table"]
