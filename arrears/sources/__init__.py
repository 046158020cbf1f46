"""Table schemas, readers and writers."""

from arrears.sources.schemas import SCHEMAS
from arrears.sources.tables import drop_copies, read_table, read_tables

__all__ = ["SCHEMAS", "drop_copies", "read_table", "read_tables"]
