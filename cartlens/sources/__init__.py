"""Table schemas and readers."""

from cartlens.sources.schemas import SCHEMAS
from cartlens.sources.tables import read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
