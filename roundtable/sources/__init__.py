"""Table declarations, strict readers and snapshot writers."""

from .schemas import SCHEMAS, TABLES, GAME_TABLES
from .tables import SchemaMismatchError, Tables, read_table, write_snapshot

__all__ = ["SCHEMAS", "TABLES", "GAME_TABLES", "SchemaMismatchError", "Tables", "read_table", "write_snapshot"]
