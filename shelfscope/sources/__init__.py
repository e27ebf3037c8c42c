"""Table sources: declared schemas and readers for the point-of-sale tables."""

from shelfscope.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
