"""Input readers and schemas."""

from airlens.sources.tables import Tables, read_table, read_wide, table_path

__all__ = ["Tables", "read_table", "read_wide", "table_path"]
