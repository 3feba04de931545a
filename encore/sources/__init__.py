"""Readers and writers: catalogue tables, delivered text lines, text sinks."""

from encore.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
