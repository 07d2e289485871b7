"""Readers and writers: declared-schema table scans, files, JDBC and sinks."""

from urbanlake.sources.tables import read_table, read_tables, table_path

__all__ = ["read_table", "read_tables", "table_path"]
