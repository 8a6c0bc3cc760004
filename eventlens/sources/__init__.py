"""Readers: landed tables, raw CSV behaviour lines, JSON order messages, topics and file streams."""

from eventlens.sources.tables import read_table, read_table_stream

__all__ = ["read_table", "read_table_stream"]
