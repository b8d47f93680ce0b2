"""Readers and writers: declared-schema table reads, text feeds and labelled sinks."""

from eddy.sources.tables import SCHEMAS, read_table, stream_table, stream_text, table_path

__all__ = ["SCHEMAS", "read_table", "stream_table", "stream_text", "table_path"]
